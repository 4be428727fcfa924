"""Structured Streaming jobs.

Every job is a ``readStream`` source feeding a ``foreachBatch`` sink.  The
sinks keep their tables as Parquet partitioned by micro-batch (``epoch``) and
overwrite only their own epoch's partition, so a batch replayed after a
failure rewrites the same rows instead of adding them twice; the streaming
checkpoint records which epochs are done.  What earlier batches brought for the
keys of a batch is kept in Spark's state store, so a batch costs as much after a
year as on the first day.  Timelines and open counts are written as changes and
added up when they are read.
"""
