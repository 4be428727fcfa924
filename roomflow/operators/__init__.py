"""DataFrame -> DataFrame operators.  Each is a plain function of Spark
DataFrames so that batch jobs and streaming ``foreachBatch`` bodies share it."""
