"""roomflow: room-occupancy analytics on Apache Spark.

Badge readers emit ENTER and LEAVE events, out of order and sometimes twice.
roomflow folds them by correlation id into presence periods and counts, for
every room and hour, how many periods cover each minute.  Everything is a
DataFrame transformation built from Spark's own expressions, shared by batch
jobs (``roomflow.plans``) and Structured Streaming jobs
(``roomflow.streaming``).
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming"]
