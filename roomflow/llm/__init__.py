"""Operators that prepare web text for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to
stored tables.  Functions that run inside Spark tasks are shipped with the job
by value, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
