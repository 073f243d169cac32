"""barlab: price-bar analytics on Spark.

Cleans landed open/high/low/close/volume bars, computes per-ticker technical
indicators without look-ahead, and loads them idempotently into a stored
price table.  All functions take and return DataFrames.

Functions of this package that run on executors (the smoothing kernel and
step functions) are shipped by value, so workers need no install of
the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
