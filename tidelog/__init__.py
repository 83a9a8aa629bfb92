"""tidelog: keyed event-log analytics on Spark.

Stream-processing programs over keyed logs (filter, map, flatten, route,
count, reduce, fold, latest-value tables with deletes and retracting
aggregates) re-expressed as DataFrame jobs that run on batch DataFrames and
on Structured Streaming.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so executors run
# the UDFs and pandas functions defined here without the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
