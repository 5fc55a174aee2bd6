"""Volatility-spike analytics for market ticks on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few functions that run in Python workers are serialized with the
# task and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
