"""Spark jobs for a movie catalogue and its serving, monitoring and machine learning platform."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run inside tasks by value, so this package does not have to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
