"""Retail sales cleaning, exploration and revenue forecasting on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialise the NumPy routines with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
