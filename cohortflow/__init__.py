"""Spark jobs for cohort studies that combine wide, sparse participant tables with wearable-sensor time series."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle task functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
