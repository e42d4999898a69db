"""Solubility studies on Spark: from raw structures to regression model tuning, explanation and comparison."""

import sys

from pyspark import cloudpickle

# Serialize task functions by value, so executors need NumPy, pandas and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
