"""Detect and correct anomalies in a road network's weekly speed profiles with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
