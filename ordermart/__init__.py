"""Ordermart: a PySpark warehouse for multi-vendor e-commerce events."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle helpers by value so that the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
