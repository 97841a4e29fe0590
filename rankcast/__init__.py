"""Train models on ranked outcomes within groups, such as race results, using Spark."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that tasks call by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
