"""Clean, profile, rebalance, model and evaluate imbalanced tabular data on Spark."""

import sys

from pyspark import cloudpickle

from counterweight.layout import Layout

__all__ = ["Layout"]
__version__ = "0.1.0"

# Pickle by value so the few NumPy routines that run on executors are serialized with their tasks.
# Executors then need NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
