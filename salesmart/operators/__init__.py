"""Operators: arrival order, dense keys, validation, dimension upserts, quality checks, sketches."""

import sys

from pyspark import cloudpickle

# Ship the functions of this package to the Python workers by value, so that a
# cluster's machines need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
