"""Urban traffic and noise analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its Python helpers are serialized with each task. Executors
# then need only NumPy and PyArrow, not a copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
