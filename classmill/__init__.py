"""Classification on large tables with Spark: features, training, release, scoring and history."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's UDFs by value, so executors need NumPy, pandas and PyArrow but do not need
# classmill installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
