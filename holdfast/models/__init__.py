"""Tree models on Spark: training, storage as a node table, scoring and prediction explanations."""

import sys

from pyspark import cloudpickle

# Pickle this package's array routines by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
