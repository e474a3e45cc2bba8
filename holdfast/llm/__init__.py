"""Corpus preparation for language model training: cleaning, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package's array routines by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
