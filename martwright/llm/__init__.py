"""Prepare text for language model training: extraction, cleaning, deduplication, scanning, mixing and sharding.

The operators take and return DataFrames; ``queries`` applies them to stored tables. Unless documented otherwise,
an operator preserves all input rows and columns, treats null text as empty, accepts null and duplicate
ids, and returns no rows for an empty table. Added columns replace input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies installed but not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
