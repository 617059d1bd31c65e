"""Operators that prepare a text corpus for training language models.

They take and return DataFrames, and nothing else in the library depends on them. ``README.md`` in
this folder describes each one.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
