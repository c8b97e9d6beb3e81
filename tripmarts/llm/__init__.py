"""Operators that prepare a text corpus for training language models.

They deduplicate, filter, tokenize and shard tables of documents; ``README.md`` in this folder lists them.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies (NumPy, Arrow, etc.) installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
