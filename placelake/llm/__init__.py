"""Operators that prepare a text corpus for training a language model. Nothing else in the library imports them.

Document tables have ``doc_id`` and ``text`` columns; mixing and sharding also use a ``source`` column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
