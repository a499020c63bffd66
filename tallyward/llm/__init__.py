"""Operators for preparing language-model training data from text tables.

Each module holds one operator with a general interface (columns and parameters are
arguments) and a thin query function of ``(spark, folder)`` that applies it to a whole
table.  Nothing outside this package imports it.

Functions that run in Python workers travel to the executors by value, so executors need
the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
