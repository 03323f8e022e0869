"""Operators that turn a raw text corpus into training data for language models.

Each operator module builds a Spark plan, and ``kernels`` contains the array routines its tasks call.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
