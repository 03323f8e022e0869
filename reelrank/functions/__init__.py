"""Column expressions, and the NumPy routines that run inside Spark tasks."""

import sys

from pyspark import cloudpickle

# Pickle these routines by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
