"""NumPy kernels that run inside Spark tasks, for logic that built-in functions cannot express.

Spark handles grouping, partitioning and shuffling; a kernel processes one Arrow batch of individual shapes or
bounded tiles. The package is pickled by value with each task, so executors need only NumPy and PyArrow installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
