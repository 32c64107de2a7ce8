"""Executor-side kernels for the corpus operators, processing one Arrow batch or bounded shard at a time.

The package is pickled by value with each task, so it does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
