"""Executor-side Python code that processes Arrow batches inside Spark tasks.

These modules import nothing from the rest of the package and are pickled by value with the tasks,
so executors need only NumPy and PyArrow installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
