"""Executor-side Python code that processes Arrow batches.

These modules are pickled by value and shipped with the tasks, so executors only need NumPy,
PyArrow, xxhash, zstandard and tokenizers installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
