"""Operators that prepare text corpora for language-model training.

Nothing else in the library depends on this subpackage. Its batch-processing code is pickled by value with the tasks, so
executors need NumPy, PyArrow, ``regex`` and ``zstandard`` installed, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
