"""The NumPy arithmetic that tasks apply to their batches of rows.

It travels with the tasks, so executors need NumPy, pandas and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
