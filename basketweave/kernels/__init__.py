"""NumPy routines that run inside Spark tasks, each on one bounded batch or block of rows.

They import nothing else from the library and are pickled by value with the task, so executors
need NumPy and PyArrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
