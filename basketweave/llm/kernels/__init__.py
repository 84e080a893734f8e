"""Kernels that the text operators run inside Spark tasks on bounded batches of rows.

They import nothing else from the library and are pickled by value with the task, so this package
does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
