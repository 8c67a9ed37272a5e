"""NumPy and Arrow kernels that process bounded-size data inside Spark tasks.

This code is pickled by value with each task, so the package does not need to be installed on executors. It may import
from this subpackage and from third-party libraries, but not from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
