"""The interface for forecasting models that run in Python workers, and its implementations.

Like `wickwatch.kernels`, which it may depend on, this package is pickled by value and shipped with the tasks.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
