"""NumPy kernels for the bounded arrays that Spark has aggregated into a row.

Spark interprets array lambdas element by element, which is several times slower than processing the arrays as
Arrow batches. This code is pickled by value with each task, so executors need NumPy and PyArrow but no installed copy
of the package. Kernels may therefore use constants from the rest of the package, but none of its functions or classes.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
