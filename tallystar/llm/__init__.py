"""Text corpus preparation for language model training: filtering, deduplication and packing.

Nothing else in the library imports this package. Its tasks require NumPy and PyArrow on the
executors, and some operators also require tokenizers, xxhash or zstandard.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
