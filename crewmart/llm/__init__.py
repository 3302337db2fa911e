"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Its code is pickled by value and shipped
with each job, so executors need NumPy, PyArrow, pandas, xxhash and tokenizers, but do not need
this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
