"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text`` column.
Other columns are only read if an operator names them, so they cannot collide with its internal
columns. Texts are never truncated, and empty input produces empty output.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task; executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
