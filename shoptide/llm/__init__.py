"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Documents are rows with ``doc_id`` and ``text`` columns. Operators read only the columns they reference.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need NumPy and PyArrow installed, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
