"""Text corpus preprocessing for language model training.

Each operator takes a DataFrame and returns all its rows and columns with result columns added. An
input column with the same name as a result column is overwritten; no other names are reserved.
`queries` applies each operator to a directory of tables. The rest of the library does not depend
on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy, PyArrow and pandas but not tillwise.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
