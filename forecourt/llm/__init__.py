"""Operators that prepare a text corpus for language model training.

Nothing else in the library depends on this subpackage. Unless documented otherwise, operators
return one row per input row, including duplicates, and preserve all input columns. An output
column overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
