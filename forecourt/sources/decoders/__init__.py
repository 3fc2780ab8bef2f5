"""Python decoders that run on executors to parse landed files.

Spark has no workbook reader, and its CSV reader can neither handle a different header in each
file nor reject a file as a whole.
"""

import sys

from pyspark import cloudpickle

# Pickle the decoders by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
