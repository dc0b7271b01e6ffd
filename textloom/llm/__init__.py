"""Operators that prepare text for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies every operator to a folder of Parquet tables.  Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
