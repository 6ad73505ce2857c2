"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames; `queries` applies them to the
`documents` and `pages` tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# functions that run in Python workers travel with the plan, so executors need no copy of this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])
