"""Preparing text corpora for language-model training: deduplication, filtering, tokenising and search.

Every operator takes and returns DataFrames. Column names are arguments, other
columns are kept, and a result column replaces an input column of its name.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so that executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
