"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames of documents and, beside it, the job
that applies it to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Python tasks carry this package's functions with them, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
