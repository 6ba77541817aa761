"""Operators that prepare text for training language models.

Every module turns DataFrames of documents into DataFrames and can be used on its own;
`corpus_pipeline.py` at the top of the repository chains five of them.
"""

import sys

from pyspark import cloudpickle

# Tasks receive the functions of this package themselves, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
