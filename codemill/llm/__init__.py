"""Prepare text corpora for training language models: classify, clean, deduplicate, tokenize and pack.

Nothing else in the library depends on this package. Its task code is pickled by value, so executors
need its third-party dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
