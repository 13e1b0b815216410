"""Prepare text corpora for language model training: filter, deduplicate, mix and tokenize.

Nothing else in the library imports this package. Its executor-side code is pickled by value, so
executors need the third-party dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
