"""Text corpus preparation for language model training: filtering, deduplication, tokenisation and archives.

Operators take and return DataFrames. Documents need ``doc_id`` (bigint) and ``text`` columns; both are
nullable, and duplicate rows are allowed. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
