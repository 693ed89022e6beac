"""Text corpus preparation for language model training: filtering, deduplication, redaction, mixing and packing.

Operators take document DataFrames with ``doc_id`` and ``text`` columns. ``jobs`` runs each one on a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
