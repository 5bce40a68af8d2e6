"""Operators that turn a raw text corpus into training data: filter, deduplicate, scan, tokenize, pack, archive."""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
