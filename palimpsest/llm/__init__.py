"""Preparation of language-model training text: filters, deduplication, extraction, archives and encoding."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the tasks that use them, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
