"""Prepare a text corpus for language-model training: extraction, filtering, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Serialize task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
