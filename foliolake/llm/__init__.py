"""Prepare text for language model training: extraction, filtering, deduplication and tokenization.

Nothing else in the library depends on this package. See ``README.md`` in this directory for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
