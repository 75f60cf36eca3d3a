"""Operators for preparing text corpora: filtering, deduplication, masking, packing.

Functions of this package travel to executors with the tasks that call them,
so executors need the libraries they use but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
