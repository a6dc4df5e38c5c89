"""Training-data preparation for language models: filters, deduplication, privacy, packing.

Functions that run inside tasks are pickled whole, so executors need no installed package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
