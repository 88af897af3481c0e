"""LLM training data preparation: filtering, deduplication, mixing and tokenization.

Nothing else in gatesift imports this package. Its code is pickled by value and shipped with each job, so executors
only need the third-party libraries installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
