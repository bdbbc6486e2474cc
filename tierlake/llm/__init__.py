"""Text operators for preparing training data: filtering, deduplication, tokenizing, packing.

The functions that run inside Spark tasks are pickled by value, so executors
need numpy, pandas, pyarrow and the tokenizer libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
