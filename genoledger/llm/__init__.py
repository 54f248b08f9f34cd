"""Prepare text for training language models: extract, filter, deduplicate, redact, tokenize, pack and shard it.

Task code is pickled by value, so executors need NumPy, Arrow and the tokenizer libraries, but
neither this package nor the vocabulary files.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
