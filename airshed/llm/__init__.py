"""Text preprocessing for LLM training: cleaning, deduplication, tokenization and packing.

Operators take documents with an integer ``doc_id`` and a ``text`` column. Nothing else in the
library depends on this package; install its dependencies with the ``llm`` extra.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
