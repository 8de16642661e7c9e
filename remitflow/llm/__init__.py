"""Text preprocessing for language model training: filtering, deduplication, tokenization and packing.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Operators read only these two, so additional
columns may have any name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need dependencies such as numpy installed, but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
