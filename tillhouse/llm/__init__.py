"""Corpus preparation for language model training: filtering, deduplication, mixing and packing.

Document operators expect an integer ``doc_id`` column and a ``text`` column. Operators that add
columns overwrite existing columns of the same name and preserve the rest. Nothing else in the
library depends on this package.
"""

from pyspark import cloudpickle

import tillhouse

# Pickle the NumPy UDFs by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(tillhouse)
