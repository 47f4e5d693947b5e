"""Prepare a text corpus for language model training.

The operators filter, deduplicate, decontaminate, tokenize, pack and shard a table of documents.
``corpus`` defines their shared conventions, and ``jobs`` runs each on a data directory.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
