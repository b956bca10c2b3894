"""Operators that prepare a text corpus for training language models.

All operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and follow these rules:

- Null text is treated as an empty string. Texts are never truncated.
- Rows with a null id are dropped. Rows are deduplicated by id, keeping the one whose text sorts
  last. Identical texts with different ids are distinct documents.
- Other columns are never read, regardless of their names. Functions that return the documents themselves
  pass them through.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
