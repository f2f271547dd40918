"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A null ``doc_id`` is preserved and sorts after all other ids.
- Each input row produces one output row, even with duplicate ids or duplicate rows.
- Extra columns are ignored, regardless of name. Functions that return documents preserve them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
