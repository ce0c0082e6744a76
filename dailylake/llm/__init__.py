"""Operators that prepare a text corpus for language model training.

A documents table has the columns ``doc_id`` (an integer) and ``text``. All operators handle edge
cases consistently, and each operator's docstring describes the effect on its output:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Text is never truncated, regardless of length.
- Ids may be null or duplicated. Where order matters, null ids sort last, and ties between rows
  with the same id are broken by a hash of their text.
- Extra columns are never read, regardless of their names. Filters pass them through unchanged,
  and reports omit them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
