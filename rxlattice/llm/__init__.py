"""Operators that prepare a text corpus for training language models.

Most take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and follow
these conventions:

- Words are delimited by spaces and the characters U+0009 to U+000D.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Other columns pass through, unless an output column of the same name overwrites them.
- Duplicate rows get identical results, and empty input produces empty output.
- Rows with the same ``doc_id`` but different text are distinct documents. Where order matters,
  a hash of the text breaks ties, and rows with a null ID sort after all IDs below 2**62.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
