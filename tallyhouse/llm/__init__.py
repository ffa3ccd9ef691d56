"""Operators that prepare text for training language models.

Document operators read the `doc_id` and `text` columns and follow these conventions:

- Null text is treated as empty, and text is never truncated.
- Each input row produces one output row, even with duplicate rows, duplicate ids or null ids.
  Empty input produces an empty result with the usual schema.
- Other columns are passed through, unless a result column of the same name replaces them.
- Words are delimited by ASCII whitespace, unless an operator documents otherwise.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
