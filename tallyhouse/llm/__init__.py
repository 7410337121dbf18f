"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, all operators follow these conventions:

- Words are delimited by ASCII whitespace: space and the controls from tab to carriage return.
- Null text is treated as empty, text is never truncated, and empty input produces empty output.
- ``doc_id`` is the document key. Rows with the same id are deduplicated, keeping the
  lexicographically greatest text. Rows with a null id are dropped, as no result could refer to them.
- Unused columns never affect an operator, regardless of their names.
- The input may be scanned more than once, so it should be a materialized table or a cheap view of one.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
