"""Prepare a text corpus for training language models: filter, deduplicate, mix and tokenize it.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` and share this contract:

- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- A null text is treated as an empty string, and a null ``doc_id`` sorts last.
- Rows with the same id and text are all retained and get the same result, unless the operator
  assigns row numbers.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
