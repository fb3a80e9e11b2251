"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and share these conventions:

- Null text is treated as an empty string, and a null ``doc_id`` or ``source`` is treated as a regular value.
- Documents are identified by the composite key of id and text, so rows that share only an id remain distinct.
- Extra columns are ignored or passed through. An output column overwrites an input column of the same name.
- Texts are never truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
