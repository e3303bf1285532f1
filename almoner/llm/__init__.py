"""Operators for preparing a text corpus as language model training data.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column, and never truncate the input text.
Unless documented otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes as the replacement character.
- Each row is a separate document, so duplicate rows produce duplicate results and a null `doc_id` stays null.
- Other columns are ignored regardless of their names. Filters and text transforms pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
