"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with a bigint `doc_id` and a string `text`. Unless an operator documents otherwise:

* null text is treated as empty, and text is never truncated;
* `doc_id` may be null or duplicated, and every input row gets a result; null ids sort last;
* an empty input produces an empty result;
* extra columns, regardless of name, are ignored by reports and passed through unchanged by filters.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
