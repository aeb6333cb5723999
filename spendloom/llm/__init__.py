"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as an empty string, and empty input produces an empty result;
- texts are processed whole, so each task needs enough memory for its longest text;
- duplicate rows are preserved: each occurrence is counted and returned;
- other columns are ignored or passed through; output columns replace inputs with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
