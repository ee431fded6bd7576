"""LLM corpus preparation: archives, text extraction, filtering, deduplication and tokenization.

The operators take DataFrames of *documents* (``doc_id``, ``text``) or *pages* (``page_id``,
``url``, ``html``); ``jobs`` applies them to a data directory. Nothing else in the library imports
this package. Its code is pickled by value, so it does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
