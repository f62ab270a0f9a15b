"""Operators that turn a crawled text corpus into training data for language models.

Documents are rows with `doc_id` and `text` columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
