"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer `doc_id` and a `text`. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
