"""Operators that turn raw web text into training data for language models.

The rest of the library does not depend on this package. Its operators read the columns ``doc_id`` and ``text``
unless documented otherwise, and ``queries`` applies each of them to a dataset folder.
"""

from pyspark import cloudpickle

import quotelake

# Pickle task functions by value, so executors need numpy and Arrow but do not need this library installed.
cloudpickle.register_pickle_by_value(quotelake)
