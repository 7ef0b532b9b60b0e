"""Operators that prepare a text corpus for training a language model.

Each module implements one operator. Documents are rows with an integer `doc_id` and a `text`; both
may be null or duplicated. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side code by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
