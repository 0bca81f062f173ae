"""Operators that turn crawled pages and raw documents into training data for language models.

Nothing else in the library depends on this package. Its operators read only the specified columns,
so other input columns cannot cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
