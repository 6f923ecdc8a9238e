"""Operators that turn a raw corpus into training data for language models.

A *corpus* is a DataFrame with a bigint ``doc_id`` and a string ``text``. Operators read only their documented
columns, so extra columns may have any name. Null text is treated as empty, text is never truncated, and empty
input produces empty output.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors can run its UDFs without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
