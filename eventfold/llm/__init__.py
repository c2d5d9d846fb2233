"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer `doc_id` and a string `text`. Unless documented otherwise,
an operator preserves all input rows and columns and appends its output columns, replacing any
input column with the same name. Null text is treated as empty.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
