"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise,
null text is treated as empty, empty input produces empty output, and extra columns pass through
unchanged. A column added by an operator replaces any existing column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
