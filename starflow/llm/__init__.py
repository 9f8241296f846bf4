"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Other columns are passed
through or ignored, and an output column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
