"""Operators that turn a raw text corpus into training data.

Each module holds one operator with its own interface; ``queries`` applies them to a
folder of tables.  Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the code of this package with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
