"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents, pages or vectors;
:mod:`partsledger.llm.queries` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel by value, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
