"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

Documents are rows with a long ``doc_id`` and a string ``text``. Each operator's docstring describes how it handles
nulls, duplicate rows and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party packages but not this one.
# These functions must reference imported names, since referencing a whole module would pull in the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
