"""Operators that turn a web-scale text corpus into training data. Nothing else in the library imports them.

Operators take DataFrames and read only the columns they specify, so other columns may have any name. A document is
a row with a ``doc_id`` and a ``text``. ``plans`` binds each operator to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
