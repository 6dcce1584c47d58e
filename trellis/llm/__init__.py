"""Operators for preparing text corpora for language-model training.

Each module holds one operator over a DataFrame of documents (or vectors);
`jobs` applies them to the tables of a location. Nothing outside this package
imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
