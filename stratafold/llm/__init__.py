"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package, and only this package runs Python on executors.
"""

import sys

from pyspark import cloudpickle

# Pickle UDF code by value, so executors need NumPy, Arrow and the tokenizer libraries but do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
