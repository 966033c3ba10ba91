"""Prepare text for language-model training: extract, filter, deduplicate, mix and tokenize.

Every operator takes and returns DataFrames. Operators that add columns overwrite only those that
share a name with an output column, and preserve all other input columns regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle the array code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
