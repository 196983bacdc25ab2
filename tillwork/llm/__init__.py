"""Text corpus preparation for language model training: cleaning, scoring, search and mixing.

Operators take DataFrames with an integer ``doc_id`` and a ``text`` column; ``queries`` applies them
to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
