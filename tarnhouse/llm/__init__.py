"""Text corpus preparation for language models: filtering, deduplication, mixing, search and tokenization.

Nothing else in the library imports this package. Its operators take a DataFrame and pass extra columns through
unchanged; an input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
