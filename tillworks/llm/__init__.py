"""Text preprocessing for language model training: filtering, deduplication, mixing, formatting and output.

Operators take documents as a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nothing outside
this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
