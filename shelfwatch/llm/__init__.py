"""Operators that prepare text corpora for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

from shelfwatch.operators import components

# Pickle helpers by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(components)
