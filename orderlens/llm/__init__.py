"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents; ``queries`` applies
them to the ``documents`` table with production parameters.  Nothing outside
this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Task code travels inside the job, so workers need only numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
