"""Operators for preparing text corpora: cleaning, near duplicates, mixing, sharding and labelling of documents.

Every operator takes DataFrames and names its input columns as arguments. `queries` holds one ready-made
job per operator over the `documents` table and its companions.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with them, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
