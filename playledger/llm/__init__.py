"""Text preprocessing for language model training: filtering, deduplication, scanning, tokenization and formatting.

Documents are rows with an integer `doc_id` and a `text` column. Most operators add columns to the input DataFrame,
replacing any existing column of the same name and passing the others through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
