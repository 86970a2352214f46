"""Preparing text corpora for language-model training: filtering, de-duplication,
decontamination, personal-data surrogates, tokenisation, sharding and language labels.

Each module takes DataFrames and returns DataFrames; the ``*_job(spark, folder)`` functions
read ``<folder>/<table>.parquet`` and apply an operator to the whole table.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
