"""Corpus preparation for language-model training: scoring, filtering,
deduplication, mixing, tokenizing and sharding of documents and web pages."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
