"""Text preprocessing for LLM training: cleaning, deduplication, redaction, web archive I/O and tokenization."""

import sys

from pyspark import cloudpickle

# Serialize this package by value with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
