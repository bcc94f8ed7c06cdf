"""LLM training data preparation: filtering, deduplication, scoring, formatting and packing.

Each module implements one DataFrame operator. :mod:`marginbook.llm.jobs` applies them to a directory of tables, and
:mod:`marginbook.llm.kernels` contains the NumPy routines that run inside their tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
