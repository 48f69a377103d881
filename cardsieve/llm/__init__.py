"""Text corpus preparation for LLM training: filtering, deduplication, mixing, sharding and web archives."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
