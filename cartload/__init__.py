"""Load, validate and analyse a retail chain's exports on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so this package does not need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
