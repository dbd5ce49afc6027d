"""Have a model complete prompts, across the cluster."""

import sys

from pyspark import cloudpickle

# This package holds the only code that runs in Python workers. Tasks carry it with them, so the
# library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
