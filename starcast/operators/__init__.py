"""DataFrame transformations and the models fitted on their output."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
