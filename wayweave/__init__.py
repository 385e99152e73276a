"""Build walking, waterway, power and road networks from map data on Spark, and query them."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
