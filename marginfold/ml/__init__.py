"""``pyspark.ml`` stages for cleaning, encoding and kernel classification, plus hyperparameter tuning."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used in tasks by value, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
