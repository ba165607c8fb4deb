"""Labelled training sets, data quality reports and traffic jam models built from road-sensor readings."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
