"""Daily footfall time series: trends, seasonality, periodicity and forecasting."""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy code by value with task closures, so executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
