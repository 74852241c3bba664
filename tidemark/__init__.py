"""Features, diagnostics and forecasts for any number of keyed time series, on Spark."""

import sys

from pyspark import cloudpickle

from tidemark.operators.series import SeriesFrame, SeriesSpec, order_series

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["SeriesFrame", "SeriesSpec", "order_series"]
