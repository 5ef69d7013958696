"""Employment stock-and-flow statistics from labour-market microdata, on PySpark."""

import sys

from pyspark import cloudpickle

from stockflow.config import MonthRange, Run

__all__ = ["MonthRange", "Run"]

# Pickle the helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
