"""Ingest, clean, average and serve daily stock-price bars with PySpark."""

import sys

from pyspark import cloudpickle

# Pickle task-side Python helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
