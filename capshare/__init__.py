"""Spark jobs that build, profile and model a panel of player statistics and salaries."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python worker helpers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
