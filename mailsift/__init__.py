"""Mailsift: clean, label, mine and classify job application emails with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors need
# numpy and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
