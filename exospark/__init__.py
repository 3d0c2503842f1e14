"""Exome sequencing cohorts on Spark: from raw read pairs to the genes associated with an ordinal trait."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the array kernels by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
