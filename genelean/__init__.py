"""Load, validate and analyse gene dependency screens on Apache Spark.

A screen knocks out one gene at a time in a cancer cell line (a "model") and scores the effect on
viability. A lower score indicates a stronger dependency on that gene.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so executors need NumPy, pandas and PyArrow
# but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
