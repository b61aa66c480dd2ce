"""marketspark: technical analysis of daily market bars on Spark.

Every function takes and returns DataFrames; Spark's optimizer plans the
work. Only two kernels run in Python workers (the exponential means and the
isolation forest), each as one grouped-map pass per ticker.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Grouped-map functions are shipped to Python workers by value, so workers
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
