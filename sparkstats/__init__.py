"""sparkstats: automatic exploratory statistics on Spark DataFrames.

Profiling, estimates, hypothesis tests, chart data, findings and audits for
questionnaire tables, computed for many segments at once with native Spark
aggregations. See README.md for the operator list.
"""

import sys

from pyspark import cloudpickle

# Functions shipped to Python workers (pandas UDFs, grouped maps) are pickled
# by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
