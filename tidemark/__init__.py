"""tidemark: Spark-native jobs for a medallion lakehouse.

Two workloads share the library. The retail side turns event and
change-data topics into bronze envelope rows and a silver star schema
(type-2 dimensions, facts with temporal lookups). The market side turns
trades, bars, quotes and security definitions into clean candles, a gold
daily summary, serving queries and technical indicators. Smaller jobs cover
news ingest, container log ETL and metric rollups.

Every job is a DataFrame -> DataFrame function; nothing is collected to the
Spark driver.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python code that runs inside tasks (pandas group functions, pandas UDFs)
# travels with the task by value, so executors need not have this package
# installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
