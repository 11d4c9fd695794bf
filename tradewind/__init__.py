"""tradewind: Spark jobs for a CDN and market-data shop.

Access-log parsing and traffic reports, daily stock rollups, moving stock and
quote tables between delimited files, Parquet, JDBC databases, key-value item
stores and search indexes, and a logistic-regression fraud classifier - all
expressed with Spark's DataFrame, SQL, ML and Structured Streaming APIs.
"""

import sys

from pyspark import cloudpickle

# Python code that runs inside tasks (Arrow-batched pandas functions) is
# shipped by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "schemas"]
