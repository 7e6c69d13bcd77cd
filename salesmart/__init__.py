"""salesmart: sales-against-target analytics on Spark.

The library loads landing CSV files of sales and revenue targets into typed
tables, totals revenue per product in exact decimal arithmetic, decides which
products reached their target, stores results as described tables, and turns
plain-language requests into SQL models with a caller-supplied text generator.

Every job is a lazy DataFrame plan built from the public DataFrame / SQL API,
so Catalyst prunes columns, pushes filters into the Parquet scans and picks
the join strategy; Python runs on executors only where a per-row text rule has
no built-in equivalent.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the library's UDF code with each task, so Python workers run it
# without the package being installed or on their import path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
