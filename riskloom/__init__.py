"""riskloom: insurance feature engineering and rating on Apache Spark.

The library turns raw insurance tables (customer histories, policies, claims,
card transactions, quote requests, feature-server request logs and raw
message topics) into feature views, point-in-time training sets, priced
quotes, claim and transaction aggregates and request-log analytics, using the
DataFrame API and Structured Streaming.

Layout:

* ``riskloom.schemas``     declared table schemas, the consolidated view, feature
                           groups and feature services
* ``riskloom.sources``     typed table reads, warehouse and relational sinks
* ``riskloom.functions``   column builders: rounding, rating factors, tiers, keys
* ``riskloom.operators``   DataFrame -> DataFrame building blocks
* ``riskloom.plans``       the named jobs, each a function of (spark, data_dir)
* ``riskloom.streaming``   topic decoding and Structured Streaming jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside tasks (the per-claim state
# function, on-demand transforms) are shipped by value, so executors need not
# have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
