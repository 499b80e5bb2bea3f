"""A bank's card-fraud data mart on Apache Spark.

Ingests daily feeds and operational tables, and produces SCD Type 2 history tables, fraud alerts
and an incremental fraud report. See the README for an overview of the packages.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few Python helpers that run inside tasks by value, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
