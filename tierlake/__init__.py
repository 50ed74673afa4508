"""tierlake: turn periodic raw data deliveries into clean, partitioned tables.

Layers:

* landing -- delivered files, untouched, one folder per year and month;
* bronze  -- every landed row under one fixed schema, with lineage;
* silver  -- narrow, de-duplicated rows that pass the quality rules,
  partitioned by the event's period;
* reports -- aggregates and profiles over the layers.

Operators are lazy DataFrame transformations built from Spark built-ins;
jobs in :mod:`tierlake.plans` compose them for the taxi-trip data set.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (mapInPandas, applyInPandas) are
# shipped with their code, so executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
