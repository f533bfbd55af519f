"""Smart-home sensor analytics on Spark.

The library answers three questions for every home at once, keyed by ``home_id``:

* what power the devices draw (deduplicated readings, peaks, totals, gap-filled
  series and box statistics),
* how active the residents were each day (noise-filtered daily event counts labelled
  high, medium or low against a seeded sample band),
* which days were unusual (end-anchored interval counts, per-home z-scores and a
  per-home sequence-reconstruction model with a 90th-percentile error threshold).

Modules:

``functions``  column expressions (time parsing, noise rules, id extraction, sampling)
``operators``  DataFrame-to-DataFrame building blocks
``plans``      end-to-end jobs that read the landing tables and return results
``sources``    readers and writers for tables, workbooks and count files
``streaming``  incremental jobs over arriving activity events
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# Python tasks (pandas UDFs, grouped model fits) carry this package's code with them,
# so executors need no separate installation of it.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
