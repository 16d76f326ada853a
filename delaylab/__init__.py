"""delaylab: flight-delay analysis and prediction on Spark.

The package cleans scheduled-trip records, enriches them with weather
through daily and time-interval joins, learns features on training data
and applies them to new data, answers exploratory questions with
distributed aggregates and hypothesis tests, and tunes, scores and applies
regression models.

Layout:

* ``sources``   - declared schemas, readers, curation and table writers.
* ``functions`` - stateless ``Column`` expressions (clock times, binnings, places).
* ``operators`` - DataFrame operators: cleaning, weather joins, encoders,
  transforms, reports, statistics and models.
* ``plans``     - named end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of enrichment and scoring.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions shipped to Python workers (pandas UDFs) travel by value, so
# executors run them whether or not this package is installed there.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
