"""A financial news lakehouse on Apache Spark.

Fetched feeds and pages are converted to enriched article events, which are ingested raw (bronze), flattened and
deduplicated (silver), aggregated (gold), validated, and loaded into a warehouse.

* ``functions``: column expressions
* ``operators``: DataFrame transformations
* ``sources``: readers and writers
* ``plans`` and ``streaming``: end-to-end batch and streaming jobs
* ``queries``: every job and report, exposed as a function that takes a directory of input tables
"""

import sys

from pyspark import cloudpickle

# Pickle Python helpers by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
