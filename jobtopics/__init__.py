"""jobtopics: tag job positions with sustainability topics and build firm panels on Spark.

The library is a set of DataFrame operators (``jobtopics.operators``), column
expressions (``jobtopics.functions``), readers and writers (``jobtopics.sources``),
streaming jobs (``jobtopics.streaming``) and end-to-end jobs that compose them
(``jobtopics.plans``).  Every job is a lazy Spark plan; Catalyst and AQE choose
the physical strategy.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions of this package that run inside tasks travel with the task, so the
# workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
