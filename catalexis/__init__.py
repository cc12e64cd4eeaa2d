"""catalexis: search-corpus builds for retail catalogues on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python functions of this package (pandas UDFs, applyInPandas bodies) are
# shipped to executors by value, so a job runs even where the package is not
# installed on the executors' Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
