"""Train, evaluate and serve flight cancellation and delay models on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and
writers, ``streaming`` streaming jobs, and ``plans`` the end-to-end jobs that compose them.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle executor-side helpers by value so that this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
