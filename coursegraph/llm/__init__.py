"""Operators for preparing language-model training data with Spark.

Functions that run inside Python tasks are shipped with their code, so the
executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
