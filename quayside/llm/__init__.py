"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenisation."""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value, so executors need its dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
