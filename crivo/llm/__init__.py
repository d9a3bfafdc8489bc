"""Operators that turn a raw corpus into LLM training data. The rest of the library does not depend on them."""

import sys

from pyspark import cloudpickle

# Pickle the operators' Python code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
