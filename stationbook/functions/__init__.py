"""Column expressions: validation rules, date arithmetic and the JSON and protobuf codecs."""

import sys

from pyspark import cloudpickle

# Pickle the codec helpers by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
