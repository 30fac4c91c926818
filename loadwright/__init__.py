"""loadwright: load data into target tables, set bad rows aside, and audit every load.

Functions of this package that run inside Python workers (Arrow-batched UDFs
and ``mapInPandas`` senders) are pickled by value, so executors need not have
the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
