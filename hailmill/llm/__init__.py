"""Training corpus preparation: filtering, deduplication, search, mixing and packing.

Operators read ``doc_id`` and ``text`` unless documented otherwise. Code that runs NumPy in tasks is
pickled by value, so executors need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
