"""NumPy routines that run inside tasks, each on a batch or shard of bounded size.

They are sent along with the tasks, so executors need NumPy and PyArrow but not this package.
For that reason nothing here imports the rest of Starmill.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
