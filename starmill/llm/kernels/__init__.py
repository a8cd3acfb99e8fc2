"""NumPy kernels that operate on a single text batch, bucket tile or bounded-size model.

Like ``starmill.kernels``, they are pickled by value and shipped with the tasks, so they must not
import the rest of Starmill.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
