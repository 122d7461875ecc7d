"""Operators that prepare text for training language models.

Nothing else in the library imports this package.  Its functions run inside
Python workers as well; they are pickled by value, so that executors need no
copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
