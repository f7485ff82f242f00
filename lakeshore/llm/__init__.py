"""Operators that prepare text for training language models.

Each module holds one operator as a function from DataFrame to DataFrame, and the
query that applies it to a folder of tables. The functions that run inside tasks are
sent along with the job, so executors need numpy and pyarrow but not this package; byte-pair
encoding also needs regex and pyahocorasick there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
