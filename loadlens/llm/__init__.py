"""Operators that turn a corpus into training data for language models.

Nothing else in the library imports this package. Its code is pickled by value and shipped with each
task, so executors need numpy, pandas, pyarrow and tokenizers, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
