"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Its tasks run Python code that is pickled
by value, so executors need numpy, pyarrow and the tokenizer libraries but not crawlmill itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
