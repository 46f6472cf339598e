"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, ``docs`` is a DataFrame with an integer ``doc_id`` and a string ``text``,
and null text is treated as empty. Other columns never affect the result. When an operator passes
them through, an output column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
