"""Operators that prepare a text corpus for language model training. See this package's ``README.md`` for an overview.

Document tables have ``doc_id`` and ``text`` columns; vector tables have ``vec_id`` and ``embedding``.
Unless an operator documents otherwise:

* null text is treated as an empty string, and empty input produces empty output;
* rows with a null id are excluded from comparisons;
* rows with the same id are treated as one document, and each row receives a result;
* other columns are ignored or passed through, except that an added column replaces one of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
