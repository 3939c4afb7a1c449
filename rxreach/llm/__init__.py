"""Operators that prepare a text corpus for training language models.

All text operators read ``doc_id`` and ``text`` and follow these rules, plus any in their own docstrings:

* Null text is treated as empty. Rows with a null id cannot be referenced in a result and are skipped.
* Rows with duplicate ids each produce a result row, computed from their own text.
* Other columns are ignored regardless of their names, and empty input produces empty output.
* Texts are processed whole. A task's memory is bounded by a batch of rows or by the longest text.

Reused results are materialized as tables under ``spark.checkpoint.dir``, so losing an executor only causes task
retries. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
