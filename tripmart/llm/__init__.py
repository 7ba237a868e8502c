"""Text corpus preparation for LLM training: filtering, deduplication, mixing and packing.

Operators take DataFrames with ``doc_id`` and ``text`` columns. They read only the columns they
specify, so additional columns can have any name. Reused intermediate results are materialized under
``spark.checkpoint.dir``, where they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
