"""moodscope: sentiment and toxicity analytics over nested chat corpora, on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column-expression helpers (``functions``), readers and writers (``sources``),
ready-made jobs over a folder of Parquet tables (``plans``) and Structured
Streaming jobs (``streaming``).
"""

import sys

from pyspark import cloudpickle

# The few Python functions that run inside tasks (per-partition resampling,
# batched model scoring) are shipped by value, so executors need numpy and
# pandas but not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["schema"]
