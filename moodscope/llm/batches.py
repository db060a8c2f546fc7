"""Column functions that score texts in Arrow batches.

Python workers receive Arrow batches whose row count says nothing about their
size, so each batch is cut into runs of texts of about equal bytes before any
Python object is made from it. Memory per worker is then bounded by the run
size and the longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

RUN_BYTES = 2 << 20


def byte_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[pa.Array]:
    """Cut an array of strings into consecutive slices of about ``run_bytes``.

    A text longer than that is a slice of its own. An empty array gives itself.
    """
    import pyarrow.compute as pc

    if len(texts) == 0:
        yield texts
        return
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    run = np.cumsum(sizes + 1) // run_bytes
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        yield texts.slice(start, end - start)


def text_function(setup: Callable[[], Callable[[list], pa.Array]], return_type):
    """A column function of one text column.

    ``setup()`` runs once per task and returns the function that turns a list
    of texts (None for NULL) into an Arrow array of the same length. The
    column function is marked non-deterministic, so that filters on its result
    do not make Spark compute it twice.
    """

    @F.arrow_udf(return_type)
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = setup()
        for texts in batches:
            yield pa.concat_arrays([score(run.to_pylist()) for run in byte_runs(texts)])

    return scored.asNondeterministic()
