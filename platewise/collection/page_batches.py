"""Limit how much HTML a Python task holds in memory, since the parsed data is several times larger than the input."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_BYTES = 4 << 20
# Spark sends 64 MB batches by default, and a task still holds one batch while it receives the next.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}


def in_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield all rows in order as zero-copy slices, ending each slice once its `html` reaches `BATCH_BYTES`."""
    start, n_bytes = 0, 0
    for end, size in enumerate(pc.binary_length(batch["html"]).to_pylist(), 1):
        n_bytes += size or 0
        if n_bytes >= BATCH_BYTES or end == len(batch):
            yield batch[start:end]
            start, n_bytes = end, 0
