"""Read a file containing a single large JSON object in parallel.

A task that starts mid-file doesn't know its nesting depth or whether it is inside a string. Each byte range
is therefore first summarized for both string states: quote count, net depth change and shallowest comma.
Cumulative sums of the quote counts and then the depth changes determine the actual state, and so which of these
commas separate top-level members. The file is split at those commas and each part is read as a standalone object.

The split points need no separate validation: if every part is a well-formed, non-empty object, so is the file.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from platewise.sources.folders import Folder
from platewise.sources.local import local_frame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_MEMBER_BYTES = 128 << 20

_DEPTH_SCHEMA = "struct<gain: bigint, comma_depth: bigint, comma: bigint>"
_SUMMARY_SCHEMA = (
    f"struct<n_quotes: bigint, outside: {_DEPTH_SCHEMA}, inside: {_DEPTH_SCHEMA}>"
)
_RANGES_PER_TASK = 8
_LOOK_BACK_BYTES = 4096


def read_object_parts(
    source: Folder, file_sizes: dict[str, int], range_bytes: int
) -> DataFrame:
    """Split the files in `file_sizes` into rows of `file_id`, `part_start`, `is_whole` and `body`.

    `source` is a folder or a single file. Each body holds about `range_bytes` of members wrapped in braces,
    and `is_whole` is true if it is the file's only part. A range that runs for `MAX_MEMBER_BYTES`
    without reaching the end of a member is not read and has an empty body.
    """
    spark = source.spark
    n_ranges = sum(-(-size // range_bytes) for size in file_sizes.values())
    n_tasks = min(
        n_ranges,
        max(spark.sparkContext.defaultParallelism, n_ranges // _RANGES_PER_TASK),
    )
    ranges = (
        local_frame(spark, file_sizes.items(), "file_id string, size bigint")
        .withColumn(
            "start", explode(sequence(lit(0), col("size") - 1, lit(range_bytes)))
        )
        .withColumn("end", least(col("start") + range_bytes, "size"))
    )
    summaries = _read_ranges(
        ranges.repartition(n_tasks, "file_id", "start"),
        source,
        _summarize_range,
        _SUMMARY_SCHEMA,
    )
    max_part_bytes = 2 * range_bytes + MAX_MEMBER_BYTES

    def read_part(file: pa.NativeFile, start: int, end: int) -> bytes:
        return (
            file.read_at(end - start, start)
            if start < end <= start + max_part_bytes
            else b""
        )

    parts = _read_ranges(
        _align_ranges(summaries).repartition(n_tasks, "file_id", "start"),
        source,
        read_part,
        "binary",
    )
    is_first = col("start") == 0
    is_last = col("end") == col("size")
    body = concat_ws(
        "", when(~is_first, "{"), col("found").cast("string"), when(~is_last, "}")
    )
    return parts.select(
        "file_id",
        col("start").alias("part_start"),
        (is_first & is_last).alias("is_whole"),
        body.alias("body"),
    )


def _align_ranges(summaries: DataFrame) -> DataFrame:
    """Return `start` and `end` offsets aligned to the first top-level comma of each range that has one."""
    file_window = Window.partitionBy("file_id").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    in_string = zeroifnull(F.sum("found.n_quotes").over(preceding_window)) % 2 == 1
    comma_depth = zeroifnull(F.sum("holds.gain").over(preceding_window)) + col(
        "holds.comma_depth"
    )
    starts = array(
        when(col("start") == 0, 0), when(col("depth") == 1, col("holds.comma") + 1)
    )
    return (
        summaries.withColumn(
            "holds",
            when(in_string, col("found.inside")).otherwise(col("found.outside")),
        )
        .withColumn("depth", comma_depth)
        .select("file_id", "size", explode(array_compact(starts)).alias("start"))
        .withColumn("end", coalesce(lead("start").over(file_window) - 1, "size"))
    )


def _read_ranges(
    ranges: DataFrame,
    source: Folder,
    read_fn: Callable[[pa.NativeFile, int, int], object],
    result_type: str,
) -> DataFrame:
    """Apply `read_fn` to each row's file from `start` to `end` and add the result as the `found` column."""
    uri = source.task_uri()
    is_folder = source.is_folder()
    data_type = DataType.fromDDL(result_type)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for index, row in enumerate(batch.to_pylist()):
                with fs.open_input_file(
                    f"{root}/{row['file_id']}" if is_folder else root
                ) as file:
                    result = pa.array(
                        [read_fn(file, row["start"], row["end"])],
                        to_arrow_type(data_type),
                    )
                yield batch.slice(index, 1).append_column("found", result)

    return ranges.mapInArrow(
        read_partition, StructType(list(ranges.schema)).add("found", data_type)
    )


def _summarize_range(file: pa.NativeFile, start: int, end: int) -> tuple:
    """Return a range's unescaped quote count and its depth summaries for starting outside and inside a string."""
    pending_escape = b"\\" * (_backslashes_before(file, start) % 2)
    masked = (
        (pending_escape + file.read_at(end - start, start))
        .replace(b"\\\\", b"  ")
        .replace(b'\\"', b"  ")
    )
    data = np.frombuffer(masked, np.uint8, offset=len(pending_escape))
    offsets = np.flatnonzero(np.isin(np.arange(256), list(b'"{}[],'))[data])
    tokens = data[offsets]
    n_quotes = np.cumsum(tokens == ord('"'))
    summaries = [
        _nesting_depths(tokens[mask], start + offsets[mask])
        for mask in (n_quotes % 2 == 0, n_quotes % 2 == 1)
    ]
    return int(n_quotes.max(initial=0)), *summaries


def _nesting_depths(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[int, int | None, int | None]:
    """Return the net depth change of unquoted tokens, and the depth and offset of the first minimum-depth comma."""
    deltas = np.isin(tokens, list(b"{[")).astype(np.int64) - np.isin(
        tokens, list(b"}]")
    )
    depths = np.cumsum(deltas)
    commas = np.flatnonzero(tokens == ord(","))
    if not len(commas):
        return int(deltas.sum()), None, None
    shallowest = commas[depths[commas].argmin()]
    return int(deltas.sum()), int(depths[shallowest]), int(offsets[shallowest])


def _backslashes_before(file: pa.NativeFile, offset: int) -> int:
    start = offset
    while start:
        length = min(start, _LOOK_BACK_BYTES)
        start -= length
        if stripped := file.read_at(length, start).rstrip(b"\\"):
            return offset - start - len(stripped)
    return offset
