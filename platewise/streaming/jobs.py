"""Shared helpers for starting streaming jobs and deduplicating their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from platewise.sources.folders import Folder
from platewise.sources.versions import UpsertTable
from platewise.workspace import scratch_scope, with_settings


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its output and checkpoint under `out`. `result` reads the output.

    `feeds_itself` marks a job that reads some of its own output as a source; see `streaming.state`.
    `settings` apply only to this stream, which copies the session configuration when it starts.
    """

    writer: DataStreamWriter
    out: Folder
    result: Callable[[], DataFrame]
    feeds_itself: bool = False
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self._start(self.writer.trigger(processingTime=every))

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        if not self.feeds_itself:
            self._start(self.writer.trigger(availableNow=True)).awaitTermination()
            return
        # The availableNow trigger lists files only once, so a batch would miss the previous batch's output.
        query = self.start(every="0 seconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        with with_settings(self.out.spark, self.settings):
            return writer.option(
                "checkpointLocation", (self.out / "checkpoint").path
            ).start()


def stream_session(spark: SparkSession, state_partitions: int = 0) -> SparkSession:
    """Return a session for streams with the given number of state partitions, or `spark` itself for 0.

    The partition count is fixed at the first start, so size it for future state growth. It defaults to the
    session's shuffle partition count. The caller's configuration is copied, not modified.
    """
    if not state_partitions:
        return spark
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session


def for_each_batch(
    stream: DataFrame,
    out: Folder,
    process_batch: Callable[[DataFrame, int], object],
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that calls `process_batch` with each batch's new or updated rows and its batch ID.

    Spark retries interrupted batches, so `process_batch` must be idempotent: it must read its tables as they
    were before that batch ID and write under that ID, as the tables in `sources.versions` do.
    """

    def process_in_scratch_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(out.spark):
            process_batch(batch, batch_id)

    return StreamJob(
        stream.writeStream.outputMode("update").foreachBatch(process_in_scratch_scope),
        out,
        read_result,
    )


def upsert_updates(aggregates: DataFrame, out: Folder, table: UpsertTable) -> StreamJob:
    """Build a job that upserts the updates of a streaming aggregation into `table`."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Force evaluation of an already committed batch, or Spark's state store won't advance.
            batch.write.format("noop").mode("append").save()
        table.upsert(batch, batch_id)

    return for_each_batch(aggregates, out, process_batch, table.read)


def deduplicate_within_batches(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate by `keys` within each Arrow batch, for streams where most rows are duplicates.

    Spark's streaming deduplication has no map-side step, so every duplicate would otherwise be shuffled.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate, stream.schema)
