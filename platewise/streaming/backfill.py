"""Backfill a streaming job's state and outputs by replaying a stored table through it."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame

from platewise.operators.batches import batch_limits, batch_number
from platewise.sources.folders import Folder
from platewise.streaming.jobs import StreamJob
from platewise.workspace import scratch_scope


def backfill(
    job: StreamJob,
    input_dir: Folder,
    df: DataFrame,
    position: Column,
    n_batches: int = 3,
) -> None:
    """Write all rows of `df`, unchanged, to the job's input directory, in batches of increasing `position`.

    For each batch, the job resumes from its checkpoint and then stops, as a scheduled run would.
    """
    boundaries = batch_limits(df, position, n_batches)
    backfill_id = uuid.uuid4().hex
    with scratch_scope(input_dir.spark, within=job.out) as staging:
        batched = df.withColumn("batch", batch_number(position, boundaries))
        batched.write.partitionBy("batch").parquet((staging / "rows").path)
        for batch_index in range(len(boundaries)):
            batch_dir = (staging / "rows").partition("batch", str(batch_index))
            if batch_dir.exists():
                batch_dir.move_to(input_dir / f"{backfill_id}-{batch_index}")
                job.catch_up()
