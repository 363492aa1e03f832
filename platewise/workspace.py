"""Storage for intermediate tables, and for job outputs when the caller specifies no folder.

Both are stored in the shared folder `spark.checkpoint.dir`, so they survive executor loss.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from platewise.sources.folders import Folder, ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_ROW_GROUP_BYTES = 128 << 20

_open_scope: ContextVar[ScratchFolder | None] = ContextVar("open_scope", default=None)
_saved_settings: dict[tuple[SparkSession, str], list[str | None]] = defaultdict(list)
_settings_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> Folder:
    """Return the cluster's shared folder. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="platewise-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return the folder at `out_dir` if given, otherwise a new one under the shared folder."""
    if out_dir is not None:
        return Folder(spark, out_dir)
    return shared_folder(spark) / f"output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate their lineage by writing them to scratch storage.

    Unlike a cache, the written table survives executor loss, gives the planner accurate size
    statistics and supports column pruning. It lasts until the enclosing `scratch_scope` exits,
    or until the application ends if there is none.
    """
    return _new_scratch_path(rows.sparkSession).write(rows, mode="errorifexists")


@contextmanager
def scratch_scope(
    spark: SparkSession, within: Folder | None = None
) -> Iterator[Folder]:
    """Provide a scratch folder for the tables materialized in this block, and remove it on exit."""
    scratch = ScratchFolder(within or shared_folder(spark))
    token = _open_scope.set(scratch)
    try:
        yield scratch
    finally:
        _open_scope.reset(token)
        scratch.remove()


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope for intermediate tables, and yield a function that materializes the result outside it."""
    result_dir = _new_scratch_path(spark)
    with scratch_scope(spark):
        yield lambda rows: result_dir.write(rows, mode="errorifexists")


def iterate(
    initial_df: DataFrame, step: Callable[[DataFrame], DataFrame | None]
) -> DataFrame:
    """Apply `step` until it returns None, and return the last state, materialized.

    Each state is written before the next step and removed after it, along with any tables the step materializes.
    """
    spark = initial_df.sparkSession
    result_dir = _new_scratch_path(spark)
    with scratch_scope(spark) as scratch:
        current_dir = ScratchFolder(scratch)
        state_df = current_dir.write(initial_df, mode="append")
        while True:
            with scratch_scope(spark):
                next_df = step(state_df)
                if next_df is None:
                    current_dir.move_to(result_dir)
                    return result_dir.read(state_df.schema)
                previous_dir, current_dir = current_dir, ScratchFolder(scratch)
                state_df = current_dir.write(next_df, mode="append")
            previous_dir.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete each action's shuffle files when it ends, instead of waiting for garbage collection.

    A job whose steps are materialized then only needs enough shuffle disk space for its largest step.
    """
    return with_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. The originals are restored when the last overlapping block exits."""
    with _settings_lock:
        for name, value in settings.items():
            _saved_settings[spark, name].append(spark.conf.get(name, None))
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name in settings:
                if (previous_value := _saved_settings[spark, name].pop()) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, previous_value)


def without_write_sorts(spark: SparkSession, max_files: int) -> SparkSession:
    """Return a copy of the session whose partitioned writes use concurrent file writers instead of sorting all rows.

    One file's usual row group buffer is divided among the writers. A task that reaches `max_files` sorts its
    remaining rows. `with_settings` is unsafe here: another job's write fails if this changes after it was planned.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", max_files)
    session.conf.set("parquet.block.size", _ROW_GROUP_BYTES // max_files)
    return session


def _new_scratch_path(spark: SparkSession) -> Folder:
    scratch = _open_scope.get()
    if scratch is None:
        scratch = ScratchFolder(shared_folder(spark))
        scratch.remove_on_exit()
    return scratch / uuid.uuid4().hex
