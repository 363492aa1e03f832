"""Roll a stream over to a new directory, migrating only the state it still needs.

A stream's directory grows without bound. Its state store retains every key ever looked up, and its tables retain
every superseded row, including old passwords. Like log rotation, a rollover starts a new directory, seeded with
only the live rows. The old directory isn't modified: its outputs stay there, and the rest can be cleaned up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewise.sources.folders import Folder
from platewise.sources.local import local_frame
from platewise.streaming.accounts import hand_over_accounts
from platewise.streaming.runs import hand_over_runs
from platewise.workspace import scratch_scope

# Keyed by the table whose presence identifies the type of stream that wrote a directory.
_ROLLOVER_HANDLERS = {"outcomes": hand_over_accounts, "runs": hand_over_runs}


def roll_over(old: Folder, new: Folder) -> DataFrame:
    """Migrate a stopped stream's state from `old` to `new`, and return each migrated `table` with its `n_rows`.

    The combined output of both directories matches an uninterrupted stream, even if rows are delivered to both.
    State is staged and renamed to `new` only when complete, so an interrupted rollover is safe to retry.
    """
    handler = next(
        (
            handler
            for table, handler in _ROLLOVER_HANDLERS.items()
            if (old / table).exists()
        ),
        None,
    )
    if handler is None:
        raise ValueError(f"No stream has answered commands or followed runs in {old}.")
    if _last_batch(old, "offsets") != _last_batch(old, "commits"):
        raise ValueError(
            f"The stream in {old} has an unfinished batch. Let it catch up first."
        )
    if new.exists():
        raise ValueError(f"{new} exists already.")
    with scratch_scope(new.spark, within=new / "..") as staging:
        tables = handler(old, staging / "next")
        row_counts = [(name, df.count()) for name, df in tables.items()]
        (staging / "next").move_to(new)
    return local_frame(new.spark, row_counts, "table string, n_rows bigint")


def _last_batch(out: Folder, log: str) -> int | None:
    """Return the latest batch ID in a checkpoint log, or None if there is none.

    Spark writes a file named after each batch to `offsets` when it starts and to `commits` when it completes.
    """
    log_dir = out / "checkpoint" / log
    return (
        max(map(int, log_dir.file_sizes()), default=None) if log_dir.exists() else None
    )
