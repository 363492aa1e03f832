"""Request rates and sessions for the account service, updated incrementally from out-of-order events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    window,
)

from platewise.accounts.commands import FIELDS_BY_OP, LOGIN, is_complete, is_op
from platewise.accounts.requests import validate_requests
from platewise.functions.dates import epoch_micros
from platewise.sources.folders import Folder
from platewise.sources.versions import DELETED, UpsertTable
from platewise.streaming.jobs import StreamJob, upsert_updates
from platewise.streaming.state import StateLookup, with_state

_SESSION_COUNTS = ("n_commands", "n_logins", "n_changes")


def watch_requests(
    requests: DataFrame, out: Folder, length: str = "1 hour", every: str = "15 minutes"
) -> StreamJob:
    """Maintain `request_rates`: total and invalid request counts per sliding window and op."""
    schema = "window_start timestamp_ntz, op string, n_requests bigint, n_invalid bigint, invalid_share double"
    table = UpsertTable(out / "request_rates", schema, ["window_start", "op"])
    op = when(is_op(*FIELDS_BY_OP), col("op")).otherwise("other")
    validated_df = validate_requests(requests).select(
        "seq", "received_at", op.alias("op"), "valid"
    )
    rates_df = (
        validated_df.dropDuplicates(["seq"])
        .groupBy(window("received_at", length, every), "op")
        .agg(count("*").alias("n_requests"), count_if(~col("valid")).alias("n_invalid"))
        .withColumns(
            {
                "window_start": col("window.start"),
                "invalid_share": col("n_invalid") / col("n_requests"),
            }
        )
    )
    return upsert_updates(rates_df, out, table)


def track_sessions(
    commands: DataFrame, out: Folder, max_pause: timedelta = timedelta(minutes=30)
) -> StreamJob:
    """Maintain `sessions`: commands sessionized by email, with no inactivity gap longer than `max_pause`.

    Spark's session windows must either drop late rows or emit every session in every batch. Here a
    batch rewrites only the sessions that it starts, extends or merges. To find them, time is bucketed into
    slots of width `max_pause`, so a session gap never fits inside one slot. The state store indexes a session
    by every slot it spans, and each command looks up its own slot and the two adjacent ones.
    """
    count_fields = ", ".join(f"{name} bigint" for name in _SESSION_COUNTS)
    schema = f"email string, started_at timestamp_ntz, ended_at timestamp_ntz, {count_fields}"
    sessions = UpsertTable(out / "sessions", schema, ["email", "started_at"])
    slots = UpsertTable(
        out / "slots", f"{schema}, slot bigint", ["email", "slot"], merge_every=None
    )

    def explode_slots(first: Column, last: Column) -> Column:
        return explode(sequence(first, last)).alias("slot")

    def upsert_sessions(batch_df: DataFrame, version: int, state_df: DataFrame) -> None:
        changes_df = _session_changes(
            state_df.drop("slot").distinct(),
            _aggregate_by_slot(batch_df, max_pause),
            max_pause,
        )
        upserted_df = sessions.upsert(changes_df, version).filter(~col(DELETED))
        spanned_slots = explode_slots(
            _time_slot("started_at", max_pause), _time_slot("ended_at", max_pause)
        )
        slots.upsert(upserted_df.select("*", spanned_slots), version)

    complete_df = commands.filter(is_complete()).select(
        "seq", "email", "issued_at", "op"
    )
    command_slot = _time_slot("issued_at", max_pause)
    lookup = StateLookup(
        slots,
        complete_df.select("email", explode_slots(command_slot - 1, command_slot + 1)),
    )
    return with_state(
        complete_df.dropDuplicates(["seq"]),
        [lookup],
        out,
        upsert_sessions,
        sessions.read,
    )


def _time_slot(time_col: str, max_pause: timedelta) -> Column:
    micros = epoch_micros(col(time_col))
    width = lit(max_pause // timedelta(microseconds=1))
    return call_function("div", micros - pmod(micros, width), width)


def _aggregate_by_slot(commands: DataFrame, max_pause: timedelta) -> DataFrame:
    """Pre-aggregate commands to one row per email and slot, which bounds the row count for hot keys."""
    return (
        commands.groupBy("email", _time_slot("issued_at", max_pause).alias("slot"))
        .agg(
            F.min("issued_at").alias("started_at"),
            F.max("issued_at").alias("ended_at"),
            count("*").alias("n_commands"),
            count_if(is_op(LOGIN)).alias("n_logins"),
            count_if(~is_op(LOGIN)).alias("n_changes"),
        )
        .drop("slot")
    )


def _session_changes(
    existing_df: DataFrame, activity_df: DataFrame, max_pause: timedelta
) -> DataFrame:
    """Return upserts for sessions with new activity, and deletes for the existing sessions merged into them."""
    spans_df = existing_df.withColumn("is_new", lit(False)).unionByName(
        activity_df.withColumn("is_new", lit(True))
    )
    email_window = Window.partitionBy("email").orderBy("started_at", "is_new")
    gap = col("started_at") - F.max("ended_at").over(
        email_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("email", "session_start")
    return (
        spans_df.withColumn("opens", coalesce(gap > lit(max_pause), lit(True)))
        .withColumn(
            "session_start",
            F.max(when(col("opens"), col("started_at"))).over(email_window),
        )
        .withColumns(
            {
                "is_touched": bool_or("is_new").over(session_window),
                "ended_at": F.max("ended_at").over(session_window),
                **{name: F.sum(name).over(session_window) for name in _SESSION_COUNTS},
            }
        )
        .filter(col("is_touched") & (col("opens") | ~col("is_new")))
        .withColumn(DELETED, ~col("opens"))
    )
