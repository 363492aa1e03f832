"""Streaming jobs for the account service.

Each batch looks up its accounts by email in Spark's state store (see `streaming.state`). It then uses the
same replay logic as a full log, which runs in the JVM and spreads a hot email key across many tasks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from platewise.accounts import replay
from platewise.accounts.commands import (
    DELETE,
    REGISTER,
    UPDATE_PASSWORD,
    is_complete,
    is_op,
)
from platewise.accounts.requests import validate_requests
from platewise.functions.dates import epoch_micros
from platewise.operators.parallel import run_concurrently
from platewise.operators.timeline import min_fold, sum_fold
from platewise.sources.folders import Folder
from platewise.sources.tables import SCHEMAS
from platewise.sources.user_store import ACCOUNT_COLUMNS
from platewise.sources.versions import DELETED, AppendTable, UpsertTable
from platewise.streaming.jobs import StreamJob
from platewise.streaming.state import StateLookup, with_state
from platewise.workspace import materialize

_ACCOUNT_SCHEMA = f"{SCHEMAS['user_accounts']}, last_seq bigint"
_COMMAND_SCHEMA = (
    f"seq bigint, op string, {SCHEMAS['user_accounts']}, new_password string"
)
_OUTCOME_SCHEMA = "seq bigint, op string, email string, outcome string"


def serve_requests(requests: DataFrame, out: Folder, users: DataFrame) -> StreamJob:
    """Write one row per request to `outcomes` and maintain `accounts`, seeded from `users`.

    `seq` must increase across batches. A request at or below the maximum `seq` of earlier batches goes to
    `set_aside` unapplied. It is either a duplicate or out of order (see `read_unprocessed_commands`).
    """
    accounts = _init_account_table(out, users)
    outcomes = AppendTable(out / "outcomes", f"{_OUTCOME_SCHEMA}, username string")

    def process_batch(batch: DataFrame, batch_id: int, state: DataFrame) -> None:
        accepted, high_water_mark = _apply_high_water_mark(
            batch, array("seq"), out, batch_id
        )
        commands = accepted.filter("valid").drop("valid")
        replayed = replay.apply_in_order(
            state, commands.distinct(), replay.plan_email_timeline(commands)
        )
        processed = materialize(
            replayed.dropna(subset=["seq"]).withColumn(
                "username", col("account.username")
            )
        )
        changed = _latest_account_state(processed.filter(_is_account_change()))
        invalid = (
            accepted.filter(~col("valid"))
            .select("seq", "op", lit("invalid").alias("outcome"))
            .distinct()
        )
        run_concurrently(
            out.spark,
            lambda: accounts.upsert(
                changed.withColumn(DELETED, col("password").isNull()), batch_id
            ),
            lambda: outcomes.append(
                processed.unionByName(invalid, allowMissingColumns=True),
                batch_id,
                mark=high_water_mark,
            ),
        )

    validated = validate_requests(requests.select("seq", "op", "body")).select(
        *replay.COMMAND_COLUMNS, "valid"
    )
    return with_state(
        validated,
        [StateLookup(accounts, validated.filter("valid"))],
        out,
        process_batch,
        outcomes.read,
        col("seq"),
    )


def apply_on_arrival(commands: DataFrame, out: Folder, users: DataFrame) -> StreamJob:
    """Process commands in `arrived_at` order, without ever revising an outcome.

    A command is `late` if one with a higher `seq` for the same email arrived first. It isn't applied,
    and is also written to `late_commands`. `accounts` tracks the maximum `seq` per email, with a null
    password if the email has no account. (`arrived_at`, `seq`) must increase across batches; commands
    that violate this order are written to `set_aside`, as in `serve_requests`.
    """
    accounts = _init_account_table(out, users)
    outcomes = AppendTable(out / "outcomes", _OUTCOME_SCHEMA)
    late_commands = AppendTable(out / "late_commands", SCHEMAS["user_commands"])
    arrival_micros = epoch_micros(col("arrived_at"))

    def process_batch(batch: DataFrame, batch_id: int, state: DataFrame) -> None:
        accepted, high_water_mark = _apply_high_water_mark(
            batch, array(arrival_micros, "seq"), out, batch_id
        )
        timeline = replay.plan_email_timeline(accepted)
        with_last_seq = timeline.hot.join(
            accepted.distinct(),
            state.select("email", "last_seq"),
            spread_by=["seq"],
            how="left",
        )
        is_late = (col("seq") < col("last_seq")) | (
            col("next_arrival") < col("arrived_at")
        )
        flagged = materialize(
            timeline.after(
                with_last_seq, next_arrival=min_fold(col("arrived_at"))
            ).select(*batch.columns, is_late.eqNullSafe(True).alias("is_late"))
        )
        late = flagged.filter("is_late").withColumn("outcome", lit("late"))
        on_time = flagged.filter(~col("is_late")).select(*replay.COMMAND_COLUMNS)
        existing_accounts = state.dropna(subset=["password"])
        replayed = materialize(
            replay.apply_in_order(existing_accounts, on_time, timeline)
        )
        batch_outcomes = replayed.dropna(subset=["seq"]).unionByName(
            late, allowMissingColumns=True
        )
        run_concurrently(
            out.spark,
            lambda: accounts.upsert(
                _latest_account_state(replayed).dropna(subset=["last_seq"]), batch_id
            ),
            lambda: late_commands.append(late, batch_id),
            lambda: outcomes.append(batch_outcomes, batch_id, mark=high_water_mark),
        )

    complete = commands.filter(is_complete())
    return with_state(
        complete,
        [StateLookup(accounts, complete)],
        out,
        process_batch,
        outcomes.read,
        arrival_micros,
    )


def read_unprocessed_commands(out: Folder) -> DataFrame:
    """Return the out-of-order commands that `serve_requests` or `apply_on_arrival` skipped and never processed."""
    return (
        _late_commands_table(out)
        .read()
        .distinct()
        .join(_read_processed_seqs(out), "seq", "anti")
    )


def hand_over_accounts(old: Folder, new: Folder) -> dict[str, DataFrame]:
    """Migrate `serve_requests` or `apply_on_arrival` state from `old` to `new`, and return the new tables by name.

    Copies the current row per email, the high-water mark, and only the `seq` of each processed command, for
    duplicate detection. Superseded passwords and deleted accounts are not copied.
    """
    old_accounts = _open_account_table(old)
    new_accounts = _open_account_table(new)
    new_accounts.seed(old_accounts.read())
    processed_seqs = _previously_processed_table(new).append(
        _read_processed_seqs(old),
        0,
        mark=_previous_high_water_mark(old, old_accounts.next_version()),
    )
    return {"accounts": new_accounts.read(), "answered_earlier": processed_seqs}


def mirror_accounts(
    commands: DataFrame, out: Folder, users: DataFrame, registrations_kept: int = 16
) -> StreamJob:
    """Maintain `accounts` as the result of applying all commands in `seq` order, however late they arrive.

    A late command can change the effect of earlier arrivals, so `journal` stores the commands that could still
    affect each email, and the accounts in a batch are recomputed from them. This includes any failed registration,
    but the journal holds at most `registrations_kept` per email. Later ones overflow to `spare_registrations`,
    which is read only when an incoming delete precedes one of them.
    """
    accounts = _init_account_table(out, users)
    overflow = AppendTable(out / "spare_registrations", _COMMAND_SCHEMA)
    schema = (
        f"email string, commands array<struct<{_COMMAND_SCHEMA}>>, last_spare bigint"
    )
    journal = UpsertTable(out / "journal", schema, ["email"], merge_every=None)
    command = struct(*replay.COMMAND_COLUMNS)
    null_last_spare = lit(None).cast("bigint").alias("last_spare")
    journal.seed(
        replay.as_registrations(users).select(
            "email", array(command).alias("commands"), null_last_spare
        )
    )

    def process_batch(batch: DataFrame, batch_id: int, state: DataFrame) -> None:
        emails = batch.groupBy("email").agg(
            F.max(when(is_op(DELETE), col("seq"))).alias("last_delete")
        )
        state = materialize(state.join(emails, "email"))
        history = state.select(inline("commands")).unionByName(batch)
        needing_overflow = state.filter(col("last_delete") < col("last_spare"))
        if not needing_overflow.isEmpty():
            history = history.unionByName(
                materialize(
                    overflow.read(before=batch_id).join(
                        needing_overflow, "email", "semi"
                    )
                )
            )
        timeline = replay.plan_email_timeline(history)
        effective = replay.flag_effective_changes(history.distinct(), timeline).filter(
            "is_decisive"
        )
        effective = materialize(
            timeline.through(
                effective, n_registrations=sum_fold(is_op(REGISTER).cast("int"))
            )
        )
        is_overflow = is_op(REGISTER) & (col("n_registrations") > registrations_kept)
        entries = (
            effective.unionByName(
                state.select("email", "last_spare"), allowMissingColumns=True
            )
            .groupBy("email")
            .agg(
                collect_list(when(~is_overflow, command)).alias("commands"),
                F.max(when(is_overflow, col("seq")).otherwise(col("last_spare"))).alias(
                    "last_spare"
                ),
            )
        )
        run_concurrently(
            out.spark,
            lambda: journal.upsert(entries, batch_id),
            lambda: overflow.append(effective.filter(is_overflow), batch_id),
            lambda: accounts.upsert(
                replay.resolve_account_state(effective).withColumn(
                    DELETED, ~col("exists")
                ),
                batch_id,
            ),
        )

    changes = replay.change_commands(commands)
    return with_state(
        changes, [StateLookup(journal, changes)], out, process_batch, accounts.read
    )


class _AcceptedBatch(NamedTuple):
    rows: DataFrame
    mark: list[int] | None


def _apply_high_water_mark(
    batch: DataFrame, position: Column, out: Folder, batch_id: int
) -> _AcceptedBatch:
    """Return the rows whose `position` exceeds the last committed high-water mark, along with the new mark.

    The remaining rows are written to `set_aside`.
    """
    previous_mark = _previous_high_water_mark(out, batch_id)
    is_new = (
        lit(True)
        if previous_mark is None
        else position > lit(previous_mark).cast("array<bigint>")
    )
    max_position, n_late = batch.agg(
        F.max(when(is_new, position)), count_if(~is_new)
    ).first()
    if n_late:
        _late_commands_table(out).append(batch.filter(~is_new), batch_id)
    return _AcceptedBatch(batch.filter(is_new), max_position or previous_mark)


def _previous_high_water_mark(out: Folder, batch_id: int) -> list[int] | None:
    """Return the high-water mark before this batch. The first batch has one only after a rollover."""
    if batch_id:
        return AppendTable(out / "outcomes", _OUTCOME_SCHEMA).versions.notes(
            batch_id - 1
        )["mark"]
    migrated_versions = _previously_processed_table(out).versions
    return migrated_versions.notes(0)["mark"] if migrated_versions.has(0) else None


def _read_processed_seqs(out: Folder) -> DataFrame:
    return (
        AppendTable(out / "outcomes", _OUTCOME_SCHEMA)
        .read()
        .select("seq")
        .union(_previously_processed_table(out).read())
    )


def _previously_processed_table(out: Folder) -> AppendTable:
    return AppendTable(out / "answered_earlier", "seq bigint")


def _late_commands_table(out: Folder) -> AppendTable:
    return AppendTable(out / "set_aside", _COMMAND_SCHEMA)


def _open_account_table(out: Folder) -> UpsertTable:
    return UpsertTable(out / "accounts", _ACCOUNT_SCHEMA, ["email"])


def _init_account_table(out: Folder, users: DataFrame) -> UpsertTable:
    table = _open_account_table(out)
    table.seed(
        users.select(*ACCOUNT_COLUMNS, lit(None).cast("bigint").alias("last_seq"))
    )
    return table


def _is_account_change() -> Column:
    return replay.succeeded(REGISTER, UPDATE_PASSWORD, DELETE)


def _latest_account_state(replayed: DataFrame) -> DataFrame:
    """Return each email's latest account fields (null if it has no account) and its maximum `seq` as `last_seq`."""
    resulting_account = when(~is_op(DELETE), col("account")).alias("account")
    change = when(_is_account_change(), struct("seq", resulting_account))
    states = replayed.groupBy("email").agg(
        F.max(change).alias("change"), F.max("seq").alias("last_seq")
    )
    return states.select("email", "change.account.*", "last_seq")
