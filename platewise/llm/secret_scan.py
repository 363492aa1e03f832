"""Incrementally scan all text versions for secrets, never applying a rule to the same content twice.

A *blob* is a text's content, identified by its SHA-256 digest. The *ledger* records which rule versions
have been applied to each blob and what they matched. A scan atomically appends the missing (blob, rule)
pairs as one batch, then looks up the findings for all paths in the ledger. The ledger stores only
offsets, never the secrets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    flatten,
    inline,
    lit,
    struct,
    transform,
    xxhash64,
)

from platewise.llm.arrays import split_text_batches
from platewise.llm.documents import readable_text, text_digest
from platewise.llm.removals import find_keys_with_removals
from platewise.llm.secret_rules import DEFAULT_RULES, SecretRule
from platewise.operators.skew import salted_join
from platewise.sources.folders import Folder
from platewise.sources.versions import AppendTable
from platewise.workspace import materialize, staging

LEDGER_SCHEMA = "digest binary, applied array<string>, found array<struct<rule: string, start: int, end: int>>"

_MATCHES_TYPE = pa.list_(
    pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def scan_for_secrets(
    versions: DataFrame,
    ledger_folder: Folder,
    path_columns: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Scan each row's `text` and return its `path_columns` (e.g. path and commit) and `findings`.

    Each finding has a `kind` and `start`/`end` offsets in code points, end exclusive. Findings are sorted
    by start, then by rule order. Null and empty texts have no findings. Paths may be null or duplicated:
    each row gets the findings for its own text. Earlier matches from other rules remain in the ledger but
    are not reported. Concurrent scans must not share a ledger.

    Texts are scanned in full regardless of length. Other columns are ignored, and empty input returns no rows.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("There must be at least one rule, and only one of each kind.")
    ledger = AppendTable(ledger_folder, LEDGER_SCHEMA)
    path_hash = xxhash64(*path_columns).alias("place")
    with staging(versions.sparkSession) as keep:
        paths = materialize(
            versions.select(
                struct(*path_columns).alias("path"), path_hash, text_digest()
            )
        )
        pending = materialize(_find_pending_scans(paths, ledger.read(), rules))
        if not pending.isEmpty():
            blobs = _fetch_pending_blobs(
                versions.select(path_hash, text_digest(), readable_text()),
                paths,
                pending,
            )
            ledger.append(
                _apply_rules(blobs, rules),
                max(ledger.versions.committed(), default=-1) + 1,
            )
        findings = materialize(_aggregate_findings(ledger.read(), rules))
        joined = salted_join(
            paths, findings, ["digest"], spread_by=["place"], how="left"
        )
        return keep(
            joined.select("path.*", coalesce("findings", array()).alias("findings"))
        )


def _find_pending_scans(
    paths: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return blobs with unapplied rules (`due`), each with one path hash (`place`) to fetch its text from."""
    blobs = paths.groupBy("digest").agg(F.min("place").alias("place"))
    applied = ledger.groupBy("digest").agg(
        flatten(collect_list("applied")).alias("done")
    )
    pending = array_except(
        lit([rule.version for rule in rules]), coalesce("done", array())
    )
    return (
        blobs.join(applied, "digest", "left")
        .select("digest", "place", pending.alias("due"))
        .filter("size(due) > 0")
    )


def _fetch_pending_blobs(
    texts: DataFrame, paths: DataFrame, pending: DataFrame
) -> DataFrame:
    """Return the `texts` for the path hashes in `pending`, along with the rules to apply to each.

    On the first scan, or after a rule changes, most rows need the same rules. In that case the remaining
    paths form the small side of the join, so the texts can be scanned without shuffling them.
    """
    common_rules, n_common = (
        pending.groupBy("due").count().orderBy(desc("count"), "due").first()
    )
    if 2 * n_common <= paths.count():
        return texts.join(pending, ["digest", "place"])
    excluded = materialize(
        find_keys_with_removals(
            paths, pending.filter(col("due") == lit(common_rules)), "place"
        )
    )
    blobs = salted_join(texts, excluded, ["place"], ["digest"], "anti").withColumn(
        "due", lit(common_rules)
    )
    remaining = materialize(
        salted_join(pending, excluded, ["place"], ["digest"], "semi")
    )
    return (
        blobs
        if remaining.isEmpty()
        else blobs.unionByName(texts.join(remaining, ["digest", "place"]))
    )


def _apply_rules(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Apply pending rules and return ledger rows. Only texts that pass an RE2 prefilter are searched for offsets."""

    def apply_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches):
            parent_rows = pc.list_parent_indices(block["due"])
            pending_versions = block["due"].flatten()
            matches: list[list[tuple[str, int, int]]] = [[] for _ in range(len(block))]
            for rule in rules:
                rows = parent_rows.filter(pc.equal(pending_versions, rule.version))
                for row in np.array(
                    rows.filter(
                        pc.match_substring_regex(block["text"].take(rows), rule.pattern)
                    )
                ):
                    matches[row] += [
                        (rule.version, *span)
                        for span in rule.spans(block["text"][row].as_py())
                    ]
            yield pa.record_batch(
                {
                    "digest": block["digest"],
                    "applied": block["due"],
                    "found": pa.array(matches, _MATCHES_TYPE),
                }
            )

    return (
        blobs.select("digest", "due", "text")
        .mapInArrow(apply_rules, LEDGER_SCHEMA)
        .distinct()
    )


def _aggregate_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Collect the findings of the given rules per blob, omitting blobs that have none."""
    hits = ledger.select("digest", inline("found"))
    rank = array_position(lit([rule.version for rule in rules]), col("rule")).cast(
        "int"
    )
    kinds = lit([rule.kind for rule in rules])
    findings = transform(
        array_sort(collect_set(struct("start", "rank", "end"))),
        lambda hit: struct(
            kinds[hit.rank - 1].alias("kind"),
            hit.start.alias("start"),
            hit.end.alias("end"),
        ),
    )
    return (
        hits.withColumn("rank", rank)
        .filter("rank > 0")
        .groupBy("digest")
        .agg(findings.alias("findings"))
    )
