"""Build the part of a conversation trie covered by one batch of consecutive paths.

A *path* is a distinct conversation segment, keyed by its concatenated turn ids. The batch's keys are inserted
into a radix tree along with the two adjacent boundary keys. Boundary keys add no conversations, but mark the
nodes shared with other batches. Metrics for those nodes are partial aggregates that sum across batches.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from platewise.llm.radix_tree import Node

TURN_ID_BYTES = 16


class Path(NamedTuple):
    """A distinct conversation segment. If `own` is false, it only marks a range boundary.

    `lengths` holds each turn's text length in code points. `more_leaves` and `more_saved` are the
    contributions of deeper layers to every node on the path.
    """

    rank: int
    own: bool
    key: bytes
    first_depth: int
    lengths: list[int]
    first_conv: int | None
    n_convs: int
    more_leaves: int
    more_saved: int
    ends_sha256: str


class PathBatch(NamedTuple):
    before: Path | None
    paths: list[Path]
    after: Path | None


class _BoundaryPath(NamedTuple):
    """A path adjacent to the batch. `names` holds the prefix hash of each of its nodes."""

    is_before: bool
    names: list[bytes]


@dataclass(slots=True)
class _Subtree:
    """Aggregates for the subtree below a key byte. `tops` holds its top-level nodes, which have no parent yet."""

    first_conv: float = math.inf
    n_convs: int = 0
    n_new_tops: int = 0
    n_leaves: int = 0
    saved: int = 0
    began_before: bool = False
    names: list[bytes] | None = None
    any_path: Path | None = None
    tops: list[dict] = field(default_factory=list)

    def absorb(self, other: _Subtree) -> None:
        self.first_conv = min(self.first_conv, other.first_conv)
        self.n_convs += other.n_convs
        self.n_new_tops += other.n_new_tops
        self.n_leaves += other.n_leaves
        self.saved += other.saved
        self.began_before |= other.began_before
        self.names, self.any_path = (
            self.names or other.names,
            self.any_path or other.any_path,
        )
        self.tops += other.tops


def batch_paths(paths: Iterable[Path], max_turns: int) -> Iterator[PathBatch]:
    """Split sorted path ranges, delimited by boundary paths, into batches of `max_turns` plus at most one path."""
    before, buffer, n_turns = None, [], 0
    for path in paths:
        if buffer and (not path.own or n_turns >= max_turns):
            yield PathBatch(before, buffer, path)
            before, buffer, n_turns = buffer[-1], [], 0
        if path.own:
            buffer.append(path)
            n_turns += len(path.lengths)
        else:
            before = path
    if buffer:
        yield PathBatch(before, buffer, None)


def build_batch_nodes(batch: PathBatch) -> list[dict]:
    """Return one row per trie node with conversations in the batch. Nodes shared across batches have a `name`.

    Only the batch where a node first appears counts it as a child and excludes its first conversation
    from the token savings.
    """
    tree, rows = Node(), []
    for path in batch.paths:
        tree.insert(path.key, path)
    for boundary in filter(None, (batch.before, batch.after)):
        tree.insert(
            boundary.key,
            _BoundaryPath(boundary is batch.before, _prefix_names(boundary.key)),
        )

    def emit_row(subtree: _Subtree, step: int, ends_sha256: str | None) -> None:
        is_new = not subtree.began_before
        conv_id = None if subtree.first_conv == math.inf else subtree.first_conv
        name = subtree.names and subtree.names[step]
        subtree.saved += (subtree.n_convs - is_new) * subtree.any_path.lengths[step]
        for child in subtree.tops:
            child.update(parent_conv_id=conv_id, parent_name=name)
        row = {
            "lot": batch.paths[0].rank,
            "name": name,
            "conv_id": conv_id,
            "step": step,
            "depth": subtree.any_path.first_depth + step,
            "n_convs": subtree.n_convs,
            "n_children": subtree.n_new_tops,
            "n_leaves": subtree.n_leaves,
            "saved_tokens": subtree.saved,
            "ends_sha256": ends_sha256,
        }
        rows.append(row)
        subtree.tops, subtree.n_new_tops = [row], int(is_new)

    def summarize(node: Node, prefix_length: int, children: list[_Subtree]) -> _Subtree:
        subtree, ends_sha256 = _summarize_terminal(node.value, is_leaf=not children)
        for child in children:
            subtree.absorb(child)
        if subtree.n_convs:
            # Trie nodes exist only at depths where a turn id ends. A compressed path may contain many, or none.
            for step in reversed(
                range(
                    prefix_length // TURN_ID_BYTES,
                    (prefix_length + len(node.path)) // TURN_ID_BYTES,
                )
            ):
                emit_row(subtree, step, ends_sha256)
                ends_sha256 = None
        return subtree

    tree.fold(summarize)
    return rows


def _summarize_terminal(
    value: Path | _BoundaryPath | None, is_leaf: bool
) -> tuple[_Subtree, str | None]:
    """Return the aggregates for the key ending at a node, and the digest of the conversations that end there."""
    if isinstance(value, Path):
        first_conv = math.inf if value.first_conv is None else value.first_conv
        metrics = {"n_leaves": is_leaf + value.more_leaves, "saved": value.more_saved}
        return (
            _Subtree(first_conv, value.n_convs, any_path=value, **metrics),
            value.ends_sha256,
        )
    return (
        _Subtree(began_before=value.is_before, names=value.names)
        if value
        else _Subtree()
    ), None


def _prefix_names(key: bytes) -> list[bytes]:
    hasher, names = hashlib.sha256(), []
    for start in range(0, len(key), TURN_ID_BYTES):
        hasher.update(key[start : start + TURN_ID_BYTES])
        names.append(hasher.digest())
    return names
