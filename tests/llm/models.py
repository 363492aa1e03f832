"""Pure-Python reference implementations of the conversation trie and the Merkle manifest."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from itertools import batched

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def nulls_last(value):
    return value is None, value


def group_conversations(rows: list[dict]) -> dict:
    """Map each conversation ID to its (role, text) pairs in turn order."""
    turns_by_conv = defaultdict(list)
    for row in rows:
        turns_by_conv[row["conv_id"]].append(
            (row["turn"] is not None, row["turn"], row["role"] or "", row["text"] or "")
        )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def build_expected_trie(conversations: dict) -> list[dict]:
    ids_by_prefix = defaultdict(list)
    leaf_counts = Counter()
    saved_tokens = Counter()
    for conv_id in sorted(conversations, key=nulls_last):
        for depth in range(len(conversations[conv_id]) + 1):
            ids_by_prefix[tuple(conversations[conv_id][:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += prefix not in child_counts
            saved_tokens[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
            )
    return [
        {
            "conv_id": ids[0],
            "depth": len(prefix),
            "parent_conv_id": ids_by_prefix[prefix[:-1]][0] if prefix else None,
            "n_convs": len(ids),
            "n_children": child_counts[prefix],
            "n_leaves": leaf_counts[prefix],
            "saved_tokens": saved_tokens[prefix],
            "ends_sha256": sha256(
                ",".join(
                    str(cid)
                    for cid in ids
                    if cid is not None and len(conversations[cid]) == len(prefix)
                )
            ),
        }
        for prefix, ids in ids_by_prefix.items()
    ]


def leaf_hash(row: dict) -> str:
    return sha256(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in FIELDS
        )
    )


def fold(node_hash: str, proof: list[dict]) -> str:
    for step in proof:
        node_hash = sha256(step["before"], node_hash, step["after"])
    return node_hash


def build_expected_manifest(
    rows: list[dict], fanout: int = 8
) -> list[tuple[dict, dict]]:
    """Pair each row with its expected manifest entry."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (nulls_last(row["doc_id"]), leaf_hash(row))
    ):
        rows_by_lang[row["lang"]].append(row)
    langs = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    trees = [
        _build_merkle_tree([leaf_hash(row) for row in rows_by_lang[lang]], fanout)
        for lang in langs
    ]
    root, subroot_proofs = (
        _build_merkle_tree([subroot for subroot, _ in trees], fanout)
        if rows
        else (None, [])
    )
    return [
        (
            row,
            {
                "doc_id": row["doc_id"],
                "leaf": leaf_hash(row),
                "subroot": subroot,
                "root": root,
                "proof": leaf_proof + subroot_proof,
            },
        )
        for lang, (subroot, leaf_proofs), subroot_proof in zip(
            langs, trees, subroot_proofs
        )
        for row, leaf_proof in zip(rows_by_lang[lang], leaf_proofs)
    ]


def _build_merkle_tree(level: list[str], fanout: int) -> tuple[str, list[list[dict]]]:
    proofs, leaves_per_node = [[] for _ in level], 1
    while len(level) > 1:
        groups = list(batched(level, fanout))
        for leaf_idx, proof in enumerate(proofs):
            group_idx, pos = divmod(leaf_idx // leaves_per_node, fanout)
            proof.append(
                {
                    "before": "".join(groups[group_idx][:pos]),
                    "after": "".join(groups[group_idx][pos + 1 :]),
                }
            )
        level, leaves_per_node = [
            sha256(*siblings) for siblings in groups
        ], leaves_per_node * fanout
    return level[0], proofs
