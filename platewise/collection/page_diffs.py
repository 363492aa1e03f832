"""Delta-encode a page against a base. Each op is literal text, then the offset and length to copy from the base."""

from __future__ import annotations

from collections.abc import Callable, Iterable

BLOCK_SIZE = 64

DiffOp = tuple[str, int, int]


def difference(base: str, page: str) -> list[DiffOp]:
    """Compute the ops that rebuild `page`, in linear time. All but the last copy at least `BLOCK_SIZE` code points.

    The base is indexed in fixed-size blocks, and each page offset is looked up until one matches. Any base
    substring of twice the block size contains a whole block, so no such substring remains in the literal text.
    """
    block_offsets = {
        base[start : start + BLOCK_SIZE]: start
        for start in reversed(range(0, len(base) - BLOCK_SIZE + 1, BLOCK_SIZE))
    }
    ops, encoded_end, offset = [], 0, 0
    while block_offsets and offset + BLOCK_SIZE <= len(page):
        source = block_offsets.get(page[offset : offset + BLOCK_SIZE])
        if source is None:
            offset += 1
            continue
        n_backward, n_forward = _extend_match(
            base, source, page, offset, offset - encoded_end
        )
        ops.append(
            (
                page[encoded_end : offset - n_backward],
                source - n_backward,
                n_backward + n_forward,
            )
        )
        encoded_end = offset = offset + n_forward
    return ops if encoded_end == len(page) else [*ops, (page[encoded_end:], 0, 0)]


def apply_diff(base: str, ops: Iterable[DiffOp]) -> str:
    return "".join(text + base[start : start + length] for text, start, length in ops)


def _extend_match(
    base: str, source: int, page: str, offset: int, max_backward: int
) -> tuple[int, int]:
    """Return the backward (up to `max_backward`) and forward match lengths from `base[source]` and `page[offset]`."""

    def matches_backward(start: int, end: int) -> bool:
        return (
            base[source - end : source - start] == page[offset - end : offset - start]
        )

    def matches_forward(start: int, end: int) -> bool:
        return (
            base[source + start : source + end] == page[offset + start : offset + end]
        )

    return _galloping_match_length(
        matches_backward, min(source, max_backward)
    ), _galloping_match_length(
        matches_forward, min(len(base) - source, len(page) - offset)
    )


def _galloping_match_length(
    range_matches: Callable[[int, int], bool], limit: int
) -> int:
    """Find the match length, up to `limit`, by doubling the step after a match and halving it after a mismatch."""
    length, step = 0, BLOCK_SIZE
    while step := min(step, limit - length):
        if range_matches(length, length + step):
            length, step = length + step, 2 * step
        else:
            limit, step = length + step - 1, step // 2
    return length
