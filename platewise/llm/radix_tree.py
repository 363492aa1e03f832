"""An adaptive radix tree (Leis, Kemper and Neumann, ICDE 2013), built within one task for a batch of keys.

Nodes branch on one byte and store their children in the smallest of four layouts that fits. Paths are
compressed: a run of bytes in which no key branches or ends needs no node of its own.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from typing import TypeVar

Summary = TypeVar("Summary")


class Layout4:
    """Up to 4 children, looked up by linear search in a parallel array of key bytes."""

    __slots__ = ("_bytes", "_slots")
    capacity = 4

    def __init__(self) -> None:
        self._bytes, self._slots = bytearray(), []

    def __len__(self) -> int:
        return len(self._slots)

    def __iter__(self) -> Iterator[Node]:
        return iter(self._slots)

    def get(self, byte: int) -> Node | None:
        slot = self._bytes.find(byte)
        return None if slot < 0 else self._slots[slot]

    def add(self, byte: int, child: Node) -> None:
        slot = bisect_left(self._bytes, byte)
        self._bytes.insert(slot, byte)
        self._slots.insert(slot, child)


class Layout16(Layout4):
    """Up to 16 children, stored as in `Layout4` and looked up by binary search."""

    __slots__ = ()
    capacity = 16

    def get(self, byte: int) -> Node | None:
        slot = bisect_left(self._bytes, byte)
        return (
            self._slots[slot]
            if slot < len(self._slots) and self._bytes[slot] == byte
            else None
        )


class Layout48:
    """Up to 48 children, with an index that maps each byte to a one-based slot (0 if absent)."""

    __slots__ = ("_index", "_slots")
    capacity = 48

    def __init__(self) -> None:
        self._index, self._slots = bytearray(256), []

    def __len__(self) -> int:
        return len(self._slots)

    def __iter__(self) -> Iterator[Node]:
        return (self._slots[entry - 1] for entry in self._index if entry)

    def get(self, byte: int) -> Node | None:
        return self._slots[self._index[byte] - 1] if self._index[byte] else None

    def add(self, byte: int, child: Node) -> None:
        self._slots.append(child)
        self._index[byte] = len(self._slots)


class Layout256:
    """Up to 256 children, indexed directly by byte."""

    __slots__ = ("_size", "_slots")
    capacity = 256

    def __init__(self) -> None:
        self._size, self._slots = 0, [None] * 256

    def __len__(self) -> int:
        return self._size

    def __iter__(self) -> Iterator[Node]:
        return (child for child in self._slots if child is not None)

    def get(self, byte: int) -> Node | None:
        return self._slots[byte]

    def add(self, byte: int, child: Node) -> None:
        self._slots[byte] = child
        self._size += 1


_NEXT_LAYOUT = {Layout4: Layout16, Layout16: Layout48, Layout48: Layout256}


class Node:
    """A radix tree node. `path` is the edge label from its parent, and `value` belongs to the key that ends here."""

    __slots__ = ("children", "path", "value")

    def __init__(self, path: bytes = b"") -> None:
        self.path = path
        self.value = None
        self.children = Layout4()

    def insert(self, key: bytes, value: object) -> None:
        """Insert a key under this root, or overwrite its value. A key may be a prefix of another key."""
        node, depth = self, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = Node(key[depth:])
                node._adopt(child)
            elif not key.startswith(child.path, depth):
                child._split(
                    _common_prefix_length(
                        child.path, key[depth : depth + len(child.path)]
                    )
                )
            node, depth = child, depth + len(child.path)
        node.value = value

    def fold(self, summarize: Callable[[Node, int, list[Summary]], Summary]) -> Summary:
        """Fold the tree in post-order by calling `summarize(node, depth, child_summaries)` on each node.

        `depth` is the number of key bytes that precede the node's `path`.
        """
        stack = [(self, 0, iter(self.children), [])]
        while True:
            node, depth, unvisited, child_summaries = stack[-1]
            if (child := next(unvisited, None)) is not None:
                stack.append((child, depth + len(node.path), iter(child.children), []))
                continue
            summary = summarize(node, depth, child_summaries)
            stack.pop()
            if not stack:
                return summary
            stack[-1][-1].append(summary)

    def _adopt(self, child: Node) -> None:
        if len(self.children) == self.children.capacity:
            old_children, self.children = (
                self.children,
                _NEXT_LAYOUT[type(self.children)](),
            )
            for sibling in old_children:
                self.children.add(sibling.path[0], sibling)
        self.children.add(child.path[0], child)

    def _split(self, prefix_length: int) -> None:
        """Split `path` at `prefix_length`, moving the suffix, value and children to a single new child."""
        suffix_node = Node(self.path[prefix_length:])
        suffix_node.value, suffix_node.children = self.value, self.children
        self.path, self.value, self.children = (
            self.path[:prefix_length],
            None,
            Layout4(),
        )
        self._adopt(suffix_node)


def _common_prefix_length(path: bytes, key_slice: bytes) -> int:
    """Return the length of the common prefix. `path` must be at least as long as `key_slice`."""
    diff_bits = int.from_bytes(path[: len(key_slice)]) ^ int.from_bytes(key_slice)
    return len(key_slice) - (diff_bits.bit_length() + 7) // 8
