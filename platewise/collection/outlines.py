"""Build a page outline: its distinct tag paths, with the element count and amount of text for each."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cache, cached_property
from hashlib import blake2b
from itertools import accumulate, compress
from operator import attrgetter, getitem
from typing import NamedTuple

from platewise.collection.markup import (
    ParserContext,
    extract_selector_names,
    split_page,
)

MAX_DEPTH = 64

_PIECE_CHARS = 1000
_END_TAG = re.compile(r"</[a-zA-Z][\w-]*>")


@dataclass(frozen=True, eq=False)
class TagPath:
    """The tags from the document root to an element, with the classes and id of each."""

    tags: tuple[str, ...] = ()
    names: tuple[tuple[str, ...], ...] = ()
    parent: TagPath | None = None

    @cached_property
    def digest(self) -> bytes:
        return blake2b(ascii((self.tags, self.names)).encode(), digest_size=16).digest()


class _ParserState(dict):
    """The open elements after a tag. Maps the next tag to the next state, computed lazily and cached."""

    __slots__ = ("_outliner", "context", "chain", "opened")

    def __init__(
        self,
        outliner: Outliner,
        context: ParserContext,
        path: TagPath,
        opened_path: TagPath | None,
    ) -> None:
        self._outliner = outliner
        self.context = context
        self.chain = path
        self.opened = opened_path

    def __missing__(self, tag: str) -> _ParserState:
        return self.setdefault(tag, self._outliner.advance(self, tag))


class _OutlineFragment(NamedTuple):
    """The elements opened in a page fragment, and its texts. `end` is None if the page can't be split after it."""

    end: _ParserState | None
    opened: list[TagPath]
    letters: dict[tuple[TagPath, str], int]


class Outliner:
    """Builds page outlines fragment by fragment, caching fragments across pages by parser state and HTML.

    The cache is unbounded, so create a new instance for each batch of pages and `close` it afterwards.
    """

    def __init__(self) -> None:
        root = ParserContext.root(())
        self._depth_of = {id(root): 0}
        self._names_in = cache(lambda tag: tuple(sorted(extract_selector_names(tag))))
        self._below = cache(
            lambda path, tag, names: TagPath(
                (*path.tags, tag), (*path.names, names), path
            )
        )
        self._letters = cache(lambda text: sum(map(str.isalpha, text)))
        self._positions: dict[tuple, _ParserState] = {}
        self._pieces: dict[tuple[int, str], _OutlineFragment] = {}
        self._top = _ParserState(self, root, TagPath(), None)

    def outline(self, html: str) -> list[tuple[TagPath, int, int]]:
        """Return each tag path with its element count and the number of letters in those elements' direct text.

        Texts are deduplicated per path within a page, so labels repeated on every item carry little weight.
        Elements deeper than `MAX_DEPTH` count as part of their ancestor at that depth.
        """
        state = self._top
        start = 0
        end = 0
        opened_paths = []
        letter_counts = {}
        while start < len(html):
            # After an invalid split point, at least double the fragment to keep the running time linear.
            split_pos = html.find("</", max(2 * end - start, start + _PIECE_CHARS))
            end = split_pos >= 0 and html.find(">", split_pos) + 1 or len(html)
            key = id(state), html[start:end]
            fragment = self._pieces.get(key) or self._pieces.setdefault(
                key, self._read_piece(key[1], state)
            )
            if fragment.end is not None or end == len(html):
                state, start = fragment.end, end
                opened_paths += fragment.opened
                letter_counts |= fragment.letters
        element_counts = Counter(opened_paths)
        letters_by_path = dict.fromkeys([self._top.chain, *element_counts], 0)
        for (path, _), n_letters in letter_counts.items():
            letters_by_path[path] += n_letters
        return [
            (path, count, letters_by_path[path])
            for path, count in element_counts.items()
        ]

    def advance(self, state: _ParserState, tag: str) -> _ParserState:
        context, _, _, stays_open = state.context[tag]
        if stays_open:
            self._depth_of[id(context)] = self._depth_of[id(context.parent)] + 1
        depth = self._depth_of[id(context)]
        path = state.chain
        opened_path = None
        while len(path.tags) > depth - stays_open:
            path = path.parent
        if stays_open and depth <= MAX_DEPTH:
            path = opened_path = self._below(path, context.name, self._names_in(tag))
        return self._positions.setdefault(
            (id(context), path, opened_path),
            _ParserState(self, context, path, opened_path),
        )

    def close(self) -> None:
        """Free the caches immediately. Reference cycles between states would keep them alive for many batches."""
        for state in (self._top, *self._positions.values()):
            state.clear()
            state.context.clear()
        vars(self).clear()

    def _read_piece(self, html: str, state: _ParserState) -> _OutlineFragment:
        tokens = split_page(html, state.context)
        states = list(accumulate(tokens[1::2], getitem, initial=state))
        texts = tokens[::2]
        paths = map(attrgetter("chain"), compress(states, texts))
        non_empty_texts = list(filter(None, texts))
        is_complete = (
            len(tokens) > 1 and not tokens[-1] and _END_TAG.fullmatch(tokens[-2])
        )
        return _OutlineFragment(
            states[-1] if is_complete else None,
            list(filter(None, map(attrgetter("opened"), states[1:]))),
            dict(zip(zip(paths, non_empty_texts), map(self._letters, non_empty_texts))),
        )
