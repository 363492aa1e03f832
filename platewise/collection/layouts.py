"""Per-site page layouts and the parser that uses them to extract raw review text."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal, NamedTuple

from platewise.collection.markup import ParserContext, Fragment


@dataclass(frozen=True)
class Layout:
    """CSS selectors for one site. Field selectors are scoped to an item, and None matches nothing.

    Attributes:
        rating_within, date_within: if set, restrict matches to the first element matching this selector.
        content_without: its first match inside the content is excluded from the content text.
        tag, tag_value: the visit tags, and the element inside each that holds its value.
        marker: an element present on every valid page, with or without reviews.
        more: the "load more" control; only the first match is used.
        more_label: if set, any match of `more` whose text contains this label counts as the control.
        more_button: the clickable element inside that control; only the first match is used.
        reading: how an element's text nodes are joined; see the text methods of `Fragment`.
        seam: the closing tag that usually ends an item. It speeds up parsing and never changes the result.
    """

    item: str
    content: str
    rating: str | None = None
    date: str | None = None
    rating_within: str | None = None
    date_within: str | None = None
    content_without: str | None = None
    tag: str | None = None
    tag_value: str | None = None
    marker: str | None = None
    more: str | None = None
    more_label: str = ""
    more_button: str | None = None
    reading: Literal["raw", "stripped", "rendered"] = "stripped"
    seam: str = ""

    def selectors(self) -> set[str]:
        configured = {
            value
            for name, value in vars(self).items()
            if name not in ("more_label", "reading", "seam")
        }
        return (configured | {"br"} if self.reading == "rendered" else configured) - {
            None
        }


class _ParsedFragment(NamedTuple):
    """The parse result for one fragment. `context` is None if the page can't be split after it."""

    context: ParserContext | None
    has_marker: bool
    controls: list[tuple[bool, bool | None]]
    items: list[tuple]


class PageParser:
    """Parses pages that share a layout.

    Each page of a run repeats the previous page's reviews, so pages are split at the layout's
    `seam` tag and parsed fragments are cached by context and HTML. The cache is unbounded,
    so create a new parser for each batch of pages.
    """

    def __init__(self, layout: Layout, with_texts: bool = True) -> None:
        self._layout = layout
        self._with_texts = with_texts
        self._root = ParserContext.root(layout.selectors())
        self._known: dict[tuple[int, str], _ParsedFragment] = {}

    def read(
        self, html: str
    ) -> tuple[bool, int, bool | None, bool | None, list[tuple]]:
        """Parse a page into (has marker, item count, "load more" control visible, its button visible, items)."""
        delimiter = self._layout.seam
        context = self._root
        start = 0
        end = 0
        has_marker, controls, items = False, [], []
        while start < len(html):
            # Retry an incomplete fragment with at least double the length to keep parsing time linear.
            split_pos = html.find(delimiter, 2 * end - start) if delimiter else -1
            end = len(html) if split_pos < 0 else split_pos + len(delimiter)
            cache_key = id(context), html[start:end]
            parsed = self._known.get(cache_key) or self._known.setdefault(
                cache_key, self._read_part(cache_key[1], context)
            )
            if parsed.context is not None or end == len(html):
                context, start = parsed.context, end
                has_marker |= parsed.has_marker
                controls += parsed.controls
                items += parsed.items
        if self._layout.more_label:
            controls = [control for control in controls if control[0]] or [
                (False, None)
            ]
        return has_marker, len(items), *next(iter(controls), (None, None)), items

    def _read_part(self, html: str, context: ParserContext) -> _ParsedFragment:
        layout = self._layout
        fragment = Fragment(html, context)
        matches = fragment.found
        is_complete = fragment.ending == layout.seam and not fragment.leaves_open(
            layout.item, layout.more
        )
        controls = [
            control
            for control in matches[layout.more]
            if layout.more_label in fragment.raw_text(*control)
        ]
        buttons = [fragment.inside(control, layout.more_button) for control in controls]
        return _ParsedFragment(
            fragment.context if is_complete else None,
            bool(matches[layout.marker or layout.item]),
            [
                (
                    fragment.is_visible(start),
                    (
                        fragment.is_visible(control_buttons[0][0])
                        if control_buttons
                        else None
                    ),
                )
                for (start, _), control_buttons in zip(controls, buttons)
            ],
            [
                self._read_item(fragment, item) if self._with_texts else ()
                for item in matches[layout.item]
            ],
        )

    def _read_item(self, fragment: Fragment, item: list[int]) -> tuple:
        """Extract an item's rating texts, date texts, content text and visit tags."""
        layout = self._layout
        find_within = fragment.inside
        get_text = getattr(fragment, f"{layout.reading}_text")

        def get_all_texts(
            selector: str | None, scope_selector: str | None
        ) -> tuple[str, ...]:
            scopes = find_within(item, scope_selector) if scope_selector else [item]
            return (
                tuple(get_text(*match) for match in find_within(scopes[0], selector))
                if scopes
                else ()
            )

        def get_first_text(
            scope: list[int], selector: str | None, exclude_selector: str | None = None
        ) -> str | None:
            matches = find_within(scope, selector)
            if not matches:
                return None
            (start, end), excluded = matches[0], exclude_selector and find_within(
                matches[0], exclude_selector
            )
            return (
                get_text(start, excluded[0][0]) + get_text(excluded[0][1], end)
                if excluded
                else get_text(start, end)
            )

        return (
            get_all_texts(layout.rating, layout.rating_within),
            get_all_texts(layout.date, layout.date_within),
            get_first_text(item, layout.content, layout.content_without),
            tuple(
                (get_text(*tag), get_first_text(tag, layout.tag_value))
                for tag in find_within(item, layout.tag)
            ),
        )
