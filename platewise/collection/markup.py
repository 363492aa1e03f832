"""Extract the elements that match a set of CSS selectors from an HTML page.

This is the per-page parser used by `pages`, and the only collection step that runs in Python. It
scans the tags in a single pass without building a DOM. It matches browser behavior for comments,
scripts, void elements, omitted tags and truncated pages, but doesn't reparent misnested elements.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Element categories from the HTML standard's parsing rules.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_OPAQUE_TAG_PATTERN = "iframe|noembed|noframes|script|style|template|textarea|title"
_PLAIN_TEXT_TAGS = ("textarea", "title")
_BLOCK_TAGS = set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
_SCOPE_TAGS = set("applet caption marquee object table td th".split())
_SPECIAL_TAGS = (
    _BLOCK_TAGS | _SCOPE_TAGS | set("button select tbody tfoot thead tr".split())
)
# Start tag -> (elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_ENDS = {
    "a": ({"a"}, _SPECIAL_TAGS),
    "li": ({"li"}, _SPECIAL_TAGS - {"address", "div", "p"}),
    "option": ({"option"}, _SPECIAL_TAGS),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(
        ("dd", "dt"), ({"dd", "dt"}, _SPECIAL_TAGS - {"address", "div", "p"})
    ),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    **dict.fromkeys(
        ("tbody", "tfoot", "thead"), ({"tbody", "tfoot", "thead"}, {"table"})
    ),
}
# (open element, next start tag) -> the start tag that a browser inserts between them.
_IMPLIED_STARTS = {
    **{("table", name): "<tbody>" for name in ("tr", "td", "th")},
    **{
        (section, cell): "<tr>"
        for section in ("tbody", "tfoot", "thead")
        for cell in ("td", "th")
    },
}
# End tags whose scope boundaries differ from the default.
_END_TAG_SCOPES = {
    "li": _SCOPE_TAGS | {"ol", "ul"},
    "p": _SCOPE_TAGS | {"button"},
    **dict.fromkeys(("table", "tbody", "tfoot", "thead", "tr"), {"table"}),
}

# Splitting on `_MARKUP` yields repeating (text, markup, opaque element name) groups. Markup is an
# end tag, a whole opaque element, a start tag, a comment or a declaration, and may be truncated.
_TAG_REST = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+>?"""
_MARKUP = re.compile(
    rf"""(<(?:/[a-zA-Z]{_TAG_REST}
           |(?i:({_OPAQUE_TAG_PATTERN})(?=[\s>]).*?(?:</\2(?=[\s/>])[^>]*+>?|\Z))
           |[a-zA-Z]{_TAG_REST}
           |!--(?:-?>|.*?(?:--!?>|\Z))
           |[!?/][^>]*+>?))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)(.*)>", re.ASCII | re.DOTALL)
_START_TAG = re.compile(rf"<([a-zA-Z][^\s/>]*+){_TAG_REST}", re.ASCII)
_NEEDS_CONTEXT = re.compile("<(?:svg|table|textarea|title)", re.IGNORECASE)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_HIDING_STYLE = re.compile(
    r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\s*(?:!\s*important\s*)?(?:;|$)",
    re.IGNORECASE,
)

_NAME = r"(?:--|-?[^\W\d])[\w-]*+"
_STEP = rf"(?:[a-zA-Z][\w-]*+|[.#]{_NAME})(?:[.#]{_NAME})*+"
_SELECTOR = re.compile(rf"\s*{_STEP}(?:(?:\s*>\s*|\s+){_STEP})*\s*")

# Reserved labels for hidden elements and for stray end tags, which a browser ignores.
_HIDDEN = ":hidden"
_STRAY = ":stray"


def is_selector(text: str) -> bool:
    """Return whether a CSS selector uses only tags, classes, ids, and child and descendant combinators."""
    return _SELECTOR.fullmatch(text) is not None


def _parse_selector(selector: str) -> tuple:
    """Parse a selector into steps, each a direct-child flag and the required tag, classes and id."""
    return tuple(
        (bool(combinator), frozenset(re.findall(r"[.#]?[\w-]+", tag.lower() + names)))
        for combinator, tag, names in re.findall(
            r"(>?)\s*(?=[^\s>])([\w-]*)([^\s>]*)", selector
        )
    )


class TagTransition(NamedTuple):
    """The state transition for a tag: it closes `n_ended` matched elements and may open one matching `labels`."""

    context: ParserContext
    n_ended: int = 0
    labels: Collection[str] = ()
    stays_open: bool = False


@dataclass(eq=False, repr=False)
class ParserContext(dict):
    """A stack of open elements that maps each tag to its `TagTransition`, computed lazily and cached.

    A site has only a few hundred distinct stacks, so almost every tag costs one lookup. `labels` are the
    selectors that the innermost element matches, and `pending` the selector steps that its children may match.
    """

    parent: ParserContext | None
    name: str
    labels: frozenset[str]
    pending: frozenset[tuple]
    hidden: bool

    def __post_init__(self) -> None:
        is_root = self.parent is None
        self.open_names = set() if is_root else self.parent.open_names | {self.name}
        self.open_labels = set() if is_root else self.parent.open_labels | self.labels
        self.children: dict[tuple, ParserContext] = {}

    @classmethod
    def root(cls, selectors: Iterable[str]) -> ParserContext:
        return cls(
            None,
            "",
            frozenset(),
            frozenset((selector, _parse_selector(selector)) for selector in selectors),
            False,
        )

    def __missing__(self, markup: str) -> TagTransition:
        tag = _TAG.fullmatch(markup)
        if (
            tag is None
            or re.fullmatch(_OPAQUE_TAG_PATTERN, name := tag[2].lower())
            and name not in _PLAIN_TEXT_TAGS
        ):
            return TagTransition(self)
        self[markup] = (
            self._end_tag(name)
            if tag[1] and name != "br"
            else self._start_tag(name, tag[3])
        )
        return self[markup]

    def _start_tag(self, name: str, attribute_text: str) -> TagTransition:
        parent, n_implied = (
            self._end(*_IMPLIED_ENDS[name]) if name in _IMPLIED_ENDS else (self, 0)
        )
        parent, n_in_paragraph = (
            parent._end({"p"}, _END_TAG_SCOPES["p"])
            if name in _BLOCK_TAGS
            else (parent, 0)
        )
        child = parent._child(name, attribute_text)
        is_empty = (
            name in _VOID_TAGS
            or attribute_text.endswith("/")
            and not child.open_names.isdisjoint(("math", "svg"))
        )
        return TagTransition(
            parent if is_empty else child,
            n_implied + n_in_paragraph,
            child.labels,
            not is_empty,
        )

    def _end_tag(self, name: str) -> TagTransition:
        boundary_tags = _END_TAG_SCOPES.get(
            name, _SCOPE_TAGS if name in _SPECIAL_TAGS else _SPECIAL_TAGS
        )
        next_context, n_ended = self._end({name} - {"body", "html"}, boundary_tags)
        is_stray = next_context is self and name != "p"
        return TagTransition(next_context, n_ended, [_STRAY] if is_stray else ())

    def _end(
        self, names: set[str], boundary_tags: set[str]
    ) -> tuple[ParserContext, int]:
        """Close the nearest open element in `names` and its descendants, unless a scope boundary comes first."""
        context, n_matched = self, 0
        while context.open_names & names:
            n_matched += bool(context.labels)
            if context.name in names:
                return context.parent, n_matched
            if context.name in boundary_tags:
                break
            context = context.parent
        return self, 0

    def _child(self, name: str, attribute_text: str) -> ParserContext:
        attributes = _parse_attributes(attribute_text)
        simple_selectors = {name, *_selector_names(attributes)}
        hidden = (
            self.hidden
            or "hidden" in attributes
            or bool(_HIDING_STYLE.search(attributes.get("style", "")))
        )
        labels = {_HIDDEN} if hidden and not self.hidden else set()
        pending = set()
        for selector, steps in self.pending:
            child_only, required = steps[0]
            if not child_only:
                pending.add((selector, steps))
            if required <= simple_selectors and steps[1:]:
                pending.add((selector, steps[1:]))
            elif required <= simple_selectors:
                labels.add(selector)
        child_key = name, frozenset(labels), frozenset(pending), hidden
        return self.children.setdefault(child_key, ParserContext(self, *child_key))


def extract_selector_names(start_tag: str) -> set[str]:
    """Return a start tag's classes and id as `.class` and `#id` selectors, skipping invalid identifiers."""
    names = _selector_names(_parse_attributes(_TAG.fullmatch(start_tag)[3]))
    return {name for name in names if re.fullmatch(_NAME, name[1:])}


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        key.lower(): _decode_entities("".join(value))
        for key, *value in reversed(_ATTRIBUTE.findall(text))
    }


def _selector_names(attributes: dict[str, str]) -> set[str]:
    classes = re.findall(r"\S+", attributes.get("class", ""), re.ASCII)
    return {
        "#" + attributes.get("id", ""),
        *("." + class_name for class_name in classes),
    }


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric entity with thousands of digits exceeds the `int` string conversion limit.
        return unescape(re.sub(r"&#[0-9]{100,}", "&#xFFFD", text))


def split_page(html: str, context: ParserContext) -> list[str]:
    """Tokenize HTML into alternating text and markup. Tables, SVG and plain-text elements are context-sensitive."""
    if context.open_names.isdisjoint(("svg", "table")) and not _NEEDS_CONTEXT.search(
        html
    ):
        tokens = _MARKUP.split(html)
        del tokens[2::3]
        return tokens
    tokens, position = [], 0
    while markup_match := _MARKUP.search(html, position):
        markup = markup_match[0]
        start_tag = _START_TAG.match(markup_match[0])
        name = start_tag and start_tag[1].lower()
        if (
            markup_match[2]
            and "svg" in context.open_names
            and (name in _PLAIN_TEXT_TAGS or start_tag[0].endswith("/>"))
        ):
            markup = start_tag[0]
        tokens.append(html[position : markup_match.start()])
        position = markup_match.start() + len(markup)
        while implied_tag := _IMPLIED_STARTS.get((context.name, name)):
            tokens += implied_tag, ""
            context = context[implied_tag].context
        if name in _PLAIN_TEXT_TAGS and markup != start_tag[0]:
            text, markup = re.fullmatch(
                rf"(?is)(.*?)(</{name}(?=[\s/>]).*|)", markup[start_tag.end() :]
            ).groups()
            tokens += start_tag[0], text
            context = context[start_tag[0]].context
        tokens.append(markup)
        context = context[markup].context
    return [*tokens, html[position:]]


class Fragment:
    """The text nodes and matched elements of an HTML fragment. Each element is a [start, end) range of text nodes.

    `context` holds the elements still open at the end, and `ending` is the last tag plus any trailing text.
    """

    def __init__(self, html: str, context: ParserContext) -> None:
        tokens = split_page(
            html.replace("\r\n", "\n").replace("\r", "\n") if "\r" in html else html,
            context,
        )
        self.texts = texts = (
            list(map(_decode_entities, tokens[::2])) if "&" in html else tokens[::2]
        )
        self.found = matches_by_label = defaultdict(list)
        open_elements, fragment_end = [], len(texts)
        for position, markup in enumerate(tokens[1::2], 1):
            context, n_ended, labels, stays_open = context[markup]
            while n_ended and open_elements:
                open_elements.pop()[1] = position
                n_ended -= 1
            if labels:
                element = [position, fragment_end if stays_open else position]
                if stays_open:
                    open_elements.append(element)
                for label in labels:
                    matches_by_label[label].append(element)
        for position, _ in reversed(matches_by_label[_STRAY]):
            texts[position - 1 : position + 1] = (
                texts[position - 1] + texts[position],
                "",
            )
        self.context = context
        self.ending = "".join(tokens[-2:]) if len(tokens) > 1 else None

    def leaves_open(self, *selectors: str | None) -> bool:
        """Return whether the fragment ends inside an element that is hidden or matches one of the selectors."""
        return self.context.hidden or not self.context.open_labels.isdisjoint(selectors)

    def inside(self, element: list[int], selector: str | None) -> list[list[int]]:
        """Return the descendants of `element` that match `selector`, in document order."""
        matches = self.found[selector]
        first = bisect_left(matches, [element[0] + 1])
        return matches[first : bisect_left(matches, [element[1]], first)]

    def is_visible(self, position: int) -> bool:
        hidden = self.found[_HIDDEN]
        n_before = bisect_left(hidden, [position + 1])
        return n_before == 0 or hidden[n_before - 1][1] <= position

    def raw_text(self, start: int, end: int) -> str:
        """Concatenate the text nodes in the range unchanged."""
        return "".join(self.texts[start:end])

    def stripped_text(self, start: int, end: int) -> str:
        """Strip each text node in the range and concatenate them without a separator."""
        return "".join(map(str.strip, self.texts[start:end]))

    def rendered_text(self, start: int, end: int) -> str:
        """Return visible text with whitespace collapsed and a newline per `br`. The selectors must include `br`."""
        hidden = self.inside([start, end], _HIDDEN)
        breaks = [
            br[0]
            for br in self.inside([start, end], "br")
            if self.is_visible(br[0]) and br not in hidden
        ]
        lines = (
            "".join(
                self.texts[position]
                for position in range(line_start, line_end)
                if self.is_visible(position)
            )
            for line_start, line_end in zip([start, *breaks], [*breaks, end])
        )
        return "\n".join(" ".join(line.split()) for line in lines).strip()
