"""Parse an HTML page into text blocks, each with its tag path."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, which delimit text blocks. All others are treated as inline.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
# Elements whose content is not prose and is excluded from the extracted text.
_SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block element closes a `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. `names` holds its class, id and role attribute values."""

    tag: str
    names: str
    parent: Element | None


class Block(NamedTuple):
    """A whitespace-normalized text block and its number of link text characters."""

    element: Element
    text: str
    n_link_chars: int


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's block elements (root first) and visible text blocks, in document order."""
    parser = _BlockParser()
    # Treat marked sections as comments, as browsers do; HTMLParser would reject unknown ones.
    parser.feed(html.replace("<![", "<!"))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    """A parser that tolerates missing and unmatched end tags, in linear time at any depth."""

    def __init__(self) -> None:
        super().__init__()
        self._current = Element("", "", None)
        self.elements, self.blocks = [self._current], []
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._in_link, self._n_link_chars = False, 0
        self._unread_tag = ""
        self._unread_open = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unread_tag:
            self._unread_open[tag] += 1
        elif tag in _BREAK_TAGS:
            self.end_block()
        elif tag in _SKIPPED_TAGS or (
            attrs and tag not in _VOID_TAGS and _is_hidden(dict(attrs))
        ):
            self._unread_tag, self._unread_open = tag, Counter([tag])
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while self._current.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close_current()
            names = " ".join(
                value or "" for key, value in attrs if key in ("class", "id", "role")
            )
            self._current = Element(tag, names, self._current)
            self.elements.append(self._current)
            self._n_open[tag] += 1
        elif tag == "a":
            self._in_link = any(key == "href" for key, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unread_tag and self._unread_open[tag]:
            self._unread_open[tag] -= 1
            if not self._unread_open[self._unread_tag]:
                self._unread_tag = ""
        elif tag == "a":
            self._in_link = False
        elif self._n_open.get(tag):
            self.end_block()
            self._unread_tag, self._in_link = "", False
            while self._close_current() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unread_tag:
            self._parts.append(data)
            if self._in_link:
                self._n_link_chars += len(data)

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(self._current, text, min(self._n_link_chars, len(text)))
                )
            self._parts, self._n_link_chars = [], 0

    def _close_current(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._n_open[closed.tag] -= 1
        return closed.tag


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
