"""Parse HTML into text lines with tag counts, using the standard library's event-based parser.

A line is the text between two block-level tags, so the result does not depend on line breaks in the
source. No full DOM is built; each line only references its enclosing block.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags used for prose, as opposed to page layout.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption section hgroup address details summary "
    "table caption thead tbody tfoot tr td th hr".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "html body main article div center header footer nav aside menu dialog form fieldset".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not part of the page's readable text.
_SKIPPED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video "
    "button select textarea label".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Block:
    """A block-level element spanning the lines from `first_line` to `end_line` (exclusive)."""

    tag: str
    attributes: dict[str, str | None]
    parent: Block | None
    first_line: int
    end_line: int = 0


@dataclass
class Line:
    """Whitespace-normalized text, its tag count, and the `gap` in tags since the previous text."""

    text: str
    tags: int
    gap: int
    link_chars: int
    block: Block


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return the non-empty lines and all blocks, parents first. Malformed markup is tolerated."""
    parser = _LineParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("html", {}, None, 0)]
        self._block = self.blocks[0]
        # Stack of open elements, as (tag, enclosing block) pairs.
        self._open: list[tuple[str, Block]] = []
        self._open_tags: Counter[str] = Counter()
        self._unseen_from: int | None = None
        self._in_link = self._after_break = False
        self._pieces: list[str] = []
        self._tags = self._link_chars = self._gap = self._since_text = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close(self._block.tag)
            self._end_line()
        elif tag == "br":
            self._break()
        self._count_tag()
        if tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self._count_tag()
        self._in_link &= tag != "a"
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._unseen_from is None:
            self._pieces.append(data)
            self._link_chars += len(" ".join(data.split())) if self._in_link else 0
            if data.strip():
                self._gap = self._gap or self._since_text
                self._after_break, self._since_text = False, 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...` as browsers do, since the base method rejects unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._leave()
        self._end_line()
        self._block.end_line = len(self.lines)

    def _count_tag(self) -> None:
        self._tags += 1
        self._since_text += 1

    def _break(self) -> None:
        """Treat a single `<br>` as whitespace and two consecutive ones as a paragraph break."""
        if self._after_break:
            self._end_line()
        self._pieces.append(" ")
        self._after_break = True

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        if self._unseen_from is None and (
            tag in _SKIPPED_TAGS or _is_hidden(attributes)
        ):
            self._unseen_from = len(self._open)
        self._open.append((tag, self._block))
        self._open_tags[tag] += 1
        self._in_link |= tag == "a" and "href" in attributes
        if tag in _BLOCK_TAGS:
            self._block = Block(tag, attributes, self._block, len(self.lines))
            self.blocks.append(self._block)

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and its descendants. Formatting tags cannot close blocks."""
        can_close_blocks = tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS
        while can_close_blocks or self._open[-1][0] not in _BLOCK_TAGS:
            if self._leave() == tag:
                break

    def _leave(self) -> str:
        tag, parent_block = self._open.pop()
        self._open_tags[tag] -= 1
        self._in_link &= tag != "a"
        if self._unseen_from == len(self._open):
            self._unseen_from = None
        if tag in _BLOCK_TAGS:
            self._end_line()
            self._block.end_line, self._block = len(self.lines), parent_block
        return tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(text, self._tags, self._gap, self._link_chars, self._block)
            )
            self._tags = self._gap = 0
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
    )
