"""Parse HTML into a tree of block-level elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

TEXT = "#text"

# HTML tag categories: block-level elements, void elements (no end tag), non-content elements,
# and the open elements that each start tag implicitly closes.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_TERMS, _CELLS = {"dd", "dt"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}

# Hidden elements are skipped only if their end tag is required, since it marks where parsing resumes.
_END_TAG_OPTIONAL = _VOID_TAGS | {"p", "body", "html", *_IMPLIED_END_TAGS}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class Node:
    """An element or text block. Counts include all descendants."""

    tag: str
    parent: int
    names: str = ""
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    blocks: int = 0
    controls: int = 0


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes, self.open, self.open_tags = [Node("#page", -1)], [0], Counter()
        self.pieces = []
        self.link_chars = 0
        self.in_link = False
        self.unseen, self.unseen_depth = None, 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.nodes.append(
                Node(
                    TEXT,
                    self.open[-1],
                    "",
                    text,
                    len(text),
                    min(self.link_chars, len(text)),
                    1,
                )
            )
        self.pieces, self.link_chars = [], 0

    def _close_innermost(self) -> str:
        tag = self.nodes[self.open.pop()].tag
        self.open_tags[tag] -= 1
        self.in_link = False
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        if self.unseen:
            self.unseen_depth += tag == self.unseen
        elif tag in _IGNORED_TAGS or (is_hidden and tag not in _END_TAG_OPTIONAL):
            self.unseen, self.unseen_depth = tag, 1
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self.nodes[self.open[-1]].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
            names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
            self.nodes.append(Node(tag, self.open[-1], names))
            self.open.append(len(self.nodes) - 1)
            self.open_tags[tag] += 1
        elif tag in ("br", "hr"):
            self.pieces.append(" ")
        elif tag == "a":
            self.in_link = "href" in attributes
        self.nodes[self.open[-1]].controls += tag in (
            "button",
            "input",
            "select",
            "textarea",
        )

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            self.unseen_depth -= tag == self.unseen
            self.unseen = self.unseen if self.unseen_depth else None
        elif tag == "a":
            self.in_link = False
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while self.open_tags[tag] and self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.pieces.append(data)
            self.link_chars += len(data) * self.in_link

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)


def parse_page(html: str | None) -> list[Node]:
    """Parse HTML into nodes in document order, root first and parents before children. Tolerates malformed markup."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    builder.end_block()
    for node in builder.nodes[:0:-1]:
        parent = builder.nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.blocks += node.blocks
        parent.controls += node.controls
    return builder.nodes
