"""Cut a web page into leaf blocks: pieces of text with no other block inside, in page order."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that begin a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select "
    "summary table tbody td textarea tfoot th thead title tr ul".split())
# Elements whose content is never shown as text.
HIDDEN_TAGS = frozenset("iframe noscript object script style svg template".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that end when the next of their kind begins.
_SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                 "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Block:
    """Text of a leaf block with white space made single, its enclosing elements, and its linked characters."""

    text: str
    path: tuple[str, ...]
    names: frozenset[str]
    linked: int


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = []
        self.parts: list[str] = []
        self.linked = self.links = 0
        self.hidden: str | None = None

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, tuple(t for t, _ in self.open),
                                     frozenset().union(*(n for _, n in self.open)), self.linked))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if self.hidden:
            return
        if tag in HIDDEN_TAGS:
            self.hidden = tag
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.links += 1
        elif tag in BLOCK_TAGS:
            self.flush()
            self.links = 0
            ends = _SELF_CLOSING.get(tag, {"p"})
            if self.open and self.open[-1][0] in ends:
                self.open.pop()
            if tag not in VOID_TAGS:
                named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
                self.open.append((tag, frozenset(re.findall("[a-z]+", named.lower()))))

    def handle_startendtag(self, tag, attrs):
        if tag not in HIDDEN_TAGS:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.hidden:
            self.hidden = None if tag == self.hidden else self.hidden
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCK_TAGS:
            self.flush()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def leaf_blocks(html: str | None) -> list[Block]:
    """The blocks of a page; a null or empty page has none. A tag that the end of the page cuts off is no text."""
    html = html or ""
    tag = html.rfind("<")
    if tag >= 0 and re.match("<[a-zA-Z/!]", html[tag:tag + 2]) and ">" not in html[tag:]:
        html = html[:tag]
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks
