"""Parse HTML into trees of blocks. Inline markup is flattened, and each text run between blocks becomes a leaf."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

# Maps each hint to the tags and the class, id or role keywords that signal it. The first three indicate main content.
HINTS = {
    "article": ("article", "article articlebody story post entry hentry"),
    "main": ("main", "main primary"),
    "content": ("", "content body text prose"),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc skip",
    ),
    "header": ("header", "header masthead topbar logo"),
    "footer": ("footer", "footer foot contentinfo copyright legal colophon"),
    "sidebar": (
        "aside",
        "sidebar side aside complementary widget rail related recommended popular trending",
    ),
    "notice": (
        "dialog",
        "notice cookie cookies consent gdpr banner alert popup modal dialog overlay paywall",
    ),
    "advert": (
        "",
        "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    ),
    "form": ("form fieldset", "form search login signup subscribe newsletter"),
    "comment": (
        "",
        "comment comments reply replies respond responses discussion feedback",
    ),
    "tools": ("", "share sharing social tags toolbar meta byline"),
    "unseen": ("button select svg canvas object video audio", "hidden"),
}
TAG_HINTS = {
    tag: 1 << bit
    for bit, (tags, _) in enumerate(HINTS.values())
    for tag in tags.split()
}
WORD_HINTS = {
    word: 1 << bit
    for bit, (_, words) in enumerate(HINTS.values())
    for word in words.split()
}
MAIN_CONTENT_MASK = 0b111
HIDDEN_MASK = WORD_HINTS["hidden"]
# Inline elements with these hints get their own nodes, separate from the surrounding text.
NON_CONTENT_MASK = (
    HIDDEN_MASK | WORD_HINTS["ad"] | WORD_HINTS["notice"] | WORD_HINTS["share"]
)

# Tags that delimit a block, grouped by role. Role 0 is a text run.
ROLES = (
    "#text",
    "p pre figcaption caption summary",
    "h1",
    "h2 h3 h4 h5 h6",
    "li dt dd tr",
    "ul ol dl table thead tbody tfoot blockquote figure hgroup details",
    "td th",
    "div section address center " + " ".join(TAG_HINTS),
)
TAG_ROLES = {tag: role for role, tags in enumerate(ROLES) for tag in tags.split()}
TEXT, PARAGRAPH, HEADLINE, CELL, BOX = (
    TAG_ROLES[tag] for tag in ("#text", "p", "h1", "td", "div")
)
NON_NESTING_TAGS = {
    *"html head body area base br col embed hr img input link meta source track wbr".split()
}
# Open elements that each start tag implicitly closes. By default, a block closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(("dt", "dd"), {"p", "dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(HINTS["unseen"][0].split(), set()),
}

MARKUP_PATTERN = re.compile(
    r"<(?:(script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Label attribute in training pages: "yes" marks main text and "no" marks boilerplate nested inside it.
LABEL_ATTRIBUTE = "data-main"


class DomForest:
    """The DOM nodes of a batch of pages, in document order.

    The subtree of node i extends up to ``ends[i]`` (exclusive). A root is its own parent.
    """

    def __init__(self):
        # Per node: parent, role, hints, label (1, -1, or 0 to inherit), text length, link length, inline tag count.
        self.nodes: list[tuple[int, ...]] = []
        self.ends: list[int] = []
        self.texts: dict[int, str] = {}
        self.roots: list[int] = []
        self._attributes: dict[str, tuple[int, int]] = {"": (0, 0)}

    def add_page(self, html: str) -> None:
        """Parse a page and append its nodes.

        Common markup errors are handled as in browsers: unmatched end tags are ignored and missing ones are implied.
        """
        self.roots.append(len(self.nodes))
        self._open, self._open_tags = [("", len(self.nodes))], Counter()
        self._pieces, self._linked, self._inline, self._link_depth = [], 0, 0, 0
        self._add(BOX, 0, -1)
        parts = MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        self._read(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._read(text)
        while self._open:
            self._close()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in NON_NESTING_TAGS:
            if tag in ("br", "hr"):
                self._read(" ")
            elif tag == "body" and _parse_hints_and_label(attributes)[1] > 0:
                self.nodes[self.roots[-1]] = (self.roots[-1], BOX, 0, 1, 0, 0, 0)
            return
        if attributes not in self._attributes:
            self._attributes[attributes] = _parse_hints_and_label(attributes)
        hints, label = self._attributes[attributes]
        if tag in TAG_ROLES:
            while self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close()
        if tag in TAG_ROLES or hints & NON_CONTENT_MASK or self._open_tags[tag]:
            self._flush()
            self._add(TAG_ROLES.get(tag, BOX), hints | TAG_HINTS.get(tag, 0), label)
            self._open.append((tag, len(self.nodes) - 1))
            self._open_tags[tag] += 1
            if tag == "svg" and attributes.endswith("/"):
                self._close()
        else:
            self._inline += 1
        if tag == "a":
            self._link_depth = len(self._open)

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "p":
            self._flush()
        elif tag == "br":
            self._read(" ")

    def _read(self, text: str) -> None:
        self._pieces.append(unescape(text))
        if self._link_depth:
            self._linked += len(text)

    def _flush(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.texts[len(self.nodes)] = text
                self._add(
                    TEXT, 0, 0, len(text), min(self._linked, len(text)), self._inline
                )
            self._pieces, self._linked, self._inline = [], 0, 0

    def _add(
        self,
        role: int,
        hints: int,
        label: int,
        n_chars: int = 0,
        n_link_chars: int = 0,
        n_inline_tags: int = 0,
    ) -> None:
        self.nodes.append(
            (
                self._open[-1][1],
                role,
                hints,
                label,
                n_chars,
                n_link_chars,
                n_inline_tags,
            )
        )
        self.ends.append(len(self.nodes))

    def _close(self) -> str:
        self._flush()
        if self._link_depth == len(self._open):
            self._link_depth = 0
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        self.ends[node] = len(self.nodes)
        return tag


def _parse_hints_and_label(attributes: str) -> tuple[int, int]:
    hints = label = 0
    for name, *value_groups in ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role", "itemprop"):
            for word in NAME_WORD_PATTERN.findall(value):
                hints |= WORD_HINTS.get(word.lower(), 0)
        elif name == "hidden" or name == "style" and HIDDEN_STYLE_PATTERN.search(value):
            hints |= HIDDEN_MASK
        elif name == LABEL_ATTRIBUTE:
            label = 1 if value == "yes" else -1
    return hints, label
