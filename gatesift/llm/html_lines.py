"""Split a page into text lines from the standard library's HTML parser events, in one pass and without a DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Container elements, prose elements, and the other elements that start a new line.
CONTAINER_TAGS = frozenset(
    "html body main article section div center form header footer nav aside".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote li dt dd caption figcaption".split()
)
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | PROSE_TAGS
    | frozenset(
        "ul ol dl table tr td th figure address details summary dialog menu".split()
    )
)
_LINE_BREAK_TAGS = frozenset(("br", "hr"))

# Void elements (no end tag), elements not rendered as text, and elements implicitly closed by a start tag.
_VOID_TAGS = _LINE_BREAK_TAGS | frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "script style title noscript template svg iframe object canvas select textarea button".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(
    ("td", "th"), {"td", "th", "tr"}
) | dict.fromkeys(HEADING_TAGS, _BLOCK_TAGS)

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
_BOILERPLATE_KEYWORDS = frozenset("""
    nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs pagination pager search
    header masthead banner footer contentinfo copyright sidebar aside complementary widget related recommended
    cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe signup login
    ad ads advert adverts advertisement advertising sponsor sponsored promo share sharing social
    comment comments reply replies discussion disqus
    """.split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() rejects strings with thousands of digits. Eight digits already exceed any valid code point.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_FEED_CHUNK_CHARS = 256 * 1024


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the line indices from ``first`` (inclusive) to ``stop`` (exclusive)."""

    tag: str
    classes: str
    parent: "Element | None"
    first: int
    stop: int = 0
    furniture: bool = False
    unseen: bool = False


@dataclass(slots=True)
class Line:
    """A text block with its link character count, tag count since the previous line, and enclosing block element."""

    text: str
    link_chars: int
    tags: int
    element: Element

    @property
    def plain_chars(self) -> int:
        return max(0, len(self.text) - self.link_chars)


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Element("html", "", None, 0)]
        self._open, self._block = [self.blocks[0]], self.blocks[0]
        self._depths: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        is_hidden = self._open[-1].unseen
        if tag in _BLOCK_TAGS or tag in _LINE_BREAK_TAGS:
            if self._block.unseen or not is_hidden:
                self._end_line()
                while tag in _IMPLICITLY_CLOSED_BY.get(self._block.tag, ()):
                    self._close_through(self._block.tag)
        elif tag == "a" and self._open[-1].tag == "a":
            self._close_through("a")
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if self._depths[tag]:
            self._close_through(tag)
        elif tag in ("p", "br"):
            self._end_line()
        self._tags += 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            if self._depths["a"]:
                self._link_chars += len(data.strip()) + 1

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do. The standard parser raises an error on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._open:
            element.stop = len(self.lines)

    def _enter(self, tag: str, attrs: dict[str, str]) -> None:
        element = Element(tag, attrs.get("class", ""), self._block, len(self.lines))
        element.furniture = tag in _BOILERPLATE_TAGS
        element.unseen = tag in _IGNORED_TAGS or self._open[-1].unseen
        if attrs and tag not in ("html", "body", "main"):
            # Ignore heading ids: they are generated from the heading text and do not indicate its role in the page.
            names = " ".join(
                (
                    element.classes,
                    attrs.get("role", ""),
                    "" if tag in HEADING_TAGS else attrs.get("id", ""),
                )
            )
            element.furniture |= any(
                token.lower() in _BOILERPLATE_KEYWORDS
                for token in _NAME_TOKEN_PATTERN.findall(names)
            )
            element.unseen |= (
                "hidden" in attrs
                or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")) is not None
            )
        if tag in _BLOCK_TAGS:
            self.blocks.append(element)
            self._block = element
        elif element.furniture and not (self._depths["pre"] or self._depths["code"]):
            element.unseen = True
        self._open.append(element)
        self._depths[tag] += 1

    def _close_through(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self._open.pop()
            self._depths[element.tag] -= 1
            if element is self._block:
                self._end_line()
                element.stop, self._block = len(self.lines), element.parent
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.lines.append(Line(text, self._link_chars, self._tags, self._block))
                self._tags = 0
            self._parts, self._link_chars = [], 0


def read_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into its visible lines and its block elements, with parents listed before their children."""
    html, parser = (
        _LONG_CHARREF_PATTERN.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}")),
        _LineParser(),
    )
    for start in range(0, len(html), _FEED_CHUNK_CHARS):
        parser.feed(html[start : start + _FEED_CHUNK_CHARS])
    parser.close()
    return parser.lines, parser.blocks
