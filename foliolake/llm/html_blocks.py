"""Parse HTML into leaf blocks: runs of text uninterrupted by block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag categories: inline, void (no content) and non-content (never rendered as text).
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt"
    " ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr input link meta param source track".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio canvas datalist iframe noscript object script select style svg template textarea title"
    " video".split()
)
# Open elements implicitly closed by each start tag, innermost first. All of them also close <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight digits already exceed the Unicode range, and int() rejects strings of thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element, with the words from its class, id and role attributes.

    ``parent`` is the parent's index in ``Page.elements``. Parents always precede their children.
    """

    tag: str
    names: tuple[str, ...]
    parent: int


@dataclass(slots=True)
class Block:
    """Whitespace-normalised text, with its link density and the index of its element."""

    text: str
    linked: float
    element: int


@dataclass(slots=True)
class Page:
    """A page's title, elements and blocks, in document order. Element 0 is the root."""

    title: str
    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str | None) -> Page:
    """Parse any text as HTML. Unclosed tags end with their parent; stray end tags are tolerated."""
    parser = _BlockParser()
    html = _LONG_CHAR_REF_PATTERN.sub(r"&#\1", html or "")
    # Treat marked sections as comments, as browsers do; HTMLParser would reject unknown ones.
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
    if parser.rawdata.startswith("<"):
        parser.rawdata = ""
    parser.close()
    parser.end_block()
    return parser.page


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page("", [Element("document", (), 0)], [])
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._open_in_unseen: Counter[str] = Counter()
        self._unseen = self._linked = 0
        self._in_link = False
        self._parts: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self._in_link = "href" in dict(attrs)
        elif tag in _NON_CONTENT_TAGS:
            self._push(Element(tag, (), self._open[-1]))
        elif self._unseen:
            self._open_in_unseen[tag] += 1
        elif tag not in _INLINE_TAGS and tag != "head":
            self.end_block()
            if tag not in _VOID_TAGS:
                for tag_to_close in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                    if self.page.elements[self._open[-1]].tag == tag_to_close:
                        self._pop()
                self._push(
                    Element(
                        tag,
                        _extract_attribute_words(dict(attrs)) if attrs else (),
                        self._open[-1],
                    )
                )

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_in_unseen[tag]:
            self._open_in_unseen[tag] -= 1
        elif self._open_tags[tag]:
            if tag not in _NON_CONTENT_TAGS:
                self.end_block()
            while self._pop() != tag:
                pass
        elif tag == "p" and not self._unseen:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._parts.append(data)
            self._linked += len(" ".join(data.split())) if self._in_link else 0
        elif self._open_tags["title"] and not self.page.title:
            self.page.title = " ".join(data.split())

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_density = min(1.0, self._linked / len(text))
                self.page.blocks.append(Block(text, link_density, self._open[-1]))
            self._parts, self._linked = [], 0

    def _push(self, element: Element) -> None:
        self._open.append(len(self.page.elements))
        self.page.elements.append(element)
        self._open_tags[element.tag] += 1
        self._unseen += element.tag in _NON_CONTENT_TAGS

    def _pop(self) -> str:
        tag = self.page.elements[self._open.pop()].tag
        self._open_tags[tag] -= 1
        self._unseen -= tag in _NON_CONTENT_TAGS
        if not self._unseen:
            self._open_in_unseen.clear()
        self._in_link &= tag not in ("li", "nav", "td", "div")
        return tag


def _extract_attribute_words(attributes: dict[str, str | None]) -> tuple[str, ...]:
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    ):
        names += " hidden"
    return tuple(
        dict.fromkeys(word.lower() for word in _NAME_WORD_PATTERN.findall(names))
    )
