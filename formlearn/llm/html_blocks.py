"""Single-pass, linear-time parser that flattens HTML, even if malformed, into text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Standard HTML elements, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Elements implicitly closed by a start tag of the same group, except in a nested list or table.
_SIBLINGS = {"li": "li", "dd": "dd", "dt": "dd", "td": "td", "th": "td", "tr": "tr"}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}>?
        (?P<content>.*?)(?:</(?P=raw)(?![^\s/>])[^>]*+>?|\Z)
      | (?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element; `box` is its nearest block-level ancestor."""

    name: str
    attributes: dict[str, str]
    box: "Element | None" = None
    is_hidden: bool = False


@dataclass(slots=True)
class Block:
    """The visible text between two block boundaries, with whitespace collapsed."""

    text: str
    link_density: float
    box: Element


@dataclass
class Page:
    """A page's title, blocks and elements in document order. The first element is the root."""

    title: str | None = None
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks. A single `<br>` becomes a space; two in a row end a block."""
    builder, offset = _PageBuilder(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            builder.add_text(html[offset : match.start()])
        offset = match.end()
        raw_tag, content, closing_slash, name, attributes = match.groups()
        if closing_slash:
            builder.close(name.lower())
        elif name:
            builder.open(name.lower(), attributes)
        elif raw_tag and raw_tag.lower() == "title" and builder.page.title is None:
            builder.page.title = " ".join(_decode_entities(content).split())
    builder.add_text(html[offset:])
    builder.end_block()
    return builder.page


class _PageBuilder:
    def __init__(self):
        root = Element("html", {})
        self.page = Page(elements=[root])
        self._open = [root]
        self._boxes = [root]
        self._n_open = Counter()
        self._pieces = []
        self._linked = []
        self._after_break = False

    def add_text(self, text: str) -> None:
        if not self._open[-1].is_hidden:
            self._pieces.append(_decode_entities(text))
            self._after_break = self._after_break and text.isspace()
            if self._n_open["a"]:
                self._linked.append(self._pieces[-1])

    def open(self, name: str, raw_attributes: str) -> None:
        if name in _BLOCK_TAGS or name == "a":
            self._close_implied_by(name)
        attributes = _parse_attributes(raw_attributes) if raw_attributes else {}
        is_hidden = (
            self._open[-1].is_hidden or name in _NON_TEXT_TAGS or _is_hidden(attributes)
        )
        element = Element(name, attributes, self._boxes[-1], is_hidden)
        self.page.elements.append(element)
        if name in _BLOCK_TAGS or name == "br" and self._after_break:
            self.end_block()
        elif name == "br":
            self._pieces.append(" ")
            self._after_break = True
        is_non_link_anchor = name == "a" and "href" not in attributes
        is_self_closing = name in _NON_TEXT_TAGS and raw_attributes.endswith("/")
        if not (name in _VOID_TAGS or is_non_link_anchor or is_self_closing):
            self._open.append(element)
            self._n_open[name] += 1
            if name in _BLOCK_TAGS:
                self._boxes.append(element)

    def close(self, name: str) -> None:
        """Close the innermost open `name` element, if any, along with its open descendants."""
        while self._n_open[name]:
            element = self._open.pop()
            self._n_open[element.name] -= 1
            if element.name in _BLOCK_TAGS:
                self.end_block()
                self._boxes.pop()
            if element.name == name:
                return

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            n_link_chars = sum(map(len, "".join(self._linked).split()))
            link_density = n_link_chars / (len(text) - text.count(" "))
            self.page.blocks.append(Block(text, link_density, self._boxes[-1]))
        self._pieces, self._linked, self._after_break = [], [], False

    def _close_implied_by(self, name: str) -> None:
        self.close("a" if name == "a" else "p")
        if name == "tr" and self._boxes[-1].name in ("td", "th"):
            self.close(self._boxes[-1].name)
        if name in _SIBLINGS and _SIBLINGS[name] == _SIBLINGS.get(self._boxes[-1].name):
            self.close(self._boxes[-1].name)


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(raw_attributes))
    return {name.lower(): _decode_entities("".join(value)) for name, *value in matches}


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style", ""))
    )
