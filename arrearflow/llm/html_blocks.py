"""Parse an HTML page into blocks of visible text, each linked to its element in the DOM tree.

The parser accepts any string and makes a single pass. Unclosed elements are closed with their
parent, and unmatched end tags are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from html import unescape


class ContentHint(Enum):
    """The type of content suggested by an element's tag, role, class or id."""

    NONE = auto()
    ARTICLE = auto()
    MAIN = auto()
    CONTENT = auto()
    LAYOUT = auto()
    EXTRA = auto()


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags, grouped by how they affect text flow.
INLINE_TAGS = _word_set(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark
    nobr picture q ruby s samp small source span strike strong sub sup time tt u var wbr"""
)
VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
NON_TEXT_TAGS = _word_set(
    "audio button canvas datalist object rt select svg template video"
)
HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")

# Open elements that are implicitly closed by any block-level start tag, or by specific ones.
_ENDED_BY_ANY_BLOCK = HEADING_TAGS | {"p"}
_IMPLIED_END_TAGS = {
    "li": _word_set("li"),
    "dd": _word_set("dd dt"),
    "dt": _word_set("dd dt"),
    "td": _word_set("td th"),
    "th": _word_set("td th"),
    "tr": _word_set("td th tr"),
}

# Keywords in tags, roles, classes and ids. Boilerplate words never indicate the article. Layout
# words usually mark the elements around it, but also appear on wrappers of the whole page.
_BOILERPLATE_WORDS = _word_set(
    """adbox adsbygoogle adslot adunit advert advertisement advertising adverts aside comment
    commentlist comments consent cookie cookies dialog discussion disqus gdpr modal newsletter popup
    promo promoted promotion recommended related replies reply respond responses share sharing
    signup social sponsor sponsored subscribe teaser trending"""
)
_LAYOUT_WORDS = _word_set(
    """ad ads alert announcement banner breadcrumb breadcrumbs byline complementary contentinfo
    copyright crumbs cta disclaimer feedback foot footer form header legal login masthead menu
    menubar nav navbar navigation notice notification overlay pager pagination popular rail search
    side sidebar skip tags toolbar topbar topnav widget widgets"""
)
_CONTENT_WORDS = _word_set("article body content entry main post prose story text")

# Matches CSS classes that describe a state or topic rather than the element's purpose.
_MODIFIER_CLASS = re.compile(r"(?:has|no|is|tag|category|topic)[-_]|.*\bwith[-_]")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(script|style|title|textarea|noscript|noframes|iframe)(?![\w-])"
    r"(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning the page's blocks from `start` to `stop` (exclusive)."""

    tag: str
    classes: str
    cue: ContentHint
    parent: Element | None = field(repr=False)
    depth: int
    start: int
    stop: int = 0

    def holds(self, other: Element) -> bool:
        """Return whether `other` is this element or one of its descendants."""
        return self.start <= other.start < self.stop and self.depth <= other.depth


@dataclass(slots=True)
class Block:
    """A text block with its link density, boilerplate ratio and enclosing element."""

    text: str
    link_share: float
    extra_share: float
    element: Element

    @property
    def plain_chars(self) -> int:
        """The number of characters outside links."""
        return round(len(self.text) * (1 - self.link_share))


@dataclass(frozen=True)
class Page:
    """A parsed page: blocks in document order, and non-empty elements in pre-order."""

    title: str
    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse HTML into its title, text blocks and block-level elements."""
    builder, title, position = _PageBuilder(), "", 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        raw_text_tag, is_end_tag, tag, attributes = markup.groups()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        elif raw_text_tag and raw_text_tag.lower() == "title" and not title:
            title = " ".join(
                _decoded(markup[0].partition(">")[2].rpartition("<")[0]).split()
            )
    builder.add_text(html[position:])
    return Page(title, *builder.finish())


@dataclass(slots=True)
class _OpenTag:
    tag: str
    element: Element
    is_block: bool = True
    is_hidden: bool = False
    is_link: bool = False
    is_extra: bool = False


class _PageBuilder:
    def __init__(self):
        self._elements = [Element("", "", ContentHint.NONE, None, 0, 0)]
        self._open = [_OpenTag("", self._elements[0])]
        self._open_counts = Counter()
        self._blocks: list[Block] = []
        self._texts: list[str] = []
        self._link_chars = self._extra_chars = 0
        self._after_break = False

    def add_text(self, raw_text: str) -> None:
        parent = self._open[-1]
        if parent.is_hidden:
            return
        text = _decoded(raw_text)
        self._texts.append(text)
        if visible_chars := len(text.strip()):
            self._after_break = False
            self._link_chars += visible_chars * parent.is_link
            self._extra_chars += visible_chars * parent.is_extra

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._line_break()
        is_block = tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS
        if is_block and not any(map(self._open_counts.get, NON_TEXT_TAGS)):
            self._end_implied(tag)
        parent = self._open[-1]
        is_block = is_block and not parent.is_hidden
        if is_block:
            self._end_block()
        if tag in VOID_TAGS or (tag != "a" and attributes.endswith("/")):
            return
        hint, classes, is_hidden = _parse_tag(tag, attributes)
        element = parent.element
        if is_block:
            element = Element(
                tag, classes, hint, element, element.depth + 1, len(self._blocks)
            )
            self._elements.append(element)
        is_link = parent.is_link or (tag == "a" and "href" in attributes.lower())
        is_boilerplate = parent.is_extra or (
            not is_block and hint in (ContentHint.LAYOUT, ContentHint.EXTRA)
        )
        is_hidden = parent.is_hidden or is_hidden
        self._open.append(
            _OpenTag(tag, element, is_block, is_hidden, is_link, is_boilerplate)
        )
        self._open_counts[tag] += 1

    def end(self, tag: str) -> None:
        if self._open_counts[tag]:
            while self._close_innermost() != tag:
                pass

    def finish(self) -> tuple[list[Block], list[Element]]:
        while self._open:
            self._close_innermost()
        return self._blocks, [
            element for element in self._elements if element.stop > element.start
        ]

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace and two consecutive ones as a block boundary."""
        if self._after_break:
            self._end_block()
        self._texts.append(" ")
        self._after_break = True

    def _end_implied(self, tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            open_tag := self._open[-1].element.tag
        ) in _ENDED_BY_ANY_BLOCK or open_tag in tags_to_close:
            self.end(open_tag)

    def _close_innermost(self) -> str:
        if self._open[-1].is_block:
            self._end_block()
            self._open[-1].element.stop = len(self._blocks)
        tag = self._open.pop().tag
        self._open_counts[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            ratios = (
                min(1.0, n / len(text)) for n in (self._link_chars, self._extra_chars)
            )
            self._blocks.append(Block(text, *ratios, self._open[-1].element))
        self._texts, self._link_chars, self._extra_chars = [], 0, 0


def _decoded(raw_text: str) -> str:
    if "&" not in raw_text:
        return raw_text
    return unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw_text))


def _parse_tag(tag: str, raw_attrs: str) -> tuple[ContentHint, str, bool]:
    """Return an element's content hint, its CSS classes and whether it is hidden."""
    if not raw_attrs:
        return _infer_content_hint(tag, "", "", ""), "", tag in NON_TEXT_TAGS
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }
    is_hidden = tag not in ("html", "body") and (
        tag in NON_TEXT_TAGS
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    classes = attrs.get("class", "")
    names = f"{classes} {attrs.get('id', '')}" if tag not in HEADING_TAGS else classes
    return (
        _infer_content_hint(
            tag, names, attrs.get("role", ""), attrs.get("itemprop", "")
        ),
        classes,
        is_hidden,
    )


@lru_cache(maxsize=4096)
def _infer_content_hint(
    tag: str, names: str, role: str, item_property: str
) -> ContentHint:
    if tag in ("html", "body"):
        return ContentHint.NONE
    if "main" in (tag, role):
        return ContentHint.MAIN
    semantic_names = [name for name in names.split() if not _MODIFIER_CLASS.match(name)]
    words = {
        word.lower() for word in _WORD.findall(" ".join([tag, role, *semantic_names]))
    }
    if words & _BOILERPLATE_WORDS:
        return ContentHint.EXTRA
    if "article" in (tag, role) or item_property == "articleBody":
        return ContentHint.ARTICLE
    if words & _LAYOUT_WORDS:
        return ContentHint.LAYOUT
    return ContentHint.CONTENT if words & _CONTENT_WORDS else ContentHint.NONE
