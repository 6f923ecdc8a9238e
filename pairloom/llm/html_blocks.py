"""Segment a web page into text blocks with a single-pass parser that tolerates malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Elements that start and end a block.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing sidebar social sponsor sponsored subscribe widget""".split()
)
# Elements that commonly wrap an article, often with a class or id that looks like boilerplate.
_WRAPPER_TAGS = frozenset("article div form section table td".split())
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?:article|entry|post|story)[-_]?(?:body|content|text)"
)
# Modifier classes, such as has-sidebar, which describe an element rather than identify its purpose.
_MODIFIER_PATTERN = re.compile(r"(?:category|has|is|no|tag|with|without)[-_]")
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Every alternative can end at the end of input, so unterminated markup is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(iframe|noscript|script|style|textarea|title)(?=[\s>/]) .*? (?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*) (?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


class TextBlock(NamedTuple):
    """Text between two block tags. ``link_density`` is the fraction of its non-whitespace characters inside links."""

    text: str
    link_density: float
    is_heading: bool
    in_article: bool


class _Element(NamedTuple):
    """An open element and its inherited state. ``block`` is the tag of the nearest block element."""

    tag: str = ""
    block: str = ""
    in_link: bool = False
    in_article: bool = False
    is_furniture: bool = False
    position: int = -1


def extract_blocks(html: str) -> list[TextBlock]:
    """Return a page's text blocks in document order, excluding scripts, styles and boilerplate elements.

    If no article remains but the boilerplate contains one with a headline and more text than the remaining blocks,
    return that article instead. Its ancestors are then just wrappers, such as a form that spans the page.
    """
    parser = _parse_page(html, frozenset())
    if not parser.around_headline or any(block.in_article for block in parser.blocks):
        return parser.blocks
    article_blocks = [
        block
        for block in _parse_page(html, parser.around_headline).blocks
        if block.in_article
    ]
    return max(
        parser.blocks,
        article_blocks,
        key=lambda blocks: sum(len(block.text) for block in blocks),
    )


def _parse_page(html: str, wrappers: frozenset[int]) -> _PageParser:
    parser, position = _PageParser(wrappers), 0
    html = html.removeprefix("\ufeff")
    for markup in _MARKUP_PATTERN.finditer(html):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        _, is_end, tag, attributes = markup.groups()
        if tag:
            parser.add_tag(tag.lower(), bool(is_end), attributes, position)
    parser.add_text(html[position:])
    parser.end_block()
    return parser


class _PageParser:
    """Parser state for one page. ``wrappers`` holds the positions of elements exempt from boilerplate detection."""

    def __init__(self, wrappers: frozenset[int]) -> None:
        self.blocks: list[TextBlock] = []
        self.around_headline: frozenset[int] | None = None
        self._wrappers = wrappers
        self._open = [_Element()]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked = 0

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].is_furniture:
            self._parts.append(unescape(text))
            if self._open[-1].in_link:
                self._linked += sum(map(len, self._parts[-1].split()))

    def add_tag(self, tag: str, is_end: bool, attributes: str, position: int) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag == "br":
            self.add_text(" ")
        elif is_end:
            self._close(tag)
        else:
            if tag in _BLOCK_TAGS and self._open[-1].block == "p":
                self._close("p")
            if self._open[-1].block in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].block)
            if (
                tag == "h1"
                and self._open[-1].in_article
                and self.around_headline is None
            ):
                self.around_headline = frozenset(
                    outer.position for outer in self._open if outer.tag in _WRAPPER_TAGS
                )
            if tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
                self._open.append(
                    _create_child_element(
                        self._open[-1],
                        tag,
                        attributes,
                        position,
                        position in self._wrappers,
                    )
                )
                self._open_tags[tag] += 1

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            text, element = " ".join(words), self._open[-1]
            link_density = self._linked / (len(text) - len(words) + 1)
            self.blocks.append(
                TextBlock(
                    text, link_density, element.block[1:].isdigit(), element.in_article
                )
            )
        self._parts, self._linked = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._open.pop().tag] -= 1


def _create_child_element(
    parent: _Element, tag: str, raw_attrs: str, position: int, is_wrapper: bool
) -> _Element:
    attributes = (
        {
            name: "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
        }
        if raw_attrs
        else {}
    )
    names = (
        " ".join(
            attributes.get(name, "") for name in ("class", "id", "itemprop")
        ).split()
        if attributes
        else []
    )
    words = {
        word
        for name in names
        if not _MODIFIER_PATTERN.match(name)
        for word in re.findall("[a-z]+", name)
    }
    role = attributes.get("role")
    is_main = "main" in (tag, role)
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or (tag not in ("html", "body") and not words.isdisjoint(_BOILERPLATE_KEYWORDS))
        or (
            tag != "body"
            and not parent.in_article
            and (tag == "header" or "header" in words)
        )
        or "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "")
    )
    return _Element(
        tag,
        tag if tag in _BLOCK_TAGS else parent.block,
        parent.in_link or (tag == "a" and "href" in attributes),
        parent.in_article
        or is_main
        or "article" in (tag, role)
        or any(map(_ARTICLE_NAME_PATTERN.fullmatch, names)),
        # Keep the main content even inside a wrapper that looks like boilerplate.
        (parent.is_furniture or (is_boilerplate and not is_wrapper)) and not is_main,
        position,
    )
