"""Split an HTML page into blocks of visible text, annotated with metadata from the markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

# Elements whose content is never rendered as page text.
INVISIBLE_TAGS = frozenset(
    "script style title noscript template svg canvas iframe object select textarea button".split()
)

# Elements that contain or structure prose.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr th td figure figcaption hgroup".split()
)

# Tags, ARIA roles, and class or id keywords that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alert menu menubar".split()
)
BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?!(?:has|no|tag|category)[-_])(?:(?!with)[a-z0-9]*[-_])*"
    r"(?:ads?|advert\w*|sponsor\w*|promo|banner|nav|navbar|navigation|menu|breadcrumbs?|pagination|masthead|footer"
    r"|sidebar|widget|related|share|social|newsletter|subscribe|cookies?|consent|notice|popup|comments?|reply|replies)"
    r"(?![a-z])"
)

BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "body main article section div center address details summary fieldset".split()
    )
)
EMPTY = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Maps a start tag to the elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "th", "td"},
}
_IMPLIED_END_TAGS["th"] = _IMPLIED_END_TAGS["td"] = {"th", "td"}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the page's blocks from ``start`` (inclusive) to ``stop`` (exclusive).

    ``article`` is the nearest ancestor, or the element itself, whose tag or role is ``article`` or ``main``.
    ``is_named`` means its class, id or role suggests boilerplate; ``is_furniture`` means it is classified as such.
    """

    tag: str
    start: int
    parent: Element | None = None
    article: Element | None = None
    is_main: bool = False
    is_named: bool = False
    is_furniture: bool = False
    is_invisible: bool = False
    stop: int = 0


@dataclass(slots=True)
class Block:
    """The words between two block-level tags, their enclosing element, and whether they are mostly link text."""

    words: list[str]
    element: Element
    is_links: bool

    @property
    def is_prose(self) -> bool:
        """Whether the block is in a prose element and is not mostly link text."""
        return self.element.tag in PROSE_TAGS and not self.is_links

    @property
    def container(self) -> Element:
        """The nearest element that could be the article container for this block."""
        element = self.element
        if element.tag not in PROSE_TAGS and element.stop - element.start == 1:
            element = element.parent or element
        while element.tag in PROSE_TAGS:
            element = element.parent
        return element


def split_blocks(html: str) -> list[Block]:
    """Return text blocks in page order, with character references decoded. Malformed HTML is parsed best-effort."""
    parser = _BlockParser()
    # HTMLParser fails on unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<!"))
    parser.close()
    _mark_boilerplate(parser.elements, parser.blocks)
    return parser.blocks


def _mark_boilerplate(elements: list[Element], blocks: list[Block]) -> None:
    """Flag boilerplate elements in a top-down pass.

    Some sites wrap the whole page in a form, or name the layout container after its sidebar. Such a page wrapper
    contains an ``h1`` and most of the page's paragraph text, and is not treated as boilerplate.
    """
    cum_titles = [0, *accumulate(block.element.tag == "h1" for block in blocks)]
    cum_words = [
        0,
        *accumulate(len(block.words) * (block.element.tag == "p") for block in blocks),
    ]

    def is_page_wrapper(element: Element) -> bool:
        can_wrap = element.tag == "form" or element.tag not in BOILERPLATE_TAGS
        has_title = cum_titles[element.stop] > cum_titles[element.start]
        return (
            can_wrap
            and has_title
            and 2 * (cum_words[element.stop] - cum_words[element.start]) > cum_words[-1]
        )

    for element in elements:
        parent = element.parent
        in_article_header = (
            parent.tag == "header" and parent.article and not parent.parent.is_furniture
        )
        if not element.is_main and not (
            in_article_header and element.tag in HEADING_TAGS
        ):
            has_boilerplate_hint = element.is_named or element.tag in BOILERPLATE_TAGS
            element.is_furniture = parent.is_furniture or (
                has_boilerplate_hint and not is_page_wrapper(element)
            )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._open = [Element("", 0)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_length = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            if tag == "hr":
                self._end_block()
            self._pieces += " " if tag == "br" else ""
            return
        attributes = {name: (value or "").lower() for name, value in attrs}
        self._in_link |= tag == "a" and "href" in attributes
        is_invisible = tag in INVISIBLE_TAGS or _is_hidden(attributes)
        has_boilerplate_hint = tag not in (
            "html",
            "body",
            "main",
        ) and _has_boilerplate_attributes(attributes)
        if tag in BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        elif not (is_invisible or has_boilerplate_hint or self._open_tags[tag]):
            return
        parent = self._open[-1]
        is_main = "main" in (tag, attributes.get("role"))
        element = Element(
            tag, len(self.blocks), parent, parent.article, is_main, has_boilerplate_hint
        )
        # Inline boilerplate, such as a share link, is dropped from the surrounding text.
        element.is_invisible = (
            parent.is_invisible
            or is_invisible
            or (has_boilerplate_hint and tag not in BLOCK_TAGS)
        )
        if is_main or "article" in (tag, attributes.get("role")):
            element.article = element
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a" and tag not in BLOCK_TAGS
        if self._open_tags[tag]:
            while self._close().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_invisible:
            self._pieces.append(data)
            self._link_length += len(data.strip()) if self._in_link else 0

    def close(self) -> None:
        # If the page was truncated mid-tag, drop the partial tag so it is not emitted as text.
        self.rawdata = re.sub(r"(?s)\A<[a-zA-Z/!].*", "", self.rawdata)
        super().close()
        self._end_block()
        for element in self._open:
            element.stop = len(self.blocks)

    def _close(self) -> Element:
        if self._open[-1].tag in BLOCK_TAGS:
            self._end_block()
        element = self._open.pop()
        element.stop = len(self.blocks)
        self._open_tags[element.tag] -= 1
        return element

    def _end_block(self) -> None:
        text = "".join(self._pieces)
        if words := text.split():
            self.blocks.append(
                Block(words, self._open[-1], 2 * self._link_length > len(text.strip()))
            )
        self._pieces, self._link_length = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")


def _has_boilerplate_attributes(attributes: dict[str, str]) -> bool:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    return attributes.get("role") in BOILERPLATE_ROLES or any(
        map(BOILERPLATE_NAME_PATTERN.match, names)
    )
