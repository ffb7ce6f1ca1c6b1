"""Parse the visible text of a web page into blocks annotated with structural features."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in a page.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol "
    "p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())

# Keywords in class, id and role attributes that commonly indicate boilerplate or article content.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply respond share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
# Names with these words describe an element's state or topic, as in "has-sidebar" or "tag-ads".
_QUALIFIERS = frozenset("category has no tag with without".split())

_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# How strongly the markup indicates that a block belongs to the article, from weakest to strongest.
UNMARKED, IN_CONTENT, IN_ARTICLE = range(3)


class Container(NamedTuple):
    """An element that groups blocks. Sibling sections or same-class siblings share a ``series``."""

    position: tuple[int, int] = (0, 0)
    series: int = 0


class TextBlock(NamedTuple):
    """A block of visible text and its structural features.

    ``furniture`` is the number of ancestor elements marked as boilerplate, ``box`` is the nearest
    enclosing container, and ``kinship`` is the number of ancestors shared with the previous block.
    """

    text: str
    link_density: float
    marking: int
    furniture: int
    heading_level: int
    box: Container
    kinship: int

    @property
    def is_headline(self) -> bool:
        return self.heading_level == 1


class _Element(NamedTuple):
    """An open element and the properties that its text inherits from it and its ancestors."""

    tag: str = ""
    marking: int = UNMARKED
    is_unseen: bool = False
    furniture: int = 0
    is_link: bool = False
    heading_level: int = 0
    box: Container = Container()


def parse_blocks(html: str) -> list[TextBlock]:
    """Return the non-empty blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # The standard parser fails on some marked sections, which browsers read as comments, and on
    # numeric references of thousands of digits, which they read as the replacement character.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.replace("<![", "<! [")))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    """A lenient parser that, like a browser, closes unclosed tags and ignores unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[tuple[str, _Element]] = []
        self._kinship = self._still_open = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._open.append(
                _create_child_element(self._open[-1], tag, dict(attrs), self.getpos())
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._open[-1].is_unseen or not (self._parts or data.strip()):
            return
        if not self._parts:
            self._kinship, self._still_open = self._still_open, len(self._open)
        self._parts.append((data, self._open[-1]))

    def end_block(self) -> None:
        if not self._parts:
            return
        text_elements = (element for data, element in self._parts if data.strip())
        outermost = min(text_elements, key=lambda element: element.furniture)
        parts = [
            part for part in self._parts if part[1].furniture <= outermost.furniture
        ]
        text = " ".join("".join(data for data, _ in parts).split())
        link_chars = sum(
            len(" ".join(data.split())) for data, element in parts if element.is_link
        )
        features = (
            outermost.marking,
            outermost.furniture,
            outermost.heading_level,
            outermost.box,
        )
        self.blocks.append(
            TextBlock(text, link_chars / len(text), *features, self._kinship)
        )
        self._parts = []

    def _close(self, tag: str) -> None:
        remaining = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > remaining:
            self._open_tags[self._open.pop().tag] -= 1
        self._still_open = min(self._still_open, len(self._open))


def _create_child_element(
    parent: _Element,
    tag: str,
    attributes: dict[str, str | None],
    position: tuple[int, int],
) -> _Element:
    names = (
        _extract_name_parts(attributes)
        if attributes and tag not in ("html", "body")
        else set()
    )
    marking = UNMARKED
    if tag == "article":
        marking = IN_ARTICLE
    elif tag == "main" or names & _ARTICLE_NAMES:
        marking = IN_CONTENT
    # A header inside the article contains its headline; any other header is site boilerplate.
    is_site_header = (
        tag == "header" or "header" in names
    ) and parent.marking == UNMARKED
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS or is_site_header or bool(names & _BOILERPLATE_NAMES)
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
    series_key = attributes.get("class") or (tag if tag == "section" else position)
    return _Element(
        tag,
        max(marking, parent.marking),
        parent.is_unseen or tag in _INVISIBLE_TAGS or is_hidden,
        0 if tag == "main" else parent.furniture + is_boilerplate,
        parent.is_link or (tag == "a" and "href" in attributes),
        int(tag[1]) if tag in _HEADING_TAGS else parent.heading_level,
        (
            Container(position, hash((parent.box.series, series_key)))
            if tag in _CONTAINER_TAGS
            else parent.box
        ),
    )


def _extract_name_parts(attributes: dict[str, str | None]) -> set[str]:
    names = set()
    for attribute in ("class", "id", "role", "itemprop"):
        for name in (attributes.get(attribute) or "").split():
            parts = {part.lower() for part in _NAME_PART_PATTERN.findall(name)}
            if not parts & _QUALIFIERS:
                names |= parts
    return names
