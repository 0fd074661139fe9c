"""Parse an HTML page into leaf blocks: runs of text uninterrupted by block-level elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by layout behaviour.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
TEXTLESS_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
WRAPPER_TAGS = set("article div form main section".split())

# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Page sections and the keywords that commonly identify them in class, id and role attributes.
SECTION_KEYWORDS = {
    ".menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tags",
    ".header": "header masthead topbar",
    ".footer": "footer contentinfo copyright colophon",
    ".sidebar": "sidebar aside complementary widget related recommended share sharing social",
    ".notice": "notice cookie cookies consent gdpr banner alert popup modal dialog disclaimer",
    ".advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo",
    ".form": "form search login signup subscribe newsletter",
    ".comments": "comment comments reply replies respond discussion",
    ".content": "article main content post entry story",
}
_SECTION_BY_KEYWORD = {
    word: section
    for section, words in SECTION_KEYWORDS.items()
    for word in words.split()
}

# A tag path is a bitmask of the steps that occur between the root and a block.
PATH_STEPS = (*sorted(BLOCK_TAGS - {"html", "body", "hr"}), "a", *SECTION_KEYWORDS)
_BIT_BY_STEP = {step: 1 << index for index, step in enumerate(PATH_STEPS)}


def path_of(steps: str) -> int:
    return sum(_BIT_BY_STEP[step] for step in steps.split())


HEADERS = path_of("header .header")
BOILERPLATE = HEADERS | path_of(
    "aside dialog footer form menu nav .menu .footer .sidebar .notice .advert .form .comments"
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A leaf block. ``rise`` and ``fall`` count elements closed and opened since the last block."""

    text: str
    path: int
    link_share: float
    parent_share: float
    rise: int
    fall: int


def leaf_blocks(html: str | None) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed.

    Handles malformed, truncated and arbitrarily nested markup.
    """
    parser = _BlockParser()
    # HTMLParser fails on unknown marked sections (browsers skip them) and overlong numeric entities.
    parser.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html or "").replace("<![", "<!-["))
    # close() would emit a truncated trailing tag or comment as text.
    if not parser.rawdata.startswith("<"):
        parser.close()
    return parser.blocks()


@dataclass(slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    block: "_Element | None" = None
    depth: int = 0
    path: int = 0
    hidden: bool = False
    n_chars: int = 0
    has_title: bool = False


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._top = self._lowest = self._holder = _Element("", None)
        self._top.block = self._top
        self._elements = [self._top]
        self._n_open = Counter()
        self._parts = []
        self._n_link_chars = 0
        self._valley = 0
        self._leaves: list[tuple[str, _Element, int, int]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            while self._top.block.tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._top.block.tag)
            self._end_block()
        elif tag == "a":
            self.handle_endtag(tag)
        elif tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        parent = self._top
        element = self._top = _Element(tag, parent, parent.block, parent.depth + 1)
        element.path, element.hidden = (
            _BIT_BY_STEP.get(tag, 0),
            parent.hidden or tag in TEXTLESS_TAGS,
        )
        if tag in BLOCK_TAGS:
            element.block = element
        if attrs and tag not in ("html", "body"):
            self._read_attributes(element, dict(attrs))
        self._elements.append(element)
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        n_still_open = max(self._n_open[tag] - 1, 0)
        while self._n_open[tag] > n_still_open:
            self._n_open[self._top.tag] -= 1
            self._top = self._top.parent
        if self._top.depth < self._lowest.depth:
            self._lowest = self._top

    def handle_data(self, data: str) -> None:
        if self._top.hidden:
            return
        if data.strip():
            # Track the block's container: the innermost element that encloses all of its text.
            if not self._parts:
                self._valley, self._lowest = self._lowest.depth, self._top
            self._holder = self._lowest
            self._n_link_chars += len(data) if self._n_open["a"] else 0
            self._parts.append(data)
        elif self._parts:
            self._parts.append(data)

    def blocks(self) -> list[Block]:
        self._top = root = self._elements[0]
        self._end_block()
        for element in self._elements[:0:-1]:
            element.has_title |= element.tag in ("h1", "main")
            element.parent.has_title |= element.has_title
            element.parent.n_chars += element.n_chars
        for element in self._elements[1:]:
            # A wrapper with the title and most of the text is not boilerplate, whatever its name.
            has_most_text = 2 * element.n_chars > root.n_chars
            if has_most_text and element.has_title and element.tag in WRAPPER_TAGS:
                element.path &= ~BOILERPLATE
            element.path |= element.parent.path
        blocks, depth = [], 0
        for text, container, n_link_chars, ancestor_depth in self._leaves:
            n_closed = depth - ancestor_depth
            depth = container.block.depth
            parent_share = (container.block.parent or root).n_chars / root.n_chars
            link_share = min(n_link_chars / len(text), 1)
            blocks.append(
                Block(
                    text,
                    container.path,
                    link_share,
                    parent_share,
                    n_closed,
                    depth - ancestor_depth,
                )
            )
        return blocks

    def _end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            self._holder.n_chars += len(text)
            self._leaves.append((text, self._holder, self._n_link_chars, self._valley))
            self._parts, self._n_link_chars, self._lowest = [], 0, self._top

    @staticmethod
    def _read_attributes(element: _Element, attrs: dict[str, str | None]) -> None:
        attr_values = " ".join(
            attrs.get(name) or "" for name in ("class", "id", "role")
        )
        for word in _NAME_WORD_PATTERN.findall(attr_values):
            element.path |= _BIT_BY_STEP.get(_SECTION_BY_KEYWORD.get(word.lower()), 0)
        element.hidden |= "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style") or "")
        )
