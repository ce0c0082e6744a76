"""Split HTML into blocks of visible text, each annotated with its DOM context.

Pages may be truncated or badly nested: an end tag closes everything opened inside its element,
and the end of the page closes all open elements. An end tag is ignored if it has no matching
start tag, or if it is an inline tag that would close a container.
"""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements, grouped by how they affect text extraction.
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _names("iframe noembed noframes noscript script style textarea title")
_NON_TEXT_TAGS = _names("audio button canvas datalist object select svg template video")
_HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _HEADING_TAGS | _names("blockquote p pre")
_CELL_TAGS = _names("td th")
_BOILERPLATE_TAGS = _names("aside dialog footer form header menu nav search")
_CONTAINER_TAGS = _BOILERPLATE_TAGS | _names(
    "address article body center details div fieldset html main section"
)
_OTHER_BLOCK_TAGS = _names(
    "br caption dd dl dt figcaption figure hgroup hr li ol summary table tbody tfoot thead tr ul"
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CELL_TAGS | _CONTAINER_TAGS | _OTHER_BLOCK_TAGS
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": _names("li"),
    "dd": _names("dd dt"),
    "dt": _names("dd dt"),
    "td": _names("td th tr"),
    "th": _names("td th tr"),
    "tr": _names("tr"),
}

# Keywords in class, id and role attributes that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = _names(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies disqus foot footer header masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply responses share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget"
)
# Names with these keywords describe the surrounding layout or the topic, e.g. "has-sidebar".
_MODIFIER_KEYWORDS = _names("category closed has layout no open tag with without")

_TAG_RE = re.compile(
    r"""<(?: (?P<end>/?) (?P<name>[a-z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+ )*+) (?:>|\Z)
           | !--(?:-?>|.*?(?:-->|\Z)) | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_IDENTIFIER_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Python cannot parse integers with thousands of digits; eight already exceed the last code point.
_DECIMAL_CHAR_REF_RE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"(?i)(?=</{name}[\s/>])|\Z") for name in _RAW_TEXT_TAGS
}


class DomContext(NamedTuple):
    """The location of text in the DOM and the flags it inherits from its ancestors."""

    tag: str = "html"  # the innermost block element
    container: int = (
        0  # start offset of the element that groups the block with its neighbors
    )
    around_table: int = 0  # like container, but ignoring table cells
    path: int = 0  # hash of the tags and classes of the container and its ancestors
    in_article: bool = False
    in_main: bool = False
    in_furniture: bool = False
    in_header: bool = (
        False  # inside an article header, where only headings count as content
    )
    in_link: bool = False
    hidden: bool = False

    @property
    def is_furniture(self) -> bool:
        """Whether the markup identifies the text as boilerplate rather than article content."""
        return self.in_furniture or (self.in_header and self.tag not in _HEADING_TAGS)

    @property
    def is_paragraph(self) -> bool:
        """Whether the markup identifies the text as prose or a heading."""
        return self.tag in _PARAGRAPH_TAGS

    @property
    def is_loose(self) -> bool:
        """Whether the text is directly inside a container, not in a paragraph, list or table."""
        return self.tag in _CONTAINER_TAGS


class TextBlock(NamedTuple):
    """Whitespace-normalized text between two block tags, and whether it is mostly link text."""

    text: str
    place: DomContext
    is_links: bool


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return the visible text blocks in document order, with character references decoded."""
    parser, pos = _PageParser(), 0
    while tag := _TAG_RE.search(html, pos):
        parser.add_text(html[pos : tag.start()])
        name, pos = (tag["name"] or "").lower(), tag.end()
        if tag["end"]:
            parser.close(name)
        elif name in _RAW_TEXT_TAGS and not tag["attributes"].endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[name].search(html, pos).end()
        elif name:
            parser.open(name, tag["attributes"], pos)
    parser.add_text(html[pos:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    """Parser state for one page: the stack of open elements and the blocks extracted so far."""

    def __init__(self):
        self.blocks: list[TextBlock] = []
        self._open = [("", DomContext())]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._container_depths = [0]
        self._pieces: list[str] = []
        self._link_chars = 0
        self._block_place = DomContext()

    def add_text(self, raw: str) -> None:
        context = self._open[-1][1]
        # Exclude inline boilerplate, such as an ad, from the enclosing block.
        if (
            raw
            and not context.hidden
            and context.in_furniture <= self._block_place.in_furniture
        ):
            self._pieces.append(unescape(_DECIMAL_CHAR_REF_RE.sub(r"&#\1", raw)))
            self._link_chars += len(self._pieces[-1].strip()) * context.in_link

    def open(self, name: str, attributes: str, position: int) -> None:
        while name in _IMPLICITLY_CLOSED_BY.get(self._open[-1][1].tag, ()):
            self.close(self._open[-1][1].tag)
        if name == "a":
            self.close(name)
        if name not in _VOID_TAGS and not (
            name in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self._depths[name].append(len(self._open))
            if name in _CONTAINER_TAGS:
                self._container_depths.append(len(self._open))
            self._open.append(
                (
                    name,
                    _derive_child_context(
                        self._open[-1][1], name, attributes, position
                    ),
                )
            )
        if name in _BLOCK_TAGS:
            self.end_block()

    def close(self, name: str) -> None:
        ends_block = name in _BLOCK_TAGS
        depths = self._depths[name]
        if depths and (
            ends_block
            or name in _NON_TEXT_TAGS
            or depths[-1] > self._container_depths[-1]
        ):
            for _ in range(depths[-1], len(self._open)):
                closed_tag, _ = self._open.pop()
                self._depths[closed_tag].pop()
                if closed_tag in _CONTAINER_TAGS:
                    self._container_depths.pop()
                ends_block |= closed_tag in _BLOCK_TAGS
        if ends_block:
            self.end_block()

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                TextBlock(text, self._block_place, 2 * self._link_chars > len(text))
            )
        self._pieces, self._link_chars, self._block_place = [], 0, self._open[-1][1]


def _derive_child_context(
    parent: DomContext, name: str, raw_attrs: str, position: int
) -> DomContext:
    """Derive the context of an element's contents from its tag, attributes and parent context."""
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_RE.findall(raw_attrs)
    }
    is_article = name == "article" or attributes.get("itemprop") == "articleBody"
    is_main = name == "main" or attributes.get("role") == "main"
    boilerplate_hints = {name} & _BOILERPLATE_TAGS
    if attributes and not is_main and name not in ("html", "body"):
        # Ignore heading ids, which are usually anchors generated from the heading text.
        keys = ("class", "role") if name in _HEADING_TAGS else ("class", "role", "id")
        for label in " ".join(attributes.get(key, "") for key in keys).split():
            words = set(map(str.lower, _IDENTIFIER_WORD_RE.findall(label)))
            boilerplate_hints |= (
                set() if words & _MODIFIER_KEYWORDS else words & _BOILERPLATE_KEYWORDS
            )
    is_article_header = parent.in_article and boilerplate_hints == {"header"}
    is_container = (
        name in _CONTAINER_TAGS or name in _CELL_TAGS
    ) and not parent.in_article
    # Cells of a layout table are separate page columns, so each gets its own path.
    path_key = position if name in _CELL_TAGS else attributes.get("class")
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    )
    return DomContext(
        tag=name if name in _BLOCK_TAGS else parent.tag,
        container=position if is_container else parent.container,
        around_table=(
            position if is_container and name not in _CELL_TAGS else parent.around_table
        ),
        path=hash((parent.path, name, path_key)) if is_container else parent.path,
        in_article=parent.in_article or is_article,
        in_main=parent.in_main or is_main,
        in_furniture=not is_main
        and (
            parent.in_furniture or (bool(boilerplate_hints) and not is_article_header)
        ),
        in_header=parent.in_header or is_article_header,
        in_link=(parent.in_link and not is_main)
        or (name == "a" and "href" in attributes),
        hidden=parent.hidden
        or name in _NON_TEXT_TAGS
        or (is_hidden and name not in ("html", "body")),
    )
