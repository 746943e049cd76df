"""Tokenize HTML into a flat list of tags and text runs, each with a kind used for scoring."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# HTML elements, grouped by how they affect text extraction.
RAW_TEXT_TAGS = frozenset("script style title textarea noscript iframe".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)

# Keywords in class names, ids and roles that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "topbar widget".split()
)
# Prefixes of modifier classes, such as `has-sidebar`, which do not identify an element's role.
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

# Matches any markup. Every alternative also accepts end of input, so a scan takes linear time.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?:0+(?=\d))?(\d{1,8})\d*")


class Token(NamedTuple):
    """A tag, whose `kind` is its name, or a text run, whose kind is `text` or `link`.

    A boilerplate element, such as a menu or an ad, collapses to a single tag of kind `furniture`.
    `is_marked` is true if the page's markup labels the token as main content.
    """

    kind: str
    text: str | None
    ends_block: bool
    is_marked: bool


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    name: str = ""
    furniture: str = ""  # tag name of the outermost boilerplate element, if any
    is_link: bool = False
    marking: int = (
        0  # content level: 1 inside the page's main section, 2 inside an article
    )


class _OpenElementStack:
    """The stack of open elements. Unclosed elements are implicitly closed with their parent."""

    def __init__(self) -> None:
        self._stack = [_Element()]
        self._counts = Counter[str]()

    @property
    def innermost(self) -> _Element:
        return self._stack[-1]

    def push(self, element: _Element) -> None:
        self._stack.append(element)
        self._counts[element.name] += 1

    def close(self, name: str) -> _Element | None:
        """Close and return the innermost open element with this name, if any."""
        while self._counts[name]:
            element = self._stack.pop()
            self._counts[element.name] -= 1
            if element.name == name:
                return element
        return None


def tokenize(html: str) -> list[Token]:
    """Tokenize a page, skipping scripts, styles, comments and unmatched end tags."""
    tokens: list[tuple[str, str | None, bool, int]] = []
    open_elements = _OpenElementStack()
    for name, is_end_tag, content in _pieces(html):
        if not name:
            if not (parent := open_elements.innermost).furniture:
                kind = "link" if parent.is_link else "text"
                tokens.append((kind, _decode_entities(content), False, parent.marking))
            continue
        is_block = name not in INLINE_TAGS
        if is_end_tag:
            element = open_elements.close(name)
            parent = open_elements.innermost
        else:
            if is_block:
                open_elements.close("p")
            parent = open_elements.innermost
            element = _create_element(name, content, parent)
            if name not in VOID_TAGS and not f" {content}".endswith((" /", '"/', "'/")):
                open_elements.push(element)
        if element and not element.furniture:
            kind = "span" if name == "a" and not element.is_link else name
            tokens.append((kind, None, is_block, min(parent.marking, element.marking)))
        elif not parent.furniture and not is_end_tag:
            tokens.append(("furniture", None, is_block, parent.marking))
    max_level = max(
        (level for _, text, _, level in tokens if text and text.strip()), default=0
    )
    return [
        Token(kind, text, ends_block, level == max_level > 0)
        for kind, text, ends_block, level in tokens
    ]


def _pieces(html: str) -> Iterator[tuple[str, bool, str]]:
    """Yield `(name, is_end_tag, attributes)` for tags and `("", False, text)` for text runs."""
    position = 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            yield "", False, html[position : markup.start()]
        position = markup.end()
        slash, name, attributes = markup.groups("")
        if (name := name.lower()) in RAW_TEXT_TAGS:
            if not slash and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[name].search(html, position).start()
        elif name:
            yield name, bool(slash), attributes
    if position < len(html):
        yield "", False, html[position:]


def _decode_entities(text: str) -> str:
    # Python rejects very long integer strings, and eight digits already exceed the Unicode range.
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text) if "&#" in text else text)


def _create_element(name: str, attribute_text: str, parent: _Element) -> _Element:
    # A layout wrapper, or a form enclosing the whole page, can be misclassified as boilerplate.
    is_content = name == "main" or (name == "article" and parent.furniture == "form")
    if parent.furniture and not is_content:
        return parent._replace(name=name)
    attributes = {
        k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    content_level = parent.marking
    if name == "article" or attributes.get("itemprop") == "articleBody":
        content_level = 2
    elif name == "main" or attributes.get("role") == "main":
        content_level = max(content_level, 1)
    is_boilerplate = name in BOILERPLATE_TAGS or (
        attributes and _has_boilerplate_name(name, attributes)
    )
    is_link = parent.is_link or (
        name == "a" and parent.name != "h1"
    )  # a title may be a permalink
    return _Element(name, name if is_boilerplate else "", is_link, content_level)


def _has_boilerplate_name(name: str, attributes: dict[str, str]) -> bool:
    if name in (
        "html",
        "body",
        "main",
    ):  # their classes describe the layout of the whole page
        return False
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return True
    labels = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split()
    identifiers = (
        label for label in labels if not label.startswith(_DESCRIPTIVE_PREFIXES)
    )
    return any(
        part.lower() in BOILERPLATE_NAMES
        for part in _NAME_PART_PATTERN.findall(" ".join(identifiers))
    )
