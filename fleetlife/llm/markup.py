"""A lenient HTML tokenizer that annotates tags and text runs with their structural context."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

TEXT = "text"
LINK = "link"
FURNITURE = "furniture"

# Block-level elements, inline elements, and void elements (which have no end tag).
_BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_INLINE_ELEMENTS = frozenset(
    "a b button code em font i img input label small span strong sub sup time u".split()
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
_IMPLICITLY_CLOSED_ELEMENTS = frozenset("a dd dt li option td th tr".split())

# Boilerplate around an article: these elements, and any whose class, id or role contains one of these words.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sharing sidebar signup social sponsor
    sponsored subscribe""".split()
)
# Classes such as `has-sidebar` or `tag-social` describe an element's content and do not mark it as boilerplate.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    """A run of decoded text, or a tag such as `<p>`, whose `text` is a space if it marks a block boundary.

    `name` is the tag, or the text's enclosing block element. `role` is `TEXT`, `LINK` or `FURNITURE` (boilerplate).
    `landmark` is the tag name and position of the innermost enclosing `main` or `article` element.
    """

    name: str
    role: str
    landmark: tuple[str, int] | None
    text: str
    n_words: int


class _Element(NamedTuple):
    name: str
    block: str
    role: str
    landmark: tuple[str, int] | None


def tokenize_html(html: str) -> list[Token]:
    """Tokenize a page in linear time, skipping comments, scripts and styles. Missing end tags are tolerated."""
    tokens: list[Token] = []
    stack = [_Element("", "body", TEXT, None)]
    open_counts: dict[str, int] = defaultdict(int)

    def add_text(text: str) -> None:
        if "&" in text:
            # Truncate long numeric character references to stay under Python's integer parsing limit.
            text = unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
        enclosing = stack[-1]
        tokens.append(
            Token(
                enclosing.block,
                enclosing.role,
                enclosing.landmark,
                text,
                len(text.split()),
            )
        )

    def close_element(name: str) -> _Element:
        while True:
            closed = stack.pop()
            open_counts[closed.name] -= 1
            if closed.name == name:
                return closed

    position = 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            add_text(html[position : match.start()])
        position = match.end()
        _, slash, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        is_block = name in _BLOCK_ELEMENTS
        if slash:
            element = close_element(name) if open_counts[name] else stack[-1]
            parent = stack[-1]
        else:
            if is_block and open_counts["p"] and name != "br":
                close_element("p")
            if name in _IMPLICITLY_CLOSED_ELEMENTS and name in (
                stack[-1].name,
                stack[-1].block,
            ):
                close_element(name)
            parent = stack[-1]
            element = _open_element(name, attributes, parent, position)
            if name not in _VOID_ELEMENTS and (
                is_block or name in _INLINE_ELEMENTS or not attributes.endswith("/")
            ):
                stack.append(element)
                open_counts[name] += 1
        tag = f"<{slash}{name if is_block or name in _INLINE_ELEMENTS else 'other'}>"
        tokens.append(
            Token(tag, element.role, parent.landmark, " " if is_block else "", 0)
        )
    if position < len(html):
        add_text(html[position:])
    return tokens


def _open_element(
    name: str, attributes: str, parent: _Element, position: int
) -> _Element:
    role, landmark = parent.role, parent.landmark
    in_article = landmark is not None and landmark[0] == "article"
    if name == "main" and not in_article:
        role, landmark = TEXT, (name, position)
    elif (
        name in _BOILERPLATE_ELEMENTS
        or attributes
        and name not in ("html", "body")
        and _has_boilerplate_attributes(attributes)
    ):
        role = FURNITURE
    elif name == "article" and role != FURNITURE:
        # By HTML convention, a nested article is a user comment.
        role, landmark = (
            (FURNITURE, landmark) if in_article else (role, (name, position))
        )
    elif name == "a" and role == TEXT:
        role = LINK
    return _Element(
        name, name if name in _BLOCK_ELEMENTS else parent.block, role, landmark
    )


def _has_boilerplate_attributes(attributes: str) -> bool:
    for key, value in _ATTRIBUTE.findall(attributes):
        key = key.lower()
        if key == "hidden":
            return True
        for label in value.split() if key in ("class", "id", "role") else ():
            parts = {part.lower() for part in _NAME_PART.findall(label)}
            if parts & _BOILERPLATE_WORDS and not parts & _MODIFIER_WORDS:
                return True
    return False
