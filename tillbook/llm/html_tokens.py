"""Tokenize a web page into tags and text runs, tolerating malformed HTML."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# HTML element categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_CONTAINER_TAGS = set("article center div main section td".split())
_IMPLICITLY_CLOSED_TAGS = set("p li dt dd td th tr option".split())
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
# Keywords in class, id and role attributes that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# A class with one of these words describes the page, as in "has-sidebar" or "category-social".
_MODIFIER_KEYWORDS = set("category has no tag with without".split())

_ATTRIBUTE_LIST_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?![^\s/>]){_ATTRIBUTE_LIST_PATTERN}
        (?:(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
      | (?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)
      | [!?][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w:-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Token(NamedTuple):
    """An HTML tag (``words`` is 0) or a text run.

    ``kind`` is the tag name, or the name of the block or link enclosing the text. ``text`` is what
    the token adds to the extracted text. ``marked`` is ``inside`` within the page's article,
    ``outside`` when outside its article or main element, or None if the markup is inconclusive.
    ``layout`` is ``core`` within the container with the highest text score, and ``rim`` elsewhere.
    """

    kind: str
    words: int
    text: str
    marked: str | None
    layout: str


class _Element(NamedTuple):
    name: str = ""
    kind: str = "body"
    hidden_by: str | None = None
    landmarks: frozenset[str] = frozenset()
    container: int = 0


def tokenize(html: str) -> list[Token]:
    """Tokenize a page in linear time.

    Scripts, styles and comments are skipped. Elements marked as boilerplate, such as menus and
    ads, emit only their opening and closing tags.
    """
    parents = [0]
    raw_tokens = list(_iter_visible_tokens(html, parents))
    zones = _resolve_landmark_zones(raw_tokens)
    layouts = _layouts(raw_tokens, parents)
    return [
        Token(*fields, zones[element.landmarks], layouts[element.container])
        for *fields, element in raw_tokens
    ]


def _resolve_landmark_zones(
    raw_tokens: list[tuple],
) -> dict[frozenset[str], str | None]:
    """Map each landmark set to its zone, ignoring articles if they hold only teaser-sized text."""
    word_counts = Counter()
    for _, count, _, element in raw_tokens:
        word_counts[element.landmarks] += count
    article_words = sum(
        count for landmarks, count in word_counts.items() if "article" in landmarks
    )
    main_words = word_counts[frozenset({"main"})]
    if article_words and 2 * article_words >= (main_words or word_counts.total() // 8):
        return {
            landmarks: "inside" if "article" in landmarks else "outside"
            for landmarks in word_counts
        }
    return {
        landmarks: "outside" if main_words and "main" not in landmarks else None
        for landmarks in word_counts
    }


def _layouts(raw_tokens: list[tuple], parents: list[int]) -> list[str]:
    """Label the top-scoring container and its descendants ``core``, and all others ``rim``.

    The score is a container's non-link word count plus half its children's, doubled by a headline.
    """
    scores, headline_containers = [0.0] * len(parents), set()
    for kind, count, _, element in raw_tokens:
        if count and kind != "a":
            current = element.container
            parent = parents[element.container]
            scores[current] += count
            scores[parent] += count / 2 if parent != current else 0
            if kind == "h1":
                headline_containers |= {current, parent} - {0}
    core = {
        max(
            range(len(parents)),
            key=lambda i: scores[i] * (1 + (i in headline_containers)),
        )
    }
    for container, parent in enumerate(parents):
        if parent in core:
            core.add(container)
    return ["core" if container in core else "rim" for container in range(len(parents))]


def _iter_visible_tokens(
    html: str, parents: list[int]
) -> Iterator[tuple[str, int, str, _Element]]:
    """Yield (kind, word count, text, element), appending each container's parent to ``parents``."""
    stack, depths, position = [_Element()], Counter(), 0

    def close_element(name: str) -> _Element:
        while True:
            element = stack.pop()
            depths[element.name] -= 1
            if element.name == name:
                return element

    def emit_text_until(end: int) -> Iterator[tuple]:
        if end > position and not stack[-1].hidden_by:
            text = unescape(html[position:end])
            enclosing = stack[-1]
            yield enclosing.kind if text.strip() else "", len(
                text.split()
            ), text, enclosing

    for markup in _MARKUP_PATTERN.finditer(html):
        yield from emit_text_until(markup.start())
        position = markup.end()
        if not markup["name"]:
            continue
        name = markup["name"].lower()
        if markup["slash"]:
            element = close_element(name) if depths[name] else stack[-1]
            parent = stack[-1]
        else:
            block = stack[-1].kind
            ends_paragraph = (
                block == "p" and name not in _INLINE_TAGS and name not in _VOID_TAGS
            )
            if ends_paragraph or (block == name and name in _IMPLICITLY_CLOSED_TAGS):
                close_element(block)
            parent, element = stack[-1], _create_element(
                name, markup["attributes"], stack[-1]
            )
            if name in _CONTAINER_TAGS:
                element = element._replace(container=len(parents))
                parents.append(parent.container)
            if name not in _VOID_TAGS and not (
                name == "svg" and markup[0].endswith("/>")
            ):
                stack.append(element)
                depths[name] += 1
        if not (parent.hidden_by and element.hidden_by):
            kind = "furniture" if element.hidden_by else name
            yield kind, 0, "" if name in _INLINE_TAGS else " ", parent
    yield from emit_text_until(len(html))


def _create_element(name: str, attributes: str, parent: _Element) -> _Element:
    kind = parent.kind if name in _INLINE_TAGS and name != "a" else name
    hidden_by = parent.hidden_by
    landmarks = parent.landmarks
    if name in ("article", "main"):
        landmarks |= {name}
        # Some pages wrap everything in a form, or never close their header.
        if name == "main" or hidden_by in ("form", "header", "nav"):
            hidden_by = None
    elif name == "h1" and hidden_by == "header" and "article" in landmarks:
        hidden_by = None
    if not hidden_by and name in _BOILERPLATE_TAGS:
        hidden_by = name
    elif (
        attributes
        and name not in ("html", "body", "main")
        and _has_boilerplate_attributes(attributes)
    ):
        hidden_by = "attribute"
    return _Element(name, kind, hidden_by, landmarks, parent.container)


def _has_boilerplate_attributes(attributes: str) -> bool:
    for key, value in _ATTRIBUTE_PATTERN.findall(attributes):
        key = key.lower()
        if key == "hidden" or (
            key == "style" and "display:none" in value.replace(" ", "")
        ):
            return True
        if key in ("class", "id", "role"):
            for label in value.split():
                words = {word.lower() for word in _NAME_WORD_PATTERN.findall(label)}
                if words & _BOILERPLATE_KEYWORDS and not words & _MODIFIER_KEYWORDS:
                    return True
    return False
