"""Tokenize HTML into a flat list of tags and text nodes, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# HTML tags grouped by parsing and rendering behavior.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)

# The opening tags that implicitly close each element.
_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
    "tr": ("tr",),
}

# Tags and class, id or role keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog discussion foot footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo rail recommended related replies reply "
    "respond responses share sharing sidebar signup social sponsor sponsored subscribe teaser "
    "toolbar topbar trending widget".split()
)
# In a class name, words after these qualifiers describe an element's content or topic, not role.
_QUALIFIERS = frozenset("and category has no tag with without".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for name in _NON_RENDERED_TAGS
}


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning offsets ``start`` to ``end`` (exclusive) of its page.

    ``block`` is the tag of the nearest enclosing block element, which may be the element itself.
    ``words`` and ``has_headline`` include all descendants except boilerplate (``is_furniture``).
    """

    name: str
    parent: Element | None
    start: int
    end: int
    role: str = ""
    block: str = "body"
    in_link: bool = False
    in_content: bool = False
    is_furniture: bool = False
    has_headline: bool = False
    has_main: bool = False
    words: int = 0


class Token(NamedTuple):
    """A tag or ``text`` node of ``element`` at offset ``start`` of the page."""

    start: int
    element: Element
    text: str | None = None
    words: int = 0


class Page(NamedTuple):
    """A page's tokens and the article element identified by its semantic markup, if any."""

    tokens: list[Token]
    article: Element | None


def tokenize(html: str) -> Page:
    """Tokenize a page in a single pass, skipping comments, scripts and styles."""
    current = Element("", None, 0, len(html))
    elements, tokens, open_counts, position = [current], [], Counter(), 0

    def close_element(tag: str, end: int) -> Element:
        nonlocal current
        while True:
            closed, current = current, current.parent
            closed.end = end
            open_counts[closed.name] -= 1
            if closed.name == tag:
                return closed

    while True:
        markup = _MARKUP.search(html, position)
        start = markup.start() if markup else len(html)
        if text := html[position:start]:
            tokens.append(
                Token(position, current, text, word_count := _count_words(text))
            )
            current.words += word_count
        if not markup:
            return Page(tokens, _classify_elements(elements))
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            if open_counts.get(tag):
                tokens.append(Token(start, close_element(tag, position)))
        elif tag in _END_TAG_PATTERNS:
            if not attributes.endswith("/"):
                end_match = _END_TAG_PATTERNS[tag].search(html, position)
                position = end_match.end() if end_match else len(html)
        else:
            while _ends_block(current.block, tag):
                close_element(current.block, start)
            elements.append(
                element := _create_element(tag, attributes, current, start, len(html))
            )
            tokens.append(Token(start, element))
            if tag not in _VOID_TAGS and not f" {attributes}".endswith(
                ('"/', "'/", " /")
            ):
                open_counts[tag] += 1
                current = element


def _count_words(text: str) -> int:
    """Count words, assuming 12 characters per word for languages written without spaces."""
    words = text.split()
    return max(len(words), len("".join(words)) // 12)


@lru_cache(maxsize=4096)
def _ends_block(block: str, opening: str) -> bool:
    """Return whether an opening tag implicitly closes its enclosing block."""
    return (
        opening in BLOCK_TAGS if block == "p" else opening in _CLOSED_BY.get(block, ())
    )


def _create_element(
    tag: str, attributes: str, parent: Element, start: int, end: int
) -> Element:
    role = _infer_role(tag, attributes)
    if role == "header":
        role = "" if parent.in_content else "furniture"
    return Element(
        tag,
        parent,
        start,
        end,
        role,
        block=tag if tag in BLOCK_TAGS else parent.block,
        in_link=parent.in_link or tag == "a",
        in_content=parent.in_content or role in ("article", "main"),
        has_headline=tag == "h1",
        has_main=role == "main",
    )


def _infer_role(tag: str, attributes: str) -> str:
    """Infer the role: "hidden", "furniture" (boilerplate), "header", "article", "main" or empty."""
    if tag in ("html", "body"):
        return ""
    values = {
        key.lower(): a or b or c for key, a, b, c in _ATTRIBUTE.findall(attributes)
    }
    if (
        "hidden" in values
        or "style" in values
        and _HIDDEN_STYLE.search(values["style"])
    ):
        return "hidden"
    if tag == "main" or values.get("role") == "main":
        return "main"
    # Ignore heading ids, which usually just repeat the heading text.
    element_id = (
        "" if tag in ("h1", "h2", "h3", "h4", "h5", "h6") else values.get("id", "")
    )
    words = _extract_name_words(
        f"{values.get('class', '')} {values.get('role', '')} {element_id}"
    )
    if tag in _BOILERPLATE_TAGS or not words.isdisjoint(_BOILERPLATE_WORDS):
        return "furniture"
    if tag == "article" or values.get("role") == "article":
        return "article"
    return "header" if tag == "header" or "header" in words else ""


@lru_cache(maxsize=4096)
def _extract_name_words(names: str) -> frozenset[str]:
    words = set()
    for name in names.split():
        for word in map(str.lower, _NAME_WORD.findall(name)):
            if word in _QUALIFIERS:
                break
            words.add(word.rstrip("0123456789"))
    return frozenset(words)


def _classify_elements(elements: list[Element]) -> Element | None:
    """Flag boilerplate elements and return the element marked up as the article, if any.

    A form or a class such as ``sidebar-layout`` may wrap the whole page, so a visible element is
    not flagged if it contains the main element, or both a headline and most of the words.
    """
    total_words = sum(element.words for element in elements)
    for element in reversed(elements[1:]):
        is_wrapper = (
            element.has_main or element.has_headline and 2 * element.words > total_words
        )
        element.is_furniture = (
            element.role == "hidden" or element.role == "furniture" and not is_wrapper
        )
        if not element.is_furniture:
            element.parent.words += element.words
            element.parent.has_headline |= element.has_headline
            element.parent.has_main |= element.has_main
    for element in elements[1:]:
        element.is_furniture |= element.parent.is_furniture
    candidates = [
        element
        for element in elements
        if element.role in ("article", "main") and not element.is_furniture
        if element.has_headline
        or element.has_main
        or 2 * element.words > elements[0].words
    ]
    return max(
        candidates,
        key=lambda e: (e.role == "article", e.has_headline, e.words),
        default=None,
    )
