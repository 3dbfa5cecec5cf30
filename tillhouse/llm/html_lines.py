"""Parse possibly malformed HTML into lines of text annotated with their structural context."""

import html
import re
from collections import Counter
from itertools import chain
from typing import NamedTuple

# Container elements define a page region; other block elements only start a new line.
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav "
    "section".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr html "
    "legend li ol p pre summary table tbody td tfoot th thead tr ul".split()
)
# Elements with no end tag, and elements whose end tag may be omitted before the next sibling.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
# Elements whose content is not rendered as body text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Elements, and keywords in a class, id or role, that mark boilerplate around the main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share sharing sidebar social "
    "sponsor sponsored subscribe widget".split()
)
# Keywords showing that a class such as "has-sidebar" describes layout or topic, not boilerplate.
MODIFIER_KEYWORDS = frozenset("category has layout no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?![\w-])
             .*? (?:</(?P=raw)[^>]*>?|\Z)
           | (?P<closing>/?) (?P<tag>[a-z][^\s/>]*)
             (?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+) >?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none")
_LETTERS_PATTERN = re.compile("[a-z]+")


class Line(NamedTuple):
    """A text block with its container's id and markup flags. ``is_furniture`` marks boilerplate."""

    text: str
    region: int
    in_article: bool
    is_furniture: bool
    is_link: bool


class _Element(NamedTuple):
    tag: str = ""
    region: int = 0
    in_article: bool = False
    is_furniture: bool = False
    in_form: bool = False
    is_link: bool = False
    is_unseen: bool = False


def extract_text_lines(page: str) -> list[Line]:
    """Extract visible text blocks in page order, decoding entities and collapsing whitespace."""
    lines: list[Line] = []
    chunks: list[tuple[str, _Element]] = []
    stack, open_tags, position = [_Element()], Counter(), 0

    def add_text(end: int) -> None:
        if end > position and not stack[-1].is_unseen:
            chunks.append((page[position:end], stack[-1]))

    def flush_line() -> None:
        if chunks and (
            text := " ".join("".join(html.unescape(raw) for raw, _ in chunks).split())
        ):
            parents = [element for raw, element in chunks if not raw.isspace()]
            is_boilerplate = all(
                element.is_furniture or element.in_form for element in parents
            )
            is_link = all(element.is_link for element in parents)
            lines.append(
                Line(
                    text,
                    parents[0].region,
                    parents[0].in_article,
                    is_boilerplate,
                    is_link,
                )
            )
        chunks.clear()

    def close_tag(tag: str) -> None:
        for _ in range(len(stack) if open_tags[tag] else 0):
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    for markup in _MARKUP_PATTERN.finditer(page):
        add_text(markup.start())
        position, tag = markup.end(), (markup["tag"] or "").lower()
        if tag in BLOCK_TAGS:
            flush_line()
        if markup["closing"]:
            close_tag(tag)
        elif (
            tag
            and tag not in VOID_TAGS
            and not (tag in NON_TEXT_TAGS and markup[0].endswith("/>"))
        ):
            if tag in BLOCK_TAGS:
                close_tag("p")
            if tag in IMPLICITLY_CLOSED_TAGS and stack[-1].tag == tag:
                close_tag(tag)
            stack.append(_open_element(stack[-1], tag, markup["attributes"], position))
            open_tags[tag] += 1
    add_text(len(page))
    flush_line()
    return lines


def _open_element(
    parent: _Element, tag: str, raw_attributes: str, position: int
) -> _Element:
    if tag in ("html", "body"):
        return parent._replace(tag=tag)
    attribute_pairs = _ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
    attributes = {name: value.strip("\"'") for name, value in attribute_pairs}
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    words = chain.from_iterable(
        filter(MODIFIER_KEYWORDS.isdisjoint, map(_LETTERS_PATTERN.findall, names))
    )

    is_main = "main" in (tag, attributes.get("role"))
    is_article = is_main or tag == "article"
    is_page_header = (tag == "header" or "header" in names) and not parent.in_article
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or is_page_header
        or not BOILERPLATE_KEYWORDS.isdisjoint(words)
    )
    is_hidden = "hidden" in attributes or bool(
        _DISPLAY_NONE_PATTERN.search(attributes.get("style", ""))
    )
    starts_region = tag in CONTAINER_TAGS or tag == "td" and not parent.in_article
    return _Element(
        tag,
        region=position if starts_region else parent.region,
        in_article=parent.in_article or is_article,
        is_furniture=(parent.is_furniture or is_boilerplate) and not is_main,
        # Some sites wrap the whole page in one form.
        in_form=(parent.in_form or tag == "form") and not is_article,
        is_link=parent.is_link or tag == "a" and "href" in attributes,
        is_unseen=parent.is_unseen or tag in NON_TEXT_TAGS or is_hidden,
    )
