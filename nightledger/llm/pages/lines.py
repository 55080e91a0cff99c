"""Extract a page's text as one line per block, skipping elements marked up as boilerplate."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

_TOKEN_PATTERN = re.compile(
    r"""(?P<text>[^<]++|<(?![a-z!?/]))
      | <!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+(?<!/)
            .*?(?:</(?P=raw)[^>]*+>?|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
            (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[^>]*+>?""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"(?:\b(?:has|with|no|tag|category)[-_]\S*)|([a-z]+)")

# Inline elements do not end a line; void elements have no content.
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark
    nobr q rp rt ruby s samp select small span strike strong sub sup svg time tt u var
    wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Blocks that contain prose, and blocks that are implicitly closed by their next sibling.
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption article".split()
)
_SIBLING_TAGS = frozenset("li dt dd td th option".split())
# Boilerplate is identified by tag, or by a keyword in the element's class, id or role.
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement sponsor sponsored promo banner masthead header footer contentinfo
    nav navbar navigation menu breadcrumb breadcrumbs sidebar complementary related share social
    notice cookie cookies consent newsletter subscribe comment comments""".split()
)
_PAGE, _MAIN, _ARTICLE = range(3)


class Line(NamedTuple):
    text: str
    # True for prose inside an <article>, which is content even if another page on the site has it.
    is_declared: bool


class _Element(NamedTuple):
    tag: str
    block: str
    zone: int = _PAGE
    is_furniture: bool = False
    is_link: bool = False


def extract_page_lines(html: str, trust_markup: bool = True) -> list[Line]:
    """Return the lines of the page's articles, falling back to <main> and then the whole page.

    Outside articles, link-only lines are dropped as navigation. Without ``trust_markup``, all lines
    are returned with ``is_declared`` false. Malformed HTML is tolerated: an end tag closes every
    element still open inside it, and an unmatched end tag is ignored.
    """
    stack, open_tags = [_Element("", "")], Counter()
    lines_by_zone: list[list[Line]] = [[], [], []]
    fragments: list[tuple[str, _Element]] = []

    def flush_line() -> None:
        if text := " ".join("".join(unescape(part) for part, _ in fragments).split()):
            _, block, zone, _, _ = fragments[0][1]
            has_non_link_text = any(
                part.strip() and not parent.is_link for part, parent in fragments
            )
            if zone == _ARTICLE or has_non_link_text or block == "h1":
                lines_by_zone[zone].append(
                    Line(text, zone == _ARTICLE and block in _PROSE_TAGS)
                )
        fragments.clear()

    def close_element(tag: str) -> None:
        remaining = open_tags[tag] - 1
        while 0 <= remaining < open_tags[tag]:
            open_tags[stack.pop().tag] -= 1

    for text, _, closing, tag, attributes in _TOKEN_PATTERN.findall(html):
        tag = tag.lower()
        if (text or tag == "br") and not stack[-1].is_furniture:
            fragments.append((text or " ", stack[-1]))
        if tag and tag not in _INLINE_TAGS:
            if fragments:
                flush_line()
            block = stack[-1].block
            if not closing and (
                block == "p" or (block in _SIBLING_TAGS and tag in _SIBLING_TAGS)
            ):
                close_element(block)
        if closing:
            close_element(tag)
        elif (
            tag
            and tag not in _VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
        ):
            element = _open_element(stack[-1], tag, attributes)
            stack.append(element if trust_markup else _Element(tag, element.block))
            open_tags[tag] += 1
    flush_line()
    return lines_by_zone[_ARTICLE] or lines_by_zone[_MAIN] or lines_by_zone[_PAGE]


def _open_element(parent: _Element, tag: str, attributes: str) -> _Element:
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    zone = parent.zone
    is_boilerplate = parent.is_furniture
    if tag == "main" or attrs.get("role") == "main":
        zone, is_boilerplate = max(zone, _MAIN), False
    elif tag == "article" or attrs.get("itemprop") == "articlebody":
        zone = _ARTICLE
    if (attrs or tag in _BOILERPLATE_TAGS) and tag not in ("html", "body", "main"):
        names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        markers = _BOILERPLATE_WORDS.intersection(
            _NAME_PART_PATTERN.findall(names)
        ) | _BOILERPLATE_TAGS & {tag}
        # A header inside an article contains its title, so it is not boilerplate.
        has_marker = bool(markers - {"header"} if zone == _ARTICLE else markers)
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        is_boilerplate = is_boilerplate or has_marker or is_hidden
    block = parent.block if tag in _INLINE_TAGS else tag
    return _Element(tag, block, zone, is_boilerplate, parent.is_link or "href" in attrs)
