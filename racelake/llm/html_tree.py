"""A lenient, single-pass HTML parser that produces elements and text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption legend li p pre summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup hr main menu nav "
    "ol section table tbody td tfoot th thead tr ul".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())

# Maps a start tag to the open block elements it implicitly closes. Any block element closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>/])[^>]*+(?:(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element. ``block`` is its nearest block-level ancestor, or ``None`` if it is block-level itself."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    block: "Element | None"
    in_link: bool


def parse_html(page: str) -> tuple[list[Element], list[list[tuple[Element, str]]]]:
    """Return the elements in document order (root first) and the text blocks, each a list of ``(element, text)`` runs.

    Comments, scripts, styles and the title are skipped. Unmatched end tags are ignored, and missing ones are inferred.
    """
    root = Element("", {}, None, None, False)
    elements, blocks, current, open_tags = [root], [[]], root, Counter()

    def add_text(text: str) -> None:
        if "&" in text:
            # Truncate numeric references to avoid Python's int parsing limit; eight digits already exceed Unicode.
            text = html.unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text))
        if text:
            blocks[-1].append((current, text))

    def close_element(tag: str) -> None:
        nonlocal current
        while True:
            closed, current = current, current.parent
            open_tags[closed.tag] -= 1
            if closed.block is None and blocks[-1]:
                blocks.append([])
            if closed.tag == tag:
                return

    offset = 0
    for markup in _MARKUP_PATTERN.finditer(page):
        add_text(page[offset : markup.start()])
        offset = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag == "br":
            add_text(" ")
        if tag in BLOCK_TAGS and blocks[-1]:
            blocks.append([])
        if not tag or tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            continue
        if markup["end"]:
            if open_tags[tag]:
                close_element(tag)
            continue
        while tag in BLOCK_TAGS and (
            (enclosing_tag := (current.block or current).tag) == "p"
            or enclosing_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            close_element(enclosing_tag)
        if tag not in BLOCK_TAGS and tag != "a" and markup["attributes"].endswith("/"):
            continue
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(markup["attributes"])
        }
        block = None if tag in BLOCK_TAGS else current.block or current
        current = Element(
            tag,
            attributes,
            current,
            block,
            current.in_link or tag == "a" and "href" in attributes,
        )
        elements.append(current)
        open_tags[tag] += 1
    add_text(page[offset:])
    return elements, blocks
