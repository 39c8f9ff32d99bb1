"""Parse a web page into text blocks and their enclosing elements, tolerating malformed HTML."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags, grouped by their role in text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption hgroup address".split()
)
PROSE_TAGS |= set("table caption thead tbody tfoot tr th td details summary".split())
_CONTAINER_TAGS = frozenset(
    "div center section article main header footer nav aside menu dialog form fieldset".split()
)
_CODE_TAGS = frozenset({"script", "style"})
_SKIPPED_TAGS = _CODE_TAGS | set(
    "title textarea noscript template iframe svg select button".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
# Open elements that each start tag implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|<!--.*?(?:-->|\Z)|<[!?][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_END_TAGS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE) for tag in _SKIPPED_TAGS
}
# No code point is this large, and Python raises an error when parsing integers with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{32,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. `names` holds its class, id and role, and `parent` is an index into the element list."""

    tag: str
    names: str
    hidden: bool
    parent: int


class Block(NamedTuple):
    """A run of whitespace-collapsed text, the index of its element, and the fraction of the text inside links."""

    text: str
    element: int
    linked: float


def parse_blocks(page: str) -> tuple[list[Element], list[Block]]:
    """Return the page's elements (root first, parents before children) and its text blocks in document order."""
    elements = [Element("body", "", False, 0)]
    blocks = []
    stack = [0]
    open_tag_counts = Counter()
    skipped_tags = _SKIPPED_TAGS
    parts = []
    link_length = 0
    in_link = False
    position = 0

    def close_element() -> str:
        tag = elements[stack.pop()].tag
        open_tag_counts[tag] -= 1
        return tag

    while True:
        markup = _MARKUP.search(page, position)
        text = page[position : markup.start()] if markup else page[position:]
        if text:
            parts.append(
                html.unescape(_OVERLONG_CHAR_REFERENCE.sub("�", text))
                if "&" in text
                else text
            )
            link_length += len(parts[-1].strip()) if in_link else 0
        closing_slash, tag, attributes = markup.groups("") if markup else ("", "br", "")
        tag = tag.lower()
        is_block_tag = tag in PROSE_TAGS or tag in _CONTAINER_TAGS
        if parts and (is_block_tag or tag in _BREAK_TAGS):
            if text := " ".join("".join(parts).split()):
                blocks.append(Block(text, stack[-1], min(link_length / len(text), 1)))
            parts, link_length = [], 0
        if not markup:
            return elements, blocks
        position = markup.end()
        if tag == "a":
            in_link = not closing_slash and "href" in attributes.lower()
        elif tag in skipped_tags and not closing_slash and not attributes.endswith("/"):
            if end_tag := _END_TAGS[tag].search(page, position):
                position = end_tag.end()
            elif tag in _CODE_TAGS:
                position = len(page)
            else:
                skipped_tags -= {tag}
        elif is_block_tag and closing_slash:
            in_link = False
            while open_tag_counts[tag] and close_element() != tag:
                pass
        elif is_block_tag:
            while elements[stack[-1]].tag == "p" or elements[
                stack[-1]
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                close_element()
            elements.append(_parse_element(tag, attributes, stack[-1]))
            stack.append(len(elements) - 1)
            open_tag_counts[tag] += 1


def _parse_element(tag: str, attributes: str, parent_index: int) -> Element:
    if not attributes:
        return Element(tag, "", False, parent_index)
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    return Element(
        tag,
        " ".join(filter(None, map(attrs.get, ("class", "id", "role")))),
        bool(is_hidden),
        parent_index,
    )
