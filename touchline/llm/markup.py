"""Parse possibly malformed HTML into a flat sequence of tags and text in linear time."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Standard HTML element categories: inline (no line break), void (no end tag), and implicitly
# closed by the next element with the same name.
INLINE_ELEMENTS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_ELEMENTS = frozenset("a dd dt li option td th tr".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element with its `parent` index and the count of `words` it directly contains.

    Elements are indexed in document order. Index 0 is the document root and is its own parent.
    """

    name: str
    attributes: dict[str, str]
    parent: int
    words: int = 0


class Fragment(NamedTuple):
    """Either a `tag` or the `text` between two tags, with character references decoded.

    `size` is 1 for a tag and the word count for text. `block` is the index of the rendered line.
    For a tag, `element` is the element that it opens or closes.
    """

    tag: str
    text: str
    size: int
    block: int
    element: int


def parse(html: str) -> tuple[list[Element], list[Fragment]]:
    """Parse HTML into elements and fragments, skipping comments, scripts, styles and the title."""
    tree, fragments = _TreeBuilder(), []
    position = block = 0
    for match in [*_MARKUP_PATTERN.finditer(html), None]:
        if text := html[position : match and match.start()]:
            text = (
                unescape(_OVERLONG_REFERENCE_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
            n_words = len(text.split())
            tree.elements[tree.current].words += n_words
            fragments.append(Fragment("", text, n_words, block, tree.current))
        if match is None:
            break
        position = match.end()
        _, closing, name, attributes = match.groups()
        if name:
            name = name.lower()
            block += name not in INLINE_ELEMENTS
            element = tree.close(name) if closing else tree.open(name, attributes)
            fragments.append(Fragment(name, "", 1, block, element))
    return tree.elements, fragments


class _TreeBuilder:
    """Incremental element tree builder. `current` is the index of the innermost open element."""

    def __init__(self):
        self.elements = [Element("", {}, 0)]
        self.current = 0
        self._open: Counter[str] = Counter()

    def open(self, name: str, attributes: str) -> int:
        """Open an element and return its index, or its parent's index for a void element."""
        if name in _VOID_ELEMENTS:
            return self.current
        if name not in INLINE_ELEMENTS:
            self.close("p")
        if (
            name in _IMPLICITLY_CLOSED_ELEMENTS
            and self.elements[self.current].name == name
        ):
            self.close(name)
        parsed_attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        self.elements.append(Element(name, parsed_attrs, self.current))
        if not attributes.endswith((" /", '"/', "'/")) and attributes != "/":
            self.current = len(self.elements) - 1
            self._open[name] += 1
        return len(self.elements) - 1

    def close(self, name: str) -> int:
        """Close an element and its descendants, if open, and return the previous `current`."""
        innermost, closed_name = self.current, None
        while closed_name != name and self._open.get(name):
            element = self.elements[self.current]
            closed_name, self.current = element.name, element.parent
            self._open[closed_name] -= 1
        return innermost
