"""Extract the features used to score a page's tokens: token kind and layout zone."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable
from itertools import groupby
from typing import NamedTuple

from touchline.llm.markup import INLINE_ELEMENTS, Element, Fragment, parse

WORDS = "words"
LINK_WORDS = "link words"
INLINE_TAG = "tag in running text"
# Token zones: inside the page's declared content, inside content inferred from the headline and
# paragraphs, outside either of those, or on a page that has neither.
INSIDE = "inside"
LIKELY = "likely"
OUTSIDE = "outside"
UNDECLARED = "undeclared"
MIN_MENU_LINKS = 3
# Weight for paragraphs next to a headline, so that a short article outscores a longer comment.
_HEADLINE_FACTOR = 4

# Standard HTML elements whose text is never part of an article.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form iframe label menu nav noscript object select svg "
    "template".split()
)
# Keywords in class names, ids and roles that indicate boilerplate.
_BOILERPLATE_KEYWORDS = (
    "ads?|adverts?|advertisement|sponsored|promo|banner|cookies?|consent|notice|newsletter|popup|"
    "modal|nav|navbar|navigation|menu|breadcrumbs?|pagination|masthead|footer|contentinfo|"
    "side-?bar|complementary|related|share|social|comments?|replies|subscribe|tool-?bar|top-?bar|"
    "copyright"
)
# Names with these prefixes describe a page's layout or topic, even if a keyword follows.
_EXEMPT_NAME_PREFIXES = "has|with|no|layout|content|tag|category"

_BOILERPLATE_NAME_PATTERN = re.compile(
    rf"(?!(?:{_EXEMPT_NAME_PREFIXES})[-_])(?:.*[-_])?(?:{_BOILERPLATE_KEYWORDS})(?:[-_\d].*)?"
)
_HEADER_NAME_PATTERN = re.compile("(?:(?:site|top|main|global)[-_]?)?header")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_FURNITURE, _FORM, _LINK, _ARTICLE, _MAIN = (1 << bit for bit in range(5))
_EXCLUDED_FLAGS = _FURNITURE | _FORM


class Token(NamedTuple):
    """A page fragment and its features. `furniture` flags boilerplate such as menus and ads."""

    kind: str
    zone: str
    size: int
    text: str
    block: int
    furniture: bool


def tokenize_html(html: str) -> list[Token]:
    """Split a page into tag and text tokens in linear time."""
    elements, fragments = parse(html)
    page = _Page(elements)
    states, zones = page.states, page.zones()
    menu_blocks = _find_menu_blocks(fragments, states)
    tokens, last_prose_block = [], None
    for tag, text, size, block, element in fragments:
        if tag:
            kind = INLINE_TAG if block == last_prose_block else f"<{tag}>"
            is_boilerplate = False
        else:
            kind = LINK_WORDS if states[element] & _LINK else WORDS
            is_boilerplate = (
                states[element] & _EXCLUDED_FLAGS > 0 or block in menu_blocks
            )
            if size and kind == WORDS:
                last_prose_block = block
        tokens.append(Token(kind, zones[element], size, text, block, is_boilerplate))
    return tokens


def extract_text_blocks(tokens: list[Token]) -> dict[int, str]:
    """Return whitespace-normalized text per block, skipping boilerplate and empty blocks."""
    parts: dict[int, list[str]] = {}
    for token in tokens:
        if token.text and not token.furniture:
            parts.setdefault(token.block, []).append(token.text)
    texts = {block: " ".join("".join(runs).split()) for block, runs in parts.items()}
    return {block: text for block, text in texts.items() if text}


def _find_menu_blocks(fragments: list[Fragment], states: list[int]) -> set[int]:
    """Find blocks in runs of at least `MIN_MENU_LINKS` links separated only by punctuation."""
    link_counts: dict[int, int] = {}
    prose_blocks, seen_anchor = set(), False
    for tag, text, size, block, element in fragments:
        seen_anchor |= tag == "a"
        if size and not states[element] & _EXCLUDED_FLAGS:
            in_link = states[element] & _LINK > 0
            link_counts[block], seen_anchor = (
                link_counts.get(block, 0) + (in_link and seen_anchor),
                False,
            )
            if not in_link and any(map(str.isalnum, text)):
                prose_blocks.add(block)
    runs = (
        list(run)
        for has_prose, run in groupby(link_counts, prose_blocks.__contains__)
        if not has_prose
    )
    return {
        block
        for run in runs
        if sum(map(link_counts.get, run)) >= MIN_MENU_LINKS
        for block in run
    }


class _Page:
    """A page's element tree. `states` holds each element's own and inherited bit flags."""

    def __init__(self, elements: list[Element]):
        self._elements = elements
        self._all_words = self._totals(element.words for element in elements)
        self._all_headlines = self._totals(element.name == "h1" for element in elements)
        self._classify(plain=())
        if not self._outermost(_ARTICLE | _MAIN):
            wrappers = self._mistaken_wrappers()
            self._classify(wrappers)
            self._classify(wrappers | self._title_headers())

    def zones(self) -> list[str]:
        """Return the zone of each element."""
        zone_roots = self._content()
        zones = [OUTSIDE if zone_roots else UNDECLARED]
        for idx, element in enumerate(self._elements[1:], 1):
            zones.append(zone_roots.get(idx, zones[element.parent]))
        return zones

    def _content(self) -> dict[int, str]:
        """Map zone roots to their zones. Untitled articles next to a titled one are teasers."""
        articles = self._outermost(_ARTICLE)
        mains = self._outermost(_MAIN)
        if titled_articles := {idx for idx in articles if self._headlines[idx]}:
            return dict.fromkeys(titled_articles, INSIDE) | dict.fromkeys(
                self._comments(titled_articles), OUTSIDE
            )
        densest = self._densest()
        content_root = self._with_headline(densest)
        is_undeclared = (
            not self.states[densest] & _ARTICLE and content_root not in mains
        )
        if (
            is_undeclared
            and self._is_part(content_root)
            and (not mains or self.states[content_root] & _MAIN)
        ):
            return {content_root: LIKELY}
        return dict.fromkeys(articles or mains, INSIDE)

    def _comments(self, articles: set[int]) -> list[int]:
        """Find comment sections: children made mostly of untitled articles, per HTML convention.

        If the parent article has no text of its own besides the headline, these count as content.
        """
        elements = self._elements
        in_nested = [False]
        in_title = [False]
        for idx, element in enumerate(elements[1:], 1):
            is_nested_article = (
                element.name == "article" and self.states[element.parent] & _ARTICLE > 0
            )
            in_nested.append(
                in_nested[element.parent]
                or is_nested_article
                and not self._headlines[idx]
            )
            in_title.append(in_title[element.parent] or element.name == "h1")
        if not any(in_nested):
            return []
        nested_words = self._totals(
            element.words * flag for element, flag in zip(elements, in_nested)
        )
        title_words = self._totals(
            element.words * flag for element, flag in zip(elements, in_title)
        )
        articles_with_body = {
            i for i in articles if self._all_words[i] > nested_words[i] + title_words[i]
        }
        return [
            idx
            for idx, element in enumerate(elements)
            if element.parent in articles_with_body
            and not self._headlines[idx]
            and 4 * nested_words[idx] > 3 * self._all_words[idx]
        ]

    def _classify(self, plain: Container[int]) -> None:
        """Compute the state flags, treating elements in `plain` as generic containers."""
        self.states = states = [0]
        for idx, element in enumerate(self._elements[1:], 1):
            if idx in plain:
                name = "article" if element.name == "article" else "div"
                element = Element(name, {}, element.parent)
            states.append(_child_state(states[element.parent], element))
        classified = [
            (element, not state & _EXCLUDED_FLAGS)
            for element, state in zip(self._elements, states)
        ]
        self._words = self._totals(
            element.words * is_included for element, is_included in classified
        )
        self._headlines = self._totals(
            element.name == "h1" and is_included for element, is_included in classified
        )

    def _totals(self, values: Iterable[int]) -> list[int]:
        """Sum `values` over each element's subtree, including the element itself."""
        totals = list(values)
        for idx in range(len(totals) - 1, 0, -1):
            totals[self._elements[idx].parent] += totals[idx]
        return totals

    def _outermost(self, flags: int) -> set[int]:
        """Find elements with non-boilerplate words and one of `flags` that their parent lacks."""
        return {
            idx
            for idx, element in enumerate(self._elements)
            if self.states[idx] & ~self.states[element.parent] & flags
            and self._words[idx]
        }

    def _is_part(self, idx: int) -> bool:
        """Return whether the page has any words outside the given element."""
        return self._all_words[idx] < self._all_words[0]

    def _prose(self) -> list[int]:
        """Return each element's direct word count, or 0 if it is inside a link."""
        pairs = zip(self._elements, self.states)
        return [0 if state & _LINK else element.words for element, state in pairs]

    def _mistaken_wrappers(self) -> set[int]:
        """Find page wrappers misclassified as boilerplate, such as a form or `sidebar-left`.

        These contain a headline and most of the page's non-link words.
        """
        prose_words = self._totals(self._prose())
        return {
            idx
            for idx, state in enumerate(self.states)
            if state & _EXCLUDED_FLAGS
            and self._all_headlines[idx]
            and 2 * prose_words[idx] > prose_words[0]
        }

    def _title_headers(self) -> set[int]:
        """Find headers next to the main paragraphs that hold their headline, not the site's."""
        densest = self._densest()
        if self._headlines[densest] or not self._is_part(densest):
            return set()
        return {
            idx
            for idx, element in enumerate(self._elements)
            if element.name == "header"
            and element.parent == densest
            and self._all_headlines[idx]
        }

    def _densest(self) -> int:
        """Return the element whose direct paragraphs have the most words, the first on a tie."""
        elements = self._elements
        containers = {
            element.parent
            for element in elements
            if element.name not in INLINE_ELEMENTS
        }
        headline_parents = {
            element.parent for element in elements if element.name == "h1"
        }
        container_indices = []
        word_counts = Counter({0: 0})
        for idx, (element, n_words) in enumerate(zip(elements, self._prose())):
            enclosing_idx = (
                container_indices[element.parent]
                if element.name in INLINE_ELEMENTS
                else element.parent
            )
            container_indices.append(idx if idx in containers else enclosing_idx)
            if element.name != "h1" and not self.states[idx] & _EXCLUDED_FLAGS:
                word_counts[container_indices[-1]] += n_words * (
                    _HEADLINE_FACTOR if container_indices[-1] in headline_parents else 1
                )
        return max(word_counts, key=word_counts.get)

    def _with_headline(self, idx: int) -> int:
        """Return the lowest common ancestor of `idx` and a headline in or before it, else root."""
        if self._headlines[idx]:
            return idx
        preceding_headlines = (
            i for i in range(idx) if self._elements[i].name == "h1" and self._words[i]
        )
        headline_idx = max(preceding_headlines, default=0)
        while idx > headline_idx:
            idx = self._elements[idx].parent
        return idx


def _child_state(state: int, element: Element) -> int:
    name = element.name
    if name == "main" or element.attributes.get("role", "").lower() == "main":
        return _MAIN | state & _ARTICLE | (_ARTICLE if name == "article" else 0)
    if name == "form":
        return state | _FORM
    if name == "article":
        # Some sites wrap the whole page in one form.
        state = state & ~_FORM | _ARTICLE
    if name not in ("html", "body") and _is_boilerplate(
        element, state & (_ARTICLE | _MAIN) > 0
    ):
        state |= _FURNITURE
    return state | _LINK if name == "a" and "href" in element.attributes else state


def _is_boilerplate(element: Element, in_content: bool) -> bool:
    """Check for boilerplate. Headers inside the content are exempt because they hold its title."""
    if (
        element.name in _BOILERPLATE_ELEMENTS
        or element.name == "header"
        and not in_content
    ):
        return True
    if not (attrs := element.attributes):
        return False
    raw_names = (
        f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}"
    )
    names = _CAMEL_CASE_BOUNDARY.sub("-", raw_names).lower().split()
    return (
        "hidden" in attrs
        or "display:none" in attrs.get("style", "").lower().replace(" ", "")
        or any(map(_BOILERPLATE_NAME_PATTERN.fullmatch, names))
        or (not in_content and any(map(_HEADER_NAME_PATTERN.fullmatch, names)))
    )
