"""Compute per-slot statistics for a page and extract its article using the host's template."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from operator import attrgetter

from quotemill.llm.page_template import Layout
from quotemill.llm.page_tokens import TEXT_TAGS, Block, Element, Page

# Per-character weights for scoring article candidates: inside these tags, in template text, and in records.
_TAG_WEIGHTS = {"article": 20.0, "main": 3.0}
_TEMPLATE_WEIGHT, _RECORD_WEIGHT = 0.02, 0.05
# Prefer the container that follows the headline unless another gets more than this many times its votes.
_HEADLINE_BOOST = 4
# Maximum length of a byline or caption.
_LABEL_CHARS = 80
# Patterns for article header labels, and for comment section headings in English, German, French and Spanish.
_ARTICLE_HEADER = re.compile(r"\b(?:article|entry|post|story) header\b")
_COMMENTS_HEADING = re.compile(
    r"(?i)[\W\d]*+(?:reader\S* |leave a )?(?:comments?|reply|replies|kommentare?|commentaires?|comentarios?)[\W\d]*+"
)

# A (template slot id, element role) pair.
Slot = tuple[int, int]


class PageView:
    """A page aligned to its host's template. ``blocks`` holds the remaining candidate article blocks."""

    def __init__(self, page: Page, layout: Layout) -> None:
        self.elements = page.elements
        self.all_blocks = page.blocks
        self.layout = layout
        self.holders = {tag: _holders(page.elements, tag) for tag in ("main", "h1")}
        self.records = set(filter(self._is_record, page.elements))
        self.emphasis = self._emphasis()
        self.blocks = [block for block in page.blocks if self.emphasis[block.element]]
        self.rotating_slots: set[Slot] = set()
        self.reprinted: set[str] = set()

    def slot(self, block: Block) -> Slot:
        return self.layout.slots[block.position], block.element.role

    def place(self, element: Element) -> Slot:
        return self.layout.slots[element.start], element.role

    def is_template(self, block: Block) -> bool:
        is_repeated = (
            self.layout.is_template[block.position]
            or self.slot(block) in self.rotating_slots
        )
        return is_repeated and block.text not in self.reprinted

    def repeating_places(self) -> set[Slot]:
        """Return the slots with multiple similar siblings, which act as sections or paragraphs regardless of tag.

        Unlabeled table cells, body children and wrappers are skipped: like layout columns, they only share a tag.
        """
        wrappers = {element.parent for element in self.elements}
        sibling_counts = Counter(
            (element.parent, self.place(element))
            for element in self.elements[1:]
            if element.label
            or element.tag == "section"
            or not (element in wrappers or _is_layout_column(element))
        )
        return {slot for (_, slot), count in sibling_counts.items() if count > 1}

    def roles_with_siblings(self) -> set[int]:
        """Return the roles of elements that have siblings or are layout columns."""
        child_counts = Counter(element.parent for element in self.elements)
        return {
            elem.role
            for elem in self.elements
            if _is_layout_column(elem) or child_counts[elem.parent] > 1
        }

    def listing_places(self) -> set[Slot]:
        """Return the slots with multiple records that start with the same role, such as comments or teasers."""
        counts = Counter(
            (elem.parent, self.place(elem), self._inside(elem)[0].element.role)
            for elem in self.records
        )
        return {slot for (_, slot, _), count in counts.items() if count > 1}

    def container_weights(
        self, repeating_slots: set[Slot], sibling_roles: set[int]
    ) -> Counter:
        """Return the weighted text length of each container's own paragraphs, lists and sections."""
        containers = {}
        record_elements = set(self.records)
        weights = Counter()
        for elem in self.elements:
            is_part = (
                elem.tag in TEXT_TAGS
                or self.place(elem) in repeating_slots
                or elem.role not in sibling_roles
            )
            containers[elem] = (
                containers[elem.parent] if is_part and elem.tag != "article" else elem
            )
            if elem.parent in record_elements:
                record_elements.add(elem)
        for block in self.blocks:
            weight = (
                _RECORD_WEIGHT
                if block.element in record_elements
                else self.emphasis[block.element]
            )
            weight *= _TEMPLATE_WEIGHT if self.is_template(block) else 1
            weights[containers[block.element]] += weight * (
                len(block.text) - block.is_heading * block.link_chars
            )
        return weights

    def article(self, votes: Counter, weights: Counter) -> list[Block]:
        """Return the blocks of the container chosen by the cohort's votes, extended to its ``article`` or headline."""
        headlines = [
            b.position
            for b in self.blocks
            if b.element.tag == "h1" and not self.is_template(b)
        ]
        container = best = max(
            self.elements,
            key=lambda elem: (votes.get(self.place(elem), 0), weights.get(elem, 0)),
        )
        if len(headlines) == 1:
            min_votes = votes[self.place(best)] / _HEADLINE_BOOST
            following = (
                elem
                for elem in weights
                if elem.end > headlines[0] and votes[self.place(elem)] >= min_votes
            )
            container = next(following, best)

        enclosing = container
        while enclosing and enclosing.tag != "article":
            enclosing = enclosing.parent
        if enclosing or not container.parent:
            root = enclosing or container
            return self._without_insets(
                _blocks_between(self.blocks, root.start, root.end), container
            )
        continuations = (
            elem
            for elem in weights
            if elem is best or (elem.label and elem.role == container.role)
        )
        end = max(
            [
                container.end,
                *(
                    elem.end
                    for elem in continuations
                    if self._continues(elem, container)
                ),
            ]
        )
        return self._without_insets(
            self._with_headline(container, end, headlines), container
        )

    def _inside(self, element: Element) -> list[Block]:
        return _blocks_between(self.all_blocks, element.start, element.end)

    def _is_record(self, element: Element) -> bool:
        """Return whether the element contains text with a byline or link, and does not contain the headline."""
        blocks = (
            self._inside(element) if element.tag in ("div", "article", "li") else []
        )
        if len(blocks) < 2:
            return False
        first = blocks[0].element
        second = blocks[1].element
        has_byline = (
            first.tag not in TEXT_TAGS
            and first.role != second.role
            and len(blocks[0].text) <= _LABEL_CHARS
        )
        has_byline_or_link = has_byline or blocks[0].is_link or blocks[-1].is_link
        return (
            has_byline_or_link
            and element not in self.holders["h1"]
            and not all(block.is_link for block in blocks)
        )

    def _continues(self, element: Element, container: Element) -> bool:
        """Return whether the element is a non-column sibling that continues the container with more paragraphs."""
        if element.parent is not container.parent or _is_layout_column(element):
            return False
        blocks = self._inside(element)
        first = blocks[0].element
        return (
            first.tag == "p"
            and first.parent is element
            and not any(block.is_link for block in blocks)
        )

    def _with_headline(
        self, container: Element, end: int, headlines: list[int]
    ) -> list[Block]:
        """Return the blocks from the container's start to ``end``, with the headline and lead text prepended."""
        blocks = _blocks_between(self.blocks, container.start, end)
        preceding = _blocks_between(
            self.blocks, container.parent.start, container.start
        )
        if (
            preceding
            and preceding[-1].is_heading
            and not (blocks and blocks[0].is_heading)
        ):
            blocks.insert(0, preceding.pop())
        headline = max(
            (position for position in headlines if position < end), default=end
        )
        if not blocks or headline >= blocks[0].position:
            return blocks
        # If the article has its own heading, a headline separated from it by a menu is the site title.
        if blocks[0].is_heading and any(
            b.is_link
            for b in _blocks_between(self.all_blocks, headline, blocks[0].position)
        ):
            return blocks
        lead_end = (
            blocks[0].position if headline > container.parent.start else headline + 1
        )
        return _blocks_between(self.blocks, headline, lead_end) + blocks

    def _without_insets(self, blocks: list[Block], container: Element) -> list[Block]:
        """Filter out records, captioned boxes and comments after the first paragraph, along with their headings."""
        body_start = next(
            (block.position for block in blocks if not block.is_heading), container.end
        )
        insets = self._insets(body_start, container)
        filtered = []
        comments_end = 0
        for block in blocks:
            if (
                block.position > body_start
                and block.is_heading
                and _COMMENTS_HEADING.fullmatch(block.text)
            ):
                comments_end = max(comments_end, block.element.parent.end)
            if block.element not in insets and (
                block.position > comments_end or block.element.parent is container
            ):
                filtered.append(block)
        for i, block in reversed(list(enumerate(filtered))):
            if block.is_heading and block.position > body_start:
                end = block.element.parent.end
                expects_content = block.is_link or _blocks_between(
                    self.all_blocks, block.position + 1, end
                )
                if expects_content and not (
                    i + 1 < len(filtered) and filtered[i + 1].position < end
                ):
                    del filtered[i]
        return filtered

    def _insets(self, body_start: int, container: Element) -> set[Element]:
        """Return all elements in records and captioned boxes after ``body_start``. Repeated boxes count as sections."""
        insets = set()
        sibling_counts = Counter(
            (element.parent, element.role) for element in self.elements
        )
        for element in self.elements:
            is_unique = sibling_counts[element.parent, element.role] == 1
            is_box = element in self.records or (
                is_unique and self._is_captioned(element)
            )
            wraps_container = element.start <= container.start < element.end
            if element.parent in insets or (
                is_box and element.start > body_start and not wraps_container
            ):
                insets.add(element)
        return insets

    def _is_captioned(self, element: Element) -> bool:
        """Check for a labeled box with variable content under a fixed template caption, such as "Advertisement"."""
        blocks = (
            self._inside(element)
            if element.label and element.tag in ("div", "section")
            else []
        )
        if (
            len(blocks) < 2
            or not self.is_template(blocks[0])
            or self.is_template(blocks[1])
        ):
            return False
        return len(blocks[0].text) <= _LABEL_CHARS and (
            blocks[0].is_heading or blocks[0].element.tag not in TEXT_TAGS
        )

    def _emphasis(self) -> dict[Element | None, float]:
        """Return each element's text weight: 0 inside boilerplate, and boosted inside ``article`` and ``main``."""
        para_chars = Counter()
        for block in self.all_blocks:
            para_chars[block.element] += (
                len(block.text) - block.link_chars if block.element.tag == "p" else 0
            )
        for element in reversed(self.elements):
            para_chars[element.parent] += para_chars[element]
        # A form or "sidebar-left" is not boilerplate if it wraps <main>, or a headline and most of the paragraph text.
        wrappers = self.holders["main"] | {
            e for e in self.holders["h1"] if 2 * para_chars[e] > para_chars[None]
        }

        weights, article_header_weights = {None: 1.0}, {}
        for element in self.elements:
            parent_weight = weights[element.parent]
            if element.tag == "h1" and element.parent in article_header_weights:
                weights[element] = article_header_weights[element.parent]
            elif not parent_weight or (
                element.is_furniture
                and not (element in wrappers and element.tag != "header")
            ):
                weights[element] = 0.0
                if parent_weight > 1 or _ARTICLE_HEADER.search(element.label):
                    article_header_weights[element] = parent_weight
            else:
                weights[element] = max(
                    parent_weight, _TAG_WEIGHTS.get(element.tag, 0.0)
                )
        return weights


def _is_layout_column(element: Element) -> bool:
    """Return whether the element is a page layout region: a table cell or a top-level element."""
    return not element.parent or element.parent.tag in ("html", "body", "tr")


def _blocks_between(blocks: list[Block], start: int, end: int) -> list[Block]:
    lo, hi = (
        bisect_left(blocks, position, key=attrgetter("position"))
        for position in (start, end)
    )
    return blocks[lo:hi]


def _holders(elements: list[Element], tag: str) -> set[Element]:
    """Return all ancestors of elements with the given tag."""
    ancestors = set()
    for element in reversed(elements[1:]):
        if element.tag == tag or element in ancestors:
            ancestors.add(element.parent)
    return ancestors
