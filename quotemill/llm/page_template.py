"""Infer the template behind a set of pages from equivalence classes of their tokens.

Follows Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). Tokens emitted by the same
template fragment have equal counts on each page, so they share an occurrence vector. Such a class is valid if its
tokens always appear in the same order and it nests with the other classes. The gaps between its tokens are slots.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

from quotemill.llm.page_tokens import is_text_token

# Minimum support for a class, as a page count and a fraction of all pages, to rule out chance co-occurrence.
LEAST_PAGES, LEAST_SHARE = 3, 0.1

# A (token, occurrence number within the page) pair. Occurrence 0 matches every occurrence.
Mark = tuple[int, int]
EquivalenceClass = tuple[Mark, ...]


class Layout(NamedTuple):
    """For each token of a page: the id of the slot that follows it, and whether it is part of the template."""

    slots: list[int]
    is_template: list[bool]


class _ClassOverlapError(Exception):
    """Raised when two classes overlap without nesting. The argument is the index of the lower-ranked class."""


def infer_layouts(pages: Sequence[list[int]]) -> list[Layout]:
    """Infer the shared template and align each page to it. Too few pages give an empty template with a single slot."""
    marked_pages, vectors = _find_frequent_marks(pages)
    marks_by_vector = defaultdict(set)
    for mark, vector in vectors.items():
        marks_by_vector[vector].add(mark)

    # Group each page's marks by class once, so that validating a class scans only its own tokens.
    class_by_mark = {
        mark: class_idx
        for class_idx, marks in enumerate(marks_by_vector.values())
        for mark in marks
    }
    occurrences = [defaultdict(list) for _ in marks_by_vector]
    for page_idx, page in enumerate(marked_pages):
        for mark in filter(None, page):
            occurrences[class_by_mark[mark]][page_idx].append(mark)
    ordered = [
        (len(by_page), _find_ordered_marks(list(by_page.values())))
        for by_page in occurrences
    ]

    # A template class must contain markup. Text that only co-occurs, such as a quoted passage, is content.
    valid = [
        (support, marks)
        for support, marks in ordered
        if sum(not is_text_token(token) for token, _ in marks) > 1
    ]
    classes = [
        marks
        for _, marks in sorted(
            valid, key=lambda entry: (-entry[0], -len(entry[1]), entry[1])
        )
    ]
    while True:
        try:
            return _assign_slots(marked_pages, classes)
        except _ClassOverlapError as exc:
            del classes[exc.args[0]]


def _find_frequent_marks(
    pages: Sequence[list[int]],
) -> tuple[list[list[Mark | None]], dict[Mark, tuple[int, ...]]]:
    """Return each page as a list of marks, with None for rare tokens, and the occurrence vector of each mark.

    A token with the same count on every page that contains it, such as three consecutive bare ``div``s, gets a
    separate mark for each occurrence.
    """
    page_counts = [Counter(page) for page in pages]
    support = Counter(token for counts in page_counts for token in counts)
    vectors = {}
    for token, doc_freq in support.items():
        if doc_freq >= max(LEAST_PAGES, LEAST_SHARE * len(pages)):
            vector = tuple(counts.get(token, 0) for counts in page_counts)
            if (max_count := max(vector)) > 1 and sum(vector) == max_count * doc_freq:
                binary_vector = tuple(count // max_count for count in vector)
                vectors.update(
                    {
                        (token, occurrence + 1): binary_vector
                        for occurrence in range(max_count)
                    }
                )
            else:
                vectors[token, 0] = vector

    unnumbered_marks = {
        token: (token, 0) for token, occurrence in vectors if occurrence == 0
    }
    numbered_tokens = {token for token, occurrence in vectors if occurrence}
    marked_pages = []
    for page in pages:
        marks = [unnumbered_marks.get(token) for token in page]
        seen = Counter()
        for position, token in enumerate(page):
            if token in numbered_tokens:
                seen[token] += 1
                marks[position] = token, seen[token]
        marked_pages.append(marks)
    return marked_pages, vectors


def _find_ordered_marks(occurrences: list[list[Mark]]) -> EquivalenceClass:
    """Return, in order, a class's marks whose order is the same on all pages, or () if their repeats interleave."""
    order = list(dict.fromkeys(occurrences[0]))
    for marks in occurrences:
        if (page_order := list(dict.fromkeys(marks))) != order:
            matches = SequenceMatcher(
                None, order, page_order, autojunk=False
            ).get_matching_blocks()
            order = [
                mark
                for start, _, size in matches
                for mark in order[start : start + size]
            ]
    consistent_marks = set(order)
    for marks in occurrences:
        page_order = [mark for mark in marks if mark in consistent_marks]
        if page_order != order * (len(page_order) // len(order)):
            return ()
    return tuple(order)


def _assign_slots(
    marked_pages: list[list[Mark | None]], classes: list[EquivalenceClass]
) -> list[Layout]:
    """Assign slot ids using a stack of open classes. A slot is identified by the last mark seen in each open class."""
    mark_index = {
        mark: (class_idx, i)
        for class_idx, marks in enumerate(classes)
        for i, mark in enumerate(marks)
    }
    slot_ids: dict[tuple[int, Mark], int] = {}
    layouts = []
    for page in marked_pages:
        stack: list[tuple[int, int]] = []
        slot, slots = 0, []
        for mark in page:
            if mark in mark_index:
                class_idx, position = mark_index[mark]
                if position == 0:
                    stack.append((class_idx, slot))
                if stack[-1][0] != class_idx:
                    raise _ClassOverlapError(max(class_idx, stack[-1][0]))
                if position == len(classes[class_idx]) - 1:
                    slot = stack.pop()[1]
                else:
                    slot = slot_ids.setdefault((stack[-1][1], mark), len(slot_ids) + 1)
            slots.append(slot)
        layouts.append(Layout(slots, [mark in mark_index for mark in page]))
    return layouts
