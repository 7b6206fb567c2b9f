"""Article extraction from web pages, using a template inferred from other pages of the same host.

Each host's distinct pages are hash-partitioned into cohorts of a few dozen, so even a host with a third of all pages
causes no task skew. Within a cohort, the template is inferred and its slots are scored across all pages, so a page
with a short article and long comments still yields the article.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from copy import copy
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema

from quotemill.llm.batches import iter_rows, limit_arrow_batch_size
from quotemill.llm.page_template import LEAST_PAGES, infer_layouts
from quotemill.llm.page_tokens import Block, Element, PageReader
from quotemill.llm.page_view import PageView, Slot
from quotemill.operators.groups import broadcast_if_small, join_lookup, union_all
from quotemill.session import materialize

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
# Key columns that identify a distinct page and a cohort, respectively.
_PAGE = ["host", "digest"]
_COHORT = ["host", "cohort"]
# Pages with more copies than this are deduplicated before extraction, and the article is joined back to every copy.
_FREQUENT_PAGE_COPIES = 64


def extract_main_text(
    pages_df: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    cohort_pages: int = 64,
) -> DataFrame:
    """Return one row per page with ``page_id``, ``url`` and ``text``: the article's blocks in page order, one per line.

    The text is empty if the HTML is null or empty, or the page has no article. Pages without a host are grouped as
    one host. If a host has too few distinct pages to infer a template, extraction falls back to markup and link
    density. Duplicate pages each get a row but count once for inference. Ties between candidate articles go to the
    first. Other columns are ignored.

    Args:
        cohort_pages: Approximate number of a host's distinct pages, assigned by hash, that are compared with each
            other. A task holds that many parsed pages in memory, regardless of their size.
    """
    df = limit_arrow_batch_size(pages_df).select(
        col(id_col).alias("page_id"),
        make_valid_utf8(url_col).alias("url"),
        make_valid_utf8(coalesce(html_col, lit(""))).alias("text"),
    )
    host = lower(regexp_extract(coalesce("url", lit("")), _HOST, 1))
    df = df.withColumns({"host": host, "digest": unhex(sha2("text", 256))})
    copy_counts_df = materialize(df.groupBy(*_PAGE).count())
    cohort_counts_df = copy_counts_df.groupBy("host").agg(
        ceil(count("*") / cohort_pages).alias("cohorts")
    )
    large_hosts_df = broadcast_if_small(cohort_counts_df.where("cohorts > 1"))

    def assign_cohorts(input_df: DataFrame) -> DataFrame:
        cohort = expr("pmod(xxhash64(digest), coalesce(cohorts, 1))")
        return (
            input_df.join(large_hosts_df, "host", "left")
            .withColumn("cohort", cohort)
            .drop("cohorts")
        )

    hot_keys_df = copy_counts_df.where(col("count") > _FREQUENT_PAGE_COPIES)
    if hot_keys_df.isEmpty():
        return _extract_articles(assign_cohorts(df)).select("page_id", "url", "text")

    flagged_df = join_lookup(df, hot_keys_df, _PAGE, "left")
    regular_df = flagged_df.where("count IS NULL")
    hot_df = flagged_df.where("count IS NOT NULL")
    cohorts_df = assign_cohorts(
        regular_df.unionByName(
            hot_df.drop("page_id", "url").distinct(), allowMissingColumns=True
        )
    )
    hot_cohorts_df = join_lookup(
        cohorts_df, assign_cohorts(hot_keys_df).select(*_COHORT).distinct(), _COHORT
    )
    hot_articles_df = (
        _extract_articles(hot_cohorts_df)
        .where("count IS NOT NULL")
        .select(*_PAGE, "text")
    )
    result_dfs = _extract_articles(cohorts_df).where("count IS NULL"), join_lookup(
        hot_df.drop("text"), hot_articles_df, _PAGE
    )
    return union_all(
        [result_df.select("page_id", "url", "text") for result_df in result_dfs]
    )


def extract_host_articles(html_pages: Iterable[str]) -> list[str]:
    """Extract the article text from each page, given distinct pages of a single host."""
    reader = PageReader()
    pages = [reader.read(html) for html in html_pages]
    views = list(map(PageView, pages, infer_layouts([page.tokens for page in pages])))

    menu_slots = _find_menu_slots(views)
    rotating_slots = _find_rotating_slots(views)
    listing_locations = {
        location for view in views for location in view.listing_places()
    }
    for view in views:
        view.blocks = [
            block
            for block in view.blocks
            if view.slot(block) not in menu_slots or block.is_heading
        ]
        view.records = {
            record for record in view.records if view.place(record) in listing_locations
        }
        view.rotating_slots = rotating_slots

    repeating_locations = {
        location for view in views for location in view.repeating_places()
    }
    roles_with_siblings = {
        role for view in views for role in view.roles_with_siblings()
    }

    def select_articles(page_views: Sequence[PageView]) -> list[list[Block]]:
        weights = [
            view.container_weights(repeating_locations, roles_with_siblings)
            for view in page_views
        ]
        location_scores = Counter()
        for view, page_weights in zip(page_views, weights):
            for container, weight in page_weights.items():
                location_scores[view.place(container)] += weight
        return [
            view.article(location_scores, page_weights)
            for view, page_weights in zip(page_views, weights)
        ]

    articles = dict(zip(views, select_articles(views)))
    retry_views = _reextract_reprints(articles)
    articles.update(zip(retry_views, select_articles(list(retry_views.values()))))

    notices = _find_boilerplate_notices(articles)
    return [
        "\n".join(
            block.text
            for block in blocks
            if not (view.is_template(block) and block.text in notices)
        )
        for view, blocks in articles.items()
    ]


def _reextract_reprints(
    articles: Mapping[PageView, list[Block]],
) -> dict[PageView, PageView]:
    """Build retry views for pages whose extracted article uses slots that typical pages exclude, such as comments.

    A reprinted story in its own wrapper is down-weighted like any template text. The retry view gives it full weight.
    """
    selected_slots = {
        view: set(map(view.slot, blocks)) for view, blocks in articles.items()
    }
    selected_counts = Counter(
        slot for slots in selected_slots.values() for slot in slots
    )
    total_counts = Counter(
        slot for view in articles for slot in set(map(view.slot, view.blocks))
    )
    common_slots = [
        slot for slot, num_pages in selected_counts.items() if num_pages >= LEAST_PAGES
    ]
    best_slot = max(
        common_slots,
        key=lambda slot: (
            selected_counts[slot] / total_counts[slot],
            selected_counts[slot],
        ),
        default=None,
    )
    typical_views = [
        view for view, slots in selected_slots.items() if best_slot in slots
    ]
    typical_texts = {
        block.text
        for view in typical_views
        for block in view.blocks
        if view.is_template(block)
    }
    excluded_slots = {
        view.slot(block) for view in typical_views for block in view.blocks
    }.difference(*map(selected_slots.get, typical_views))

    retry_views = {}
    for view, slots in selected_slots.items():
        reprinted_texts = {
            block.text for block in view.blocks if view.is_template(block)
        } - typical_texts
        if reprinted_texts and slots & excluded_slots:
            retry_views[view] = copy(view)
            retry_views[view].reprinted = reprinted_texts
    return retry_views


def _find_boilerplate_notices(articles: Mapping[PageView, list[Block]]) -> set[str]:
    """Find template texts inside articles that are boilerplate notices rather than reprinted stories.

    A page's template texts count as a reprint if, on the pages that share most of them, they are longer than the
    page-specific text. Otherwise the most frequent are marked as notices and the rest are re-evaluated.
    """
    pages = [
        (
            frozenset(block.text for block in blocks if view.is_template(block)),
            sum(len(block.text) for block in blocks if not view.is_template(block)),
        )
        for view, blocks in articles.items()
    ]

    def is_reprint(texts: frozenset[str]) -> bool:
        total_len = sum(map(len, texts))
        surplus = [
            shared_len - unique_len
            for page_texts, unique_len in pages
            if 2 * (shared_len := sum(map(len, texts & page_texts))) > total_len
        ]
        # For reprints on a minority of pages, use a majority vote so a few long additions cannot skew the result.
        return sum(surplus) > 0 or len(surplus) < min(
            2 * sum(chars > 0 for chars in surplus), len(pages) / 2
        )

    page_counts = Counter(text for texts, _ in pages for text in texts)
    notices = set()
    for texts in {texts for texts, _ in pages}:
        while texts and not is_reprint(texts):
            max_count = max(page_counts[text] for text in texts)
            most_frequent = {text for text in texts if page_counts[text] == max_count}
            notices |= most_frequent
            texts -= most_frequent
    return notices


def _find_menu_slots(views: Iterable[PageView]) -> set[Slot]:
    """Find slots that contain mostly link text, measured across all pages rather than per page."""
    link_surplus = Counter()
    for view in views:
        for block in view.blocks:
            link_surplus[view.slot(block)] += 2 * block.link_chars - len(block.text)
    return {slot for slot, surplus in link_surplus.items() if surplus > 0}


def _find_rotating_slots(views: Iterable[PageView]) -> set[Slot]:
    """Find slots that rotate through a few texts across many pages, such as ads. They count as part of the template."""
    text_counts_by_slot = defaultdict(Counter)
    for view in views:
        for slot, text in {
            (view.slot(block), block.text)
            for block in view.blocks
            if _is_container(block.element)
        }:
            text_counts_by_slot[slot][text] += 1
    return {
        slot
        for slot, counts in text_counts_by_slot.items()
        if counts.total() >= LEAST_PAGES * len(counts)
    }


def _is_container(element: Element) -> bool:
    return element.tag == "div" or (element.tag == "p" and element.label != "")


def _extract_articles(df: DataFrame) -> DataFrame:
    """Replace each row's HTML with its article text. The HTML is released as soon as it has been parsed."""
    arrow_schema = to_arrow_schema(df.schema)

    def iter_distinct_pages(
        cohort: Iterable[dict], rows_by_page: list[list[dict]]
    ) -> Iterator[str]:
        for html, page_rows in groupby(cohort, itemgetter("text")):
            rows_by_page.append([row | {"text": None} for row in page_rows])
            yield html

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, cohort in groupby(iter_rows(batches), itemgetter(*_COHORT)):
            rows_by_page = []
            texts = extract_host_articles(iter_distinct_pages(cohort, rows_by_page))
            output_rows = [
                row | {"text": text}
                for page_rows, text in zip(rows_by_page, texts)
                for row in page_rows
            ]
            for start in range(0, len(output_rows), len(texts)):
                yield pa.RecordBatch.from_pylist(
                    output_rows[start : start + len(texts)], arrow_schema
                )

    return (
        df.repartition(*_COHORT)
        .sortWithinPartitions(*_COHORT, "digest")
        .mapInArrow(extract_partition, df.schema)
    )
