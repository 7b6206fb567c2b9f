"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from quotemill.llm import jaccard
from quotemill.llm.jaccard import drop_near_duplicates, jaccard_components
from quotemill.llm.queries import similar_documents
from tests.comparing import assert_same_rows
from tests.llm.texts import documents, make_prose, read_sample_rows


def cluster_by_brute_force(
    rows: list[tuple], width: int, threshold: str
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    min_similarity = Fraction(threshold)
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        smaller, larger = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        overlap = len(shingle_sets[a] & shingle_sets[b]) if 2 * smaller >= larger else 0
        if (
            overlap
            and overlap * min_similarity.denominator
            >= (smaller + larger - overlap) * min_similarity.numerator
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return [
        (
            doc_id,
            len(shingles),
            min(
                (rows[i][0] for i in component if rows[i][0] is not None), default=None
            ),
            degree,
        )
        for (doc_id, _), shingles, component, degree in zip(
            rows, shingle_sets, components, degrees
        )
    ]


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"new{rng.randrange(50)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with near-threshold clusters, a transitive chain, a shared passage, and edge-case texts and IDs."""
    texts = [mutate_text(make_prose(150, 1), seed % 8, seed) for seed in range(90)]
    texts += [
        mutate_text(make_prose(40 + 30 * base, base), seed, seed)
        for base in range(2, 12)
        for seed in range(5)
    ]
    chain_words = make_prose(400, 20).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 120, 4)]
    texts += [
        make_prose(200, 21) + " " + make_prose(seed, seed) for seed in range(1, 40)
    ]
    texts += [make_prose(30, 22)] * 40 + [
        make_prose(60_000, 23),
        mutate_text(make_prose(60_000, 23), 50, 1),
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one\ttwo",
        "one  two\n",
        "two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts))
    return rows + [
        rows[0],
        (1, make_prose(30, 24)),
        (None, make_prose(30, 22)),
        (None, "keyless"),
        (None, "keyless"),
    ]


@pytest.mark.parametrize(
    "width, threshold, orders", [(3, "0.9", 3), (5, "0.8", 2), (1, "0.6", 1)]
)
def test_components_and_degrees_match_brute_force(
    spark, monkeypatch, many_partitions, width, threshold, orders
):
    monkeypatch.setattr("quotemill.llm.jaccard_bundles.BUNDLE_SHINGLES", 12_000)
    if orders == 2:
        monkeypatch.setattr("quotemill.operators.groups.BROADCAST_ROW_LIMIT", 0)
    rows = make_edge_case_rows()
    result = jaccard_components(
        documents(spark, rows), width=width, threshold=float(threshold), orders=orders
    )
    assert_same_rows(result, cluster_by_brute_force(rows, width, threshold))


def test_deduplicates_large_clusters_without_comparing_all_bundle_pairs(
    spark, monkeypatch
):
    def spy_tile_seats(pairs, members, original=jaccard.tile_seats):
        cluster_by_bundle = {
            row.bundle: row.crowd for row in members.filter("parts > 20").collect()
        }
        intra_cluster_counts.append(
            sum(
                cluster_by_bundle.get(left, 0) == cluster_by_bundle.get(right)
                for left, right in pairs.collect()
            )
        )
        return original(pairs, members)

    intra_cluster_counts = []
    monkeypatch.setattr("quotemill.llm.jaccard_bundles.BUNDLE_SHINGLES", 8_000)
    monkeypatch.setattr(jaccard, "tile_seats", spy_tile_seats)
    texts = [
        mutate_text(make_prose(150, 1), 1 if seed % 25 else seed // 50, seed)
        for seed in range(800)
    ]
    rows = list(
        enumerate(
            texts
            + [text for _, text in make_edge_case_rows() if text and len(text) < 10_000]
        )
    )
    canonical_ids = {
        canonical_id for _, _, canonical_id, _ in cluster_by_brute_force(rows, 5, "0.8")
    }
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)).select("doc_id"),
        zip(canonical_ids),
    )
    assert 20 < sum(intra_cluster_counts) <= len(rows) / 8


def test_shared_phrases_alone_do_not_create_candidate_pairs(spark, monkeypatch):
    def spy_tile_seats(pairs, members, original=jaccard.tile_seats):
        assignment_counts.append(original(pairs, members).count())
        return original(pairs, members)

    assignment_counts = []
    monkeypatch.setattr(jaccard, "tile_seats", spy_tile_seats)
    # Simulate a large corpus, where documents sharing a phrase are too far apart for it to be counted as frequent.
    monkeypatch.setattr(jaccard, "_COUNTING_BYTES", 1)
    words = [[f"own{doc_id}word{i}" for i in range(300)] for doc_id in range(40)]
    for a, b in combinations(range(40), 2):
        for doc_id in (a, b):
            words[doc_id] += [f"phrase{a}and{b}word{i}" for i in range(12)]
    texts = [" ".join(doc_words) for doc_words in words]
    rows = list(enumerate(texts + [text + " again" for text in texts[:20]]))
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)).select("doc_id"), zip(range(40))
    )
    assert sum(assignment_counts) == 40


@pytest.mark.parametrize("threshold", ["0.5", "0.8"])
def test_similar_sets_match_when_rarest_words_all_differ(spark, threshold):
    def make_text(group: int, num_shared: int, member: int, num_unique: int) -> str:
        return " ".join(
            [f"g{group}w{i}" for i in range(num_shared)]
            + [f"g{group}m{member}w{i}" for i in range(num_unique)]
        )

    texts = []
    for group, num_shared in enumerate([*range(1, 30), 40, 100, 400] * 3):
        max_unique = int(num_shared / Fraction(threshold)) - num_shared
        unique_counts = [
            (0, max_unique),
            (max_unique // 2, max_unique - max_unique // 2),
            (0, *[max_unique] * 10, max_unique + 1),
        ][group // 32]
        texts += [
            make_text(group, num_shared, member, num_unique)
            for member, num_unique in enumerate(unique_counts)
        ]
    rows = list(enumerate(texts))
    result = jaccard_components(
        documents(spark, rows), width=1, threshold=float(threshold)
    )
    assert_same_rows(result, cluster_by_brute_force(rows, 1, threshold))


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(22)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:20])), (3, " ".join(words[:18]))]
    result = jaccard_components(documents(spark, rows), width=3, threshold=0.9)
    assert_same_rows(result, [(1, 20, 1, 1), (2, 18, 1, 1), (3, 16, 3, 0)])


def test_keeps_one_row_per_component_with_all_columns(spark):
    text = make_prose(200, 1)
    other = make_prose(200, 2)
    rows = [
        (5, text),
        (3, mutate_text(text, 1, 1)),
        (None, text),
        (7, other),
        (7, other),
        (7, "own"),
        (8, None),
        (9, None),
    ]
    conflicting_columns = {
        name: lit(name)
        for name in ("source", "columns", "leads", "node", "size", "place")
    }
    docs = documents(spark, rows).withColumns(conflicting_columns)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated, [(*rows[i], *conflicting_columns) for i in (1, 3, 5, 6, 7)]
    )


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).count() == 0


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        similar_documents(spark, sample_dir), cluster_by_brute_force(rows, 3, "0.9")
    )
