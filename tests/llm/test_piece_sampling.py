"""Tests for SentencePiece segmentation sampling, checked against exhaustive enumeration and the reference decoder."""

from __future__ import annotations

import math
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import inline, lit
from sentencepiece import SentencePieceProcessor

from quotemill.llm.piece_lattice import PieceVocabulary
from quotemill.llm.piece_sampling import decode_pieces, sample_segmentations
from quotemill.llm.queries import sampled_pieces, resolve_tokenizer_path
from quotemill.session import create_small_dataframe
from tests.llm.texts import as_dicts, documents, make_prose, read_sample_rows


@pytest.fixture(scope="module")
def vocabulary() -> PieceVocabulary:
    return PieceVocabulary(resolve_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def all_segmentations(vocabulary, library):
    def enumerate_paths(suffix: str) -> list[tuple]:
        prefixes = [
            (library.piece_to_id(suffix[:end]), end)
            for end in range(1, len(suffix) + 1)
        ]
        return (
            [
                (head, *tail)
                for head, end in prefixes
                if head
                for tail in enumerate_paths(suffix[end:])
            ]
            if suffix
            else [()]
        )

    def compute_probabilities(text: str, alpha: float) -> dict[tuple, float]:
        paths = enumerate_paths(library.normalize(text))
        weights = np.exp(
            [alpha * vocabulary.log_weights[list(path)].sum() for path in paths]
        )
        return dict(zip(paths, weights / weights.sum()))

    return compute_probabilities


def collect_segmentations(docs_df, vocabulary, **options) -> list[list[dict]]:
    sampled = (
        sample_segmentations(docs_df, vocabulary, **options)
        .toArrow()
        .sort_by("doc_id", null_placement="at_start")
    )
    return sampled["segmentations"].to_pylist()


def test_large_k_returns_each_segmentation_once(spark, vocabulary, all_segmentations):
    text = "in 01234567890123456789 the"
    (samples,) = collect_segmentations(
        documents(spark, [(1, text)]), vocabulary, k=1_000, alpha=0.3
    )
    expected = all_segmentations(text, 0.3)
    assert len(samples) == len(expected) and {
        sample["log_inclusion"] for sample in samples
    } == {0}
    assert {
        tuple(sample["ids"]): math.exp(sample["log_probability"]) for sample in samples
    } == pytest.approx(expected)


def test_samples_without_replacement_and_inclusion_weighting_is_unbiased(
    spark, vocabulary, all_segmentations
):
    text = "a 01234567890123456789 in"
    num_rows = 12_000
    probabilities = all_segmentations(text, 0.04)
    samples_by_doc = collect_segmentations(
        spark.range(num_rows).selectExpr("id AS doc_id", f"'{text}' AS text"),
        vocabulary,
        k=3,
        alpha=0.04,
    )

    for rank in range(3):
        expected = Counter()
        for order in permutations(probabilities, rank + 1):
            path_probs = np.array([probabilities[path] for path in order])
            expected[order[-1]] += np.prod(
                path_probs / (1 - np.cumsum(path_probs) + path_probs)
            )
        observed = Counter(tuple(samples[rank]["ids"]) for samples in samples_by_doc)
        assert {
            path: count / num_rows for path, count in observed.items()
        } == pytest.approx(dict(expected), abs=0.015)

    estimates = Counter()
    for sample in (sample for samples in samples_by_doc for sample in samples):
        estimates[tuple(sample["ids"])] += (
            math.exp(sample["log_probability"] - sample["log_inclusion"]) / num_rows
        )
    assert dict(estimates) == pytest.approx(probabilities, abs=0.015)


def test_edge_case_texts_round_trip(spark, vocabulary, library):
    texts = [
        " a  b \n\tc ",
        " " * 100,
        "𒀀 ﬁ 語 \x00",
        "<s></s><unk><0x41>",
        "ab" * 3_000,
        make_prose(200_000, 1),
        "7",
    ]
    sampled_df = sample_segmentations(
        documents(spark, enumerate(texts)), vocabulary, k=3
    )
    rows = as_dicts(
        decode_pieces(sampled_df.select("doc_id", inline("segmentations")), vocabulary)
    )
    assert all(
        row["lossless"]
        and row["decoded"] == library.decode(row["ids"]) == texts[row["doc_id"]]
        for row in rows
    )
    assert len({tuple(row["ids"]) for row in rows}) == len(rows)
    assert Counter(row["doc_id"] for row in rows) == dict(
        enumerate([3, 3, 1, 3, 3, 3, 1])
    )


def test_splits_text_without_spaces_into_short_words(spark, vocabulary):
    text = "".join(chr(0x4E00 + i * 7 % 5_000) for i in range(300_000)) + "ending"
    normalized = vocabulary.normalize(text.encode())
    assert (
        np.diff(
            vocabulary.word_bounds(normalized, np.array([0, len(normalized)]))
        ).max()
        <= 12
    )
    (samples,) = collect_segmentations(documents(spark, [(1, text)]), vocabulary, k=3)
    assert len({tuple(sample["ids"]) for sample in samples if sample["lossless"]}) == 3


def test_sampling_is_deterministic_per_key_and_seed(spark, vocabulary):
    rows = [
        (None, make_prose(50, 1)),
        (1, make_prose(50, 1)),
        (1, make_prose(50, 1)),
        *((i, make_prose(i, i)) for i in range(2, 40)),
    ]
    docs_df = documents(spark, rows).withColumn("segmentations", lit("old"))
    samples_by_doc = collect_segmentations(docs_df, vocabulary)
    assert samples_by_doc[0] != samples_by_doc[1] == samples_by_doc[2]
    assert (
        samples_by_doc
        == collect_segmentations(docs_df.repartition(3), vocabulary)
        != collect_segmentations(docs_df, vocabulary, seed=1)
    )


def test_handles_empty_inputs_and_literal_whitespace_marker(spark, vocabulary):
    docs_df = documents(spark, [(1, None), (2, ""), (3, "a▁b")])
    null_samples, empty_samples, marker_samples = collect_segmentations(
        docs_df, vocabulary
    )
    assert (
        null_samples
        == empty_samples
        == [dict(ids=[], log_probability=0, log_inclusion=0, lossless=True)]
    )
    assert not any(sample["lossless"] for sample in marker_samples)
    assert collect_segmentations(docs_df.limit(0), vocabulary) == []


def make_unigram_vocabulary(
    model_dir, probabilities: dict[str, float]
) -> PieceVocabulary:
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = model_pb2.ModelProto()
    model.pieces.add(piece="<unk>", type="UNKNOWN")
    for piece, probability in probabilities.items():
        model.pieces.add(piece=piece, score=math.log(probability))
    (model_dir / "tiny.model").write_bytes(model.SerializeToString())
    return PieceVocabulary(str(model_dir / "tiny.model"))


def test_piece_can_span_multiple_words(spark, tmp_path):
    phrase_vocabulary = make_unigram_vocabulary(
        tmp_path, {"▁": 0.4, "a": 0.4, "a▁a": 0.2}
    )
    (samples,) = collect_segmentations(
        documents(spark, [(1, "a a")]), phrase_vocabulary, k=5
    )
    assert {tuple(sample["ids"]) for sample in samples} == {(1, 2, 1, 2), (1, 3)}


def test_uses_unigram_model_probabilities_and_unknown_piece(spark, tmp_path):
    unigram_vocabulary = make_unigram_vocabulary(
        tmp_path, {"▁": 0.4, "a": 0.3, "▁a": 0.2, "aa": 0.1}
    )
    (samples,) = collect_segmentations(
        documents(spark, [(1, "aa語")]), unigram_vocabulary, k=5, alpha=1
    )
    expected = {(1, 2, 2, 0): 0.036, (3, 2, 0): 0.06, (1, 4, 0): 0.04}
    actual = {
        tuple(sample["ids"]): math.exp(sample["log_probability"]) * 0.136
        for sample in samples
    }
    assert actual == pytest.approx(expected, rel=1e-5) and not any(
        sample["lossless"] for sample in samples
    )


def test_decodes_null_control_and_invalid_ids(spark, vocabulary, library):
    word_id, lead_byte_id = library.piece_to_id(["▁the", "<0xC3>"])
    ids_df = create_small_dataframe(
        spark,
        zip(
            [
                None,
                [],
                [1, word_id, 2],
                [word_id, None, 99_999],
                [word_id, lead_byte_id],
            ]
        ),
        "ids array<int>",
    )
    assert [row.decoded for row in decode_pieces(ids_df, vocabulary).collect()] == [
        "",
        "",
        "the",
        "the ⁇  ⁇ ",
        "the�",
    ]


def test_sample_documents_have_distinct_lossless_encodings(spark, sample_dir, library):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_sample_rows(sample_dir, "documents")
    }
    rows = as_dicts(sampled_pieces(spark, sample_dir))
    assert {row["doc_id"] for row in rows} == texts.keys() and {
        row["rank"] for row in rows
    } == {1, 2}
    assert all(
        library.decode(row["ids"]) == texts[row["doc_id"]]
        for row in rows
        if row["ids"] or texts[row["doc_id"]]
    )
    assert len({(row["doc_id"], *row["ids"]) for row in rows}) == len(rows)
