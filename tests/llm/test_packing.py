"""Tests for sequence packing, checked against the tokenizers library and an exhaustive dynamic program."""

from __future__ import annotations

import sys
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from quotemill.llm.batches import SLICE_BYTES
from quotemill.llm.byte_bpe import ByteBpe
from quotemill.llm.packing import CutPenalties, find_optimal_cuts, pack_documents
from quotemill.llm.queries import packed_sequences, resolve_tokenizer_path
from tests.llm.texts import as_dicts, documents, make_prose, read_sample_rows

EDGE_CASE_TEXT = st.lists(
    st.sampled_from([" ", " ", "\n", "\xa0", "\u2003", "\u3000", "\x85", "\x1c"])
    | st.sampled_from(
        ["'s", "'", "a", "é", "1", ".", "語", "😀", "<|endoftext|>", " the"]
    )
    | st.characters(codec="utf-8"),
    max_size=25,
).map("".join)


@pytest.fixture(scope="module")
def tokenizer() -> ByteBpe:
    return ByteBpe(resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def validate_and_group_sequences(chunks: list[dict], window: int) -> list[list[dict]]:
    """Group chunks by sequence in offset order, asserting that each sequence is contiguous and fits the window."""
    grouped = defaultdict(list)
    for chunk in sorted(
        chunks, key=lambda chunk: (chunk["sequence_id"], chunk["offset"])
    ):
        grouped[chunk["sequence_id"]].append(chunk)
    for sequence in grouped.values():
        *starts, end = accumulate((chunk["length"] for chunk in sequence), initial=0)
        assert [chunk["offset"] for chunk in sequence] == starts and end <= window
    return list(grouped.values())


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT, max_size=4))
def test_token_ids_match_reference_tokenizer(tokenizer, ids_of, texts):
    ids, offsets = tokenizer.encode([text.encode() for text in texts])
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        ids_of(text) for text in texts
    ]


def test_unicode_character_classes_match_reference_tokenizer(tokenizer, ids_of):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    text = "".join(f" a{chr(code_point)}'s" for code_point in code_points)
    assert tokenizer.encode([text.encode()])[0].tolist() == ids_of(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(resolve_tokenizer_path("word_bpe_49k.json"))


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    steps=st.lists(
        st.tuples(st.integers(1, 30), st.sampled_from([0, 2])), min_size=1, max_size=20
    ),
    window=st.integers(1, 24),
    elsewhere=st.integers(2, 40),
)
def test_cuts_minimize_total_cost(steps, window, elsewhere):
    penalties = dict(
        zip(
            accumulate(length for length, _ in steps), (penalty for _, penalty in steps)
        )
    )

    def segment_cost(start: int, end: int) -> int:
        return window - (end - start) + penalties.get(end, elsewhere)

    min_costs = [0]
    for end in range(1, max(penalties) + 1):
        min_costs.append(
            min(
                min_costs[start] + segment_cost(start, end)
                for start in range(max(end - window, 0), end)
            )
        )
    cuts = find_optimal_cuts(
        list(penalties), list(penalties.values()), window, elsewhere
    )
    assert (cuts[0], cuts[-1]) == (0, max(penalties)) and all(
        0 < end - start <= window for start, end in pairwise(cuts)
    )
    assert (
        sum(segment_cost(start, end) for start, end in pairwise(cuts)) == min_costs[-1]
    )


def test_packs_all_tokens_in_key_order_regardless_of_partitioning(
    spark, tokenizer, ids_of
):
    rows = [
        (None, "no key"),
        (-5, None),
        (0, ""),
        *[(1, make_prose(30, 1))] * 200,
        (2, make_prose(40_000, 2)),
        (3, "x" * 5_000),
    ]
    rows += [(10**i, make_prose(20 * i, i)) for i in range(1, 18)]
    docs_df = documents(spark, rows[::-1]).withColumns(
        {name: lit(0) for name in ("run", "position", "identity", "ids")}
    )
    sequences, repartitioned_sequences = (
        validate_and_group_sequences(
            as_dicts(pack_documents(df, tokenizer, 64, 0, run_bytes=4_000)), 64
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    assert (
        sequences == repartitioned_sequences
        and len({sequence[0]["sequence_id"] >> 32 for sequence in sequences}) > 10
    )
    packed = b"".join(chunk["ids"] for sequence in sequences for chunk in sequence)
    assert np.frombuffer(packed, "<u4").tolist() == [
        token for _, text in rows for token in (*ids_of(text), 0)
    ]


def test_tokenizes_in_size_limited_batches(spark, ids_of):
    class SizeLimitedBpe(ByteBpe):
        def encode(self, texts):
            if sum(map(len, texts[:-1])) > SLICE_BYTES:
                raise MemoryError("More than a slice of text at once")
            return super().encode(texts)

    base_texts = [make_prose(2_000, 1), None, make_prose(3_000, 2), ""]
    repeats = 3 * SLICE_BYTES // len(base_texts[0] + base_texts[2])
    docs_df = documents(spark, list(enumerate(base_texts * repeats)))
    chunks = as_dicts(
        pack_documents(
            docs_df,
            SizeLimitedBpe(resolve_tokenizer_path("byte_bpe_50k.json")),
            1024,
            0,
        )
    )
    packed = b"".join(
        chunk["ids"]
        for sequence in validate_and_group_sequences(chunks, 1024)
        for chunk in sequence
    )
    assert (
        np.frombuffer(packed, "<u4").tolist()
        == [token for text in base_texts for token in (*ids_of(text), 0)] * repeats
    )


def test_high_penalty_forces_cuts_at_sentence_boundaries(spark, tokenizer):
    text = " ".join(
        f"Sentence {'very ' * (i % 7)}number {i} costs 3.5 coins." for i in range(80)
    )
    docs_df = documents(spark, [(1, text)])
    chunks = as_dicts(
        pack_documents(docs_df, tokenizer, 50, 0, penalties=CutPenalties(1, 10_000))
    )
    texts = [
        b"".join(
            tokenizer.tokens[token_id]
            for token_id in np.frombuffer(chunk["ids"], "<u4")
        )
        for chunk in chunks
    ]
    assert len(texts) > 10 and all(
        chunk_text.lstrip().startswith(b"Sentence") for chunk_text in texts
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer, 8, 0).count() == 0


def test_sample_documents_are_fully_packed_with_little_padding(
    spark, sample_dir, ids_of
):
    ids_by_doc = {
        row["doc_id"]: [*ids_of(row["text"]), 0]
        for row in read_sample_rows(sample_dir, "documents")
    }
    sequences = validate_and_group_sequences(
        as_dicts(packed_sequences(spark, sample_dir)), 1024
    )
    token_counts = defaultdict(int)
    for chunk in (chunk for sequence in sequences for chunk in sequence):
        token_ids, start = ids_by_doc[chunk["doc_id"]], token_counts[chunk["doc_id"]]
        checksum = zlib.crc32(
            np.array(token_ids[start : start + chunk["length"]], "<u4")
        )
        assert (chunk["start"], chunk["doc_tokens"], chunk["ids_crc32"]) == (
            start,
            len(token_ids),
            checksum,
        )
        token_counts[chunk["doc_id"]] += chunk["length"]
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert sum(token_counts.values()) >= 0.99 * 1024 * len(sequences)
