"""Pack tokenized documents into training sequences in order, choosing cut points by dynamic programming.

Filling every sequence completely splits sentences, while cutting only at document boundaries wastes tokens on
padding. The cost of a cut is the padding it leaves, plus a penalty for splitting a document and a higher one for
splitting a sentence. The minimum-cost set of cuts is computed exactly.

Documents are range-partitioned by key into runs of roughly equal size, and each run is packed by a single task.
Only the last sequence of a run is left short, so the result does not depend on the cluster configuration.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, make_valid_utf8
from pyspark.sql.types import StructType

from quotemill.llm.batches import (
    as_bytes,
    lengths_to_offsets,
    release_memory,
    slice_by_size,
)
from quotemill.llm.byte_bpe import ByteBpe
from quotemill.operators.groups import broadcast_if_small, with_running_total

_PIECE_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# Sentence-ending punctuation, and the closing quotes and brackets that may follow it.
_SENTENCE_ENDS = (b".", b"!", b"?", "…".encode(), "。".encode())
_CLOSERS = b"\"')]"


@dataclass(frozen=True)
class CutPenalties:
    """Penalties, in padding tokens, for cutting a document ``between_sentences`` or ``within_sentence``."""

    between_sentences: int = 4
    within_sentence: int = 24

    def __post_init__(self) -> None:
        if not 0 <= self.between_sentences <= self.within_sentence:
            raise ValueError(
                "Penalties cannot be negative, and a cut within a sentence must cost the most"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    window: int,
    eos_id: int,
    key_col: str = "doc_id",
    text_col: str = "text",
    penalties: CutPenalties = CutPenalties(),
    run_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack them into sequences of at most ``window`` tokens.

    Every token belongs to exactly one piece. Null or empty text yields only the EOS token, long documents span
    multiple sequences, and duplicate rows are all packed. Null keys sort first, ties are broken by a hash of the
    text, and other columns are ignored.

    Returns:
        One row per piece: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``, the ``ids`` as
        little-endian uint32 values, and the ``offset`` within ``sequence_id``. Sequence ids increase in key order,
        with gaps between runs.
    """
    ends_sentence = np.array(
        [token.rstrip(_CLOSERS).endswith(_SENTENCE_ENDS) for token in tokenizer.tokens]
    )
    can_start_sentence = np.array(
        [token[:1].isspace() or token[0] >= 0xE0 for token in tokenizer.tokens]
    )
    ends_line = np.array([token.endswith(b"\n") for token in tokenizer.tokens])

    def pack_run(run: pa.Table) -> pa.Table:
        run = run.sort_by("position")
        ids, offsets = _encode_texts(run["text"].combine_chunks(), tokenizer)
        is_break = ends_line[ids]
        is_break[:-1] |= ends_sentence[ids[:-1]] & can_start_sentence[ids[1:]]
        # Treat a document's EOS token as part of its last sentence.
        is_break[offsets[offsets > 0] - 1] = False
        ids = np.insert(ids, offsets[1:], eos_id)
        is_break = np.insert(is_break, offsets[1:], True)
        offsets = offsets + np.arange(len(offsets))

        boundaries = np.flatnonzero(is_break) + 1
        costs = np.where(np.isin(boundaries, offsets), 0, penalties.between_sentences)
        cuts = np.array(
            find_optimal_cuts(
                boundaries.tolist(), costs.tolist(), window, penalties.within_sentence
            )
        )
        piece_bounds = np.union1d(cuts, offsets)
        starts = piece_bounds[:-1]
        doc_idx, seq_idx = (
            np.searchsorted(bounds, starts, side="right") - 1
            for bounds in (offsets, cuts)
        )
        buffers = [
            None,
            pa.py_buffer((4 * piece_bounds).astype(np.int32)),
            pa.py_buffer(ids.astype("<u4")),
        ]
        return pa.table(
            {
                "doc_id": run["doc_id"].take(doc_idx),
                "start": starts - offsets[doc_idx],
                "length": np.diff(piece_bounds),
                "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
                "doc_tokens": np.diff(offsets)[doc_idx],
                "sequence_id": (run["run"][0].as_py() << 32) + seq_idx,
                "offset": starts - cuts[seq_idx],
            }
        )

    runs = _assign_runs(docs, key_col, text_col, run_bytes)
    return runs.groupBy("run").applyInArrow(
        pack_run,
        StructType([runs.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)]),
    )


def find_optimal_cuts(
    boundaries: Sequence[int], costs: Sequence[int], window: int, default_cost: int
) -> list[int]:
    """Return the cuts from 0 to the last boundary, at most ``window`` apart, that minimize padding plus penalties.

    ``boundaries`` must be ascending, each with its own cost. Any other cut costs ``default_cost``, which must be at
    least as high. The token count is fixed, so minimizing padding is equivalent to charging each window its full
    size. A cut's best predecessor is then the cheapest one within ``window``: the head of a monotonic queue. A
    non-boundary cut is only worthwhile when the window is full, so it is tried only when the head leaves the window.
    """
    queue: deque[tuple] = deque([(0, 0, None)])

    def push_cut(position: int, cost: int, previous: tuple) -> None:
        total_cost = previous[1] + window + cost
        while queue and queue[-1][1] >= total_cost:
            queue.pop()
        queue.append((position, total_cost, previous))

    for boundary, cost in zip(boundaries, costs):
        while queue[0][0] + window < boundary:
            head = queue.popleft()
            push_cut(head[0] + window, default_cost, head)
        push_cut(boundary, cost, queue[0])

    cuts, node = [], queue[-1]
    while node:
        cuts.append(node[0])
        node = node[2]
    return cuts[::-1]


def _encode_texts(texts: pa.Array, tokenizer: ByteBpe) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and per-text offsets, encoding one slice at a time to limit peak memory."""
    ids, offsets = zip(
        *(tokenizer.encode(as_bytes(texts[batch])) for batch in slice_by_size(texts))
    )
    release_memory()
    return np.concatenate(ids), lengths_to_offsets(
        np.concatenate([np.diff(bounds) for bounds in offsets])
    )


def _assign_runs(
    docs: DataFrame, key_col: str, text_col: str, run_bytes: int
) -> DataFrame:
    """Add each document's ``position`` (byte offset in key order) and ``run``. Only size metadata is sorted."""
    # Add a fixed per-row overhead so that a run cannot contain millions of empty documents.
    df = docs.select(
        col(key_col).alias("doc_id"),
        make_valid_utf8(coalesce(text_col, lit(""))).alias("text"),
    )
    df = df.withColumn(
        "identity",
        expr("struct(doc_id, xxhash64(text), octet_length(text) + 64L AS bytes)"),
    )
    sizes = df.groupBy("identity").agg(
        count("*").alias("copies"), F.sum("identity.bytes").alias("weight")
    )
    offsets = with_running_total(
        sizes.withColumn("corpus", lit(0)), ["corpus"], ["identity"], "weight"
    )
    joined = df.join(
        broadcast_if_small(offsets.select("identity", "copies", "total_before")),
        "identity",
    )

    # Duplicate rows are indistinguishable, so deduplicate them and explode back to one row per position.
    unique = joined.filter("copies = 1").selectExpr(
        "doc_id", "text", "total_before AS position"
    )
    duplicates = (
        joined.filter("copies > 1")
        .distinct()
        .selectExpr("*", "explode(sequence(0, copies - 1, 4096)) AS first")
        .repartition("identity", "first")
        .selectExpr(
            "*", "explode(sequence(first, least(first + 4095, copies - 1))) AS copy"
        )
        .selectExpr(
            "doc_id", "text", "total_before + copy * identity.bytes AS position"
        )
    )
    return unique.union(duplicates).withColumn(
        "run", expr(f"position div {run_bytes:d}")
    )
