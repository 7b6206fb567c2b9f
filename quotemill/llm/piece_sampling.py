"""SentencePiece decoding, and encoding that samples multiple distinct segmentations per text.

Segmentations are sampled without replacement using the Gumbel-top-k trick: add Gumbel noise to each log probability
and take the k highest. A perturbed A* search finds the top k without enumerating the rest (Maddison et al.,
"A* Sampling", 2014; Kool et al., "Stochastic Beams and Where to Find Them", 2019). Its priority queue holds sets of
lattice paths, each keyed by its maximum perturbed score, which is sampled using the set's exact total probability.
"""

from __future__ import annotations

import heapq
import math
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from quotemill.llm.batches import (
    as_bytes,
    dictionary_encode_parts,
    lengths_to_offsets,
    concat_ranges,
    with_arrow_columns,
)
from quotemill.llm.piece_lattice import Lattice, PieceVocabulary

_SAMPLE_SCHEMA = "struct<ids: array<int>, log_probability: double, log_inclusion: double, lossless: boolean>"
# Number of branch points expanded at a time along a path. Later ones are too improbable to be needed often.
_STRETCH = 16


def sample_segmentations(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    k: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add or replace ``segmentations``: ``k`` distinct segmentations of the full text, or all if fewer exist.

    Samples are returned in draw order. Each has ``ids``, ``log_probability``, ``log_inclusion`` and ``lossless``.
    ``log_inclusion`` is the log inclusion probability given the next best score; weighting by the inverse of that
    probability makes sums over the sample unbiased. ``lossless`` is true if the ids decode to the original text,
    which holds unless normalization loses information or the text contains U+2581.

    Sampling depends only on ``seed``, the key and the text, so results are identical across duplicate rows, reruns
    and partitionings. A null key is treated like any other key. A null or empty text yields one empty segmentation.

    Args:
        alpha: Exponent applied to the probabilities. 0 samples uniformly; higher values favour likelier segmentations.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")

    def sample_batch(texts: pa.Array, seeds: pa.Array) -> list:
        raw_texts = as_bytes(texts)
        searches = _run_searches(
            vocabulary, raw_texts, seeds.to_numpy().view(np.uint64), k, alpha
        )
        samples = [
            (raw, search, *sample)
            for raw, search in zip(raw_texts, searches)
            for sample in search.samples
        ]
        ids = np.concatenate([pieces for _, _, pieces, _ in samples])
        offsets = lengths_to_offsets([len(pieces) for _, _, pieces, _ in samples])
        fields = {
            "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
            "log_probability": [log_probability for *_, log_probability in samples],
            "log_inclusion": [
                search.log_inclusion(log_probability)
                for _, search, _, log_probability in samples
            ],
            "lossless": [
                decoded == sample[0]
                for decoded, sample in zip(vocabulary.decode(ids, offsets), samples)
            ],
        }
        row_offsets = lengths_to_offsets(
            [len(search.samples) for search in searches]
        ).astype(np.int32)
        return [
            pa.ListArray.from_arrays(
                row_offsets,
                pa.StructArray.from_arrays(list(fields.values()), list(fields)),
            )
        ]

    row_seed = xxhash64(lit(seed), col(key).cast("string"))
    return with_arrow_columns(
        docs, [text, row_seed], sample_batch, f"segmentations array<{_SAMPLE_SCHEMA}>"
    )


def decode_pieces(
    df: DataFrame, vocabulary: PieceVocabulary, ids: str = "ids"
) -> DataFrame:
    """Add or replace ``decoded``: the text decoded from an array of piece ids.

    A null array decodes to an empty string, and control pieces are skipped. Null and out-of-vocabulary ids map to
    the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> list:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = vocabulary.decode(id_lists.flatten().fill_null(-1).to_numpy(), offsets)
        return [
            pa.array([text.decode(errors="replace") for text in texts], pa.string())
        ]

    return with_arrow_columns(df, [ids], decode_batch, "decoded string")


class _AStarSearch:
    """A* search state for a single text.

    A queue entry without a ``depth`` represents all paths that have its edges as a prefix. An entry with a ``depth``
    holds a complete path and represents the paths that share its first ``depth`` edges and diverge afterwards.
    """

    def __init__(self, lattice: Lattice, seed: int, k: int) -> None:
        self.lattice = lattice
        self.random = np.random.default_rng(seed)
        self.k = k
        self.samples: list[tuple[np.ndarray, float]] = []
        self._queue: list[tuple] = []
        self._arrival = count()
        self._push(self.random.gumbel(), np.empty(0, np.int64))

    def next_beginning(self) -> tuple[float, np.ndarray] | None:
        """Pop the highest remaining score and its path prefix, or return None if no paths remain."""
        while self._queue:
            neg_score, _, edges, depth = heapq.heappop(self._queue)
            if depth is None:
                return -neg_score, edges
            self._split(-neg_score, edges, depth)
        return None

    def accept(self, score: float, prefix: np.ndarray, suffix: np.ndarray) -> None:
        """Record a sampled path and requeue the other paths sharing its prefix with a lower Gumbel score."""
        path = np.concatenate([prefix, suffix])
        prefix_log_prob = self.lattice.log_chance[prefix].sum()
        suffix_log_prob = self.lattice.log_chance[suffix].sum()
        self.samples.append(
            (self.lattice.piece[path], float(prefix_log_prob + suffix_log_prob))
        )
        if suffix_log_prob < 0:
            untruncated_score = (
                prefix_log_prob
                + math.log(-math.expm1(suffix_log_prob))
                + self.random.gumbel()
            )
            self._push(-np.logaddexp(-score, -untruncated_score), path, len(prefix))

    def log_inclusion(self, log_probability: float) -> float:
        """Return the log probability that a path with ``log_probability`` outscores the best unsampled path."""
        margin = log_probability + self._queue[0][0] if self._queue else math.inf
        return (
            margin
            if margin < -30
            else math.log(-math.expm1(-math.exp(min(margin, 30))))
        )

    def _push(self, score: float, edges: np.ndarray, depth: int | None = None) -> None:
        heapq.heappush(self._queue, (-float(score), next(self._arrival), edges, depth))

    def _split(self, score: float, path: np.ndarray, depth: int) -> None:
        """Split the paths that diverge from ``path`` by branch and enqueue them with a maximum score of ``score``."""
        lattice = self.lattice
        log_probs = self.lattice.log_chance[path]
        branch_points = depth + np.flatnonzero(log_probs[depth:])[:_STRETCH]
        nodes = lattice.source[path[branch_points]]
        end = branch_points[-1] + 1
        prefix_log_probs = np.append(0, np.cumsum(log_probs[:end]))
        edges = concat_ranges(lattice.first_edge[nodes], lattice.degree[nodes])
        depths = np.repeat(branch_points, lattice.degree[nodes])
        diverges = edges != path[depths]
        edges, depths = edges[diverges], depths[diverges]
        log_masses = prefix_log_probs[depths] + lattice.log_chance[edges]
        if (suffix_log_prob := log_probs[end:].sum()) < 0:
            log_masses = np.append(
                log_masses,
                prefix_log_probs[end] + math.log(-math.expm1(suffix_log_prob)),
            )

        gumbels = log_masses + self.random.gumbel(size=len(log_masses))
        top_indices = np.argsort(-gumbels)[: self.k + 1 - len(self.samples)]
        for i in top_indices:
            delta = gumbels[i] - gumbels[top_indices[0]]
            truncated_score = (
                -np.logaddexp(-score, math.log(-math.expm1(delta)) - gumbels[i])
                if delta
                else score
            )
            if i < len(edges):
                self._push(truncated_score, np.append(path[: depths[i]], edges[i]))
            else:
                self._push(truncated_score, path, end)


def _run_searches(
    vocabulary: PieceVocabulary,
    texts: list[bytes],
    seeds: np.ndarray,
    k: int,
    alpha: float,
) -> list[_AStarSearch]:
    """Run the searches for a batch of texts in lockstep, so they share a lattice and complete their paths in one pass.

    A set's top-scoring path is distributed like an ordinary sample from it, so completing a prefix needs no scores.
    """
    normalized = [vocabulary.normalize(text) for text in texts]
    joined = b"".join(normalized)
    text_offsets = lengths_to_offsets([len(text) for text in normalized])
    bounds = vocabulary.word_bounds(joined, text_offsets)
    word_ids, words = dictionary_encode_parts(joined, bounds)
    lattice = Lattice(vocabulary, words, alpha)
    word_starts = np.split(
        lattice.word_starts[word_ids], np.searchsorted(bounds, text_offsets[1:-1])
    )

    searches = [_AStarSearch(lattice, seed, k) for seed in seeds.tolist()]
    for _ in range(k):
        pending, start_nodes, rng_states = [], [], []
        for search, starts in zip(searches, word_starts):
            if candidate := search.next_beginning():
                targets = lattice.target[candidate[1]]
                remaining = starts[len(targets) - np.count_nonzero(targets) :].copy()
                if len(targets) and targets[-1]:
                    remaining[0] = targets[-1]
                pending.append((search, *candidate))
                start_nodes.append(remaining)
                rng_states.append(
                    search.random.bit_generator.random_raw(len(remaining))
                )
        if not pending:
            break
        edges, offsets = lattice.walk(
            np.concatenate(start_nodes), np.concatenate(rng_states)
        )
        suffixes = np.split(
            edges,
            offsets[lengths_to_offsets([len(nodes) for nodes in start_nodes])[1:-1]],
        )
        for (search, score, prefix), suffix in zip(pending, suffixes):
            search.accept(score, prefix, suffix)
    return searches
