"""A SentencePiece vocabulary, and the lattice of all possible segmentations of a batch of words."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from quotemill.llm.batches import flatten_bytes, lengths_to_offsets

# SentencePiece's whitespace marker, and the decoded text of the unknown piece.
_SPACE_MARK, _UNKNOWN_TEXT = "▁", " ⁇ "
# UTF-8 character length, indexed by lead byte. Continuation bytes count as 1.
_CHARACTER_BYTES = (
    np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), side="right").astype(np.int8)
    + 1
)
# Knuth's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(6364136223846793005)
_INCREMENT = np.uint64(1442695040888963407)


class PieceVocabulary:
    """The pieces of a model file and their log weights. Self-contained, so executors do not need the file.

    A unigram model's scores are log probabilities. A BPE model has only merge ranks, which are converted to
    probabilities using Zipf's law, since earlier merges were more frequent.
    """

    def __init__(self, path: str) -> None:
        self._processor = model = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        ids = list(range(len(model)))
        pieces = model.id_to_piece(ids)
        scores = np.array(model.get_score(ids))
        self.log_weights = scores
        if np.all(scores == np.round(scores)):
            frequencies = 1 / np.arange(1, len(ids) + 1)
            self.log_weights = np.log(frequencies / frequencies.sum())

        self.unknown_id = model.unk_id()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.has_byte_fallback = model.is_byte(int(self.byte_ids[0]))
        self._adds_space = model.normalize("a").startswith(_SPACE_MARK)

        texts = [
            b"" if model.is_control(i) else pieces[i].replace(_SPACE_MARK, " ").encode()
            for i in ids
        ]
        transitions: dict[int, int] = {}
        piece_by_state: dict[int, int] = {}
        byte_pairs: set[tuple[int, int]] = set()
        for idx in ids:
            if texts[idx] and not (
                model.is_byte(idx) or model.is_unknown(idx) or model.is_unused(idx)
            ):
                state = 0
                for byte in texts[idx]:
                    state = transitions.setdefault(
                        state << 8 | byte, len(transitions) + 1
                    )
                piece_by_state[state] = idx
                byte_pairs.update(pairwise(texts[idx]))
        # Trie of pieces: transition i is a packed (state, byte) pair and leads to state i + 1.
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.array(
            [piece_by_state.get(state, -1) for state in range(len(transitions) + 1)],
            np.int32,
        )
        # True for byte pairs that are never adjacent within a piece or a UTF-8 character.
        self._stand_apart = np.array(
            [divmod(pair, 256) not in byte_pairs for pair in range(1 << 16)]
        )
        self._stand_apart.reshape(256, 256)[:, 0x80:0xC0] = False

        for byte, idx in enumerate(self.byte_ids):
            texts[idx] = bytes([byte])
        texts[self.unknown_id] = _UNKNOWN_TEXT.encode()
        self._texts = pa.array(texts, pa.large_binary())

    def normalize(self, text: bytes) -> bytes:
        """Apply the model's normalization, using plain spaces instead of the whitespace marker."""
        return (
            self._processor.normalize(text).replace(_SPACE_MARK.encode(), b" ")
            if text
            else b""
        )

    def word_bounds(self, buffer: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the word boundaries in normalized texts: the positions that no piece can span.

        Boundaries come from the vocabulary rather than whitespace, so scripts without spaces also get short words.
        """
        data = np.frombuffer(buffer, np.uint8)
        is_boundary = np.ones(len(buffer) + 1, bool)
        is_boundary[1:-1] = self._stand_apart.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def matches(self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray):
        """Yield (length, indices into ``starts``, piece ids) for prefix matches of length 1 up to ``max_lengths``."""
        active = np.flatnonzero(max_lengths)
        states = np.zeros(len(active), np.int64)
        length = 0
        while len(active):
            states = (
                self._steps.get_indexer(states << 8 | data[starts[active] + length]) + 1
            )
            length += 1
            pieces = self._piece_at[states]
            matched = np.flatnonzero(pieces >= 0)
            yield length, active[matched], pieces[matched]
            unfinished = np.flatnonzero((states > 0) & (max_lengths[active] > length))
            active = active[unfinished]
            states = states[unfinished]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Decode each id sequence delimited by ``offsets``. Out-of-vocabulary ids decode as the unknown piece."""
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._texts)), ids, self.unknown_id
        )
        buffer, piece_offsets = flatten_bytes(self._texts.take(valid_ids))
        bounds = piece_offsets[offsets].tolist()
        prefix = b" " if self._adds_space else b""
        return [
            buffer[start:end].removeprefix(prefix)
            for start, end in zip(bounds, bounds[1:])
        ]


class Lattice:
    """A segmentation lattice whose nodes are byte positions in words and whose edges are pieces.

    Node 0 is the end of every word. A path's probability is proportional to the product of its pieces' weights,
    raised to ``alpha``. ``log_chance`` holds each edge's exact log probability given its source node, so the total
    probability of all paths sharing a prefix is the product along that prefix. Out-of-vocabulary characters use byte
    fallback if available, and the unknown piece otherwise.
    """

    def __init__(
        self, vocabulary: PieceVocabulary, words: pa.LargeBinaryArray, alpha: float
    ) -> None:
        buffer, offsets = flatten_bytes(words)
        data = np.frombuffer(b" " + buffer, np.uint8)
        remaining = np.append(
            0, np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(buffer))
        )
        # Order nodes by distance from the end of their word, so that nodes at the same distance are contiguous.
        position = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max())), kind="stable"
        )
        node_ids = np.zeros(len(data) + 1, np.int32)
        node_ids[position] = np.arange(len(data))
        self.word_starts = node_ids[offsets[:-1] + 1]
        remaining = remaining[position]

        lead_bytes = data[position]
        matches = list(vocabulary.matches(data, position, remaining))
        char_lengths = _CHARACTER_BYTES[lead_bytes]
        needs_fallback = remaining > 0
        for length, nodes, _ in matches[:4]:
            needs_fallback[nodes[char_lengths[nodes] == length]] = False
        nodes = np.flatnonzero(needs_fallback)
        length = (
            1
            if vocabulary.has_byte_fallback
            else np.minimum(char_lengths[nodes], remaining[nodes])
        )
        # Longer pieces are more likely, so they come first among a node's edges.
        matches = [
            *reversed(matches),
            (length, nodes, vocabulary.byte_ids[lead_bytes[nodes]]),
        ]

        self.degree = np.bincount(
            np.concatenate([nodes for _, nodes, _ in matches]), minlength=len(data)
        )
        self.first_edge = lengths_to_offsets(self.degree)
        self.source = np.repeat(np.arange(len(data), dtype=np.int32), self.degree)
        self.piece, self.target = np.empty((2, len(self.source)), np.int32)
        next_edge = self.first_edge[:-1].copy()
        layers = []
        for length, nodes, pieces in matches:
            edges = next_edge[nodes]
            next_edge[nodes] = edges + 1
            self.piece[edges] = pieces
            self.target[edges] = node_ids[position[nodes] + length] * (
                remaining[nodes] > length
            )
            layers.append((nodes, edges))

        self.log_chance = self._normalized(
            alpha * vocabulary.log_weights[self.piece],
            lengths_to_offsets(np.bincount(remaining)),
        )
        # CDF over each node's edges. The last entry is set above 1 to guard against rounding errors.
        self._cumulative = np.exp(self.log_chance)
        running_totals = np.zeros(len(data))
        for nodes, edges in layers:
            self._cumulative[edges] = running_totals[nodes] = (
                running_totals[nodes] + self._cumulative[edges]
            )
        self._cumulative[self.first_edge[2:] - 1] = 2

    def _normalized(self, scores: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
        """Run the backward pass, converting edge log weights to conditional log probabilities in place."""
        log_totals = np.zeros(len(self.degree))
        for start, end in zip(block_offsets[1:-1], block_offsets[2:]):
            edges = slice(self.first_edge[start], self.first_edge[end])
            sources = self.source[edges] - start
            logits = scores[edges] + log_totals[self.target[edges]]
            max_logits = np.full(end - start, -np.inf)
            np.maximum.at(max_logits, sources, logits)
            log_totals[start:end] = max_logits + np.log(
                np.bincount(sources, np.exp(logits - max_logits[sources]))
            )
            scores[edges] = logits - log_totals[start:end][sources]
        # Keep an edge's log probability strictly negative if it has alternatives, however unlikely they are.
        return np.minimum(scores, np.where(self.degree > 1, -1e-300, 0.0)[self.source])

    def walk(
        self, nodes: np.ndarray, rng_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each node to its word's end with its own RNG state. Return the edges and path offsets."""
        lengths = np.zeros(len(nodes), np.int64)
        steps = []
        active = np.flatnonzero(nodes)
        nodes = nodes[active]
        rng_states = rng_states[active]
        while len(active):
            rng_states = rng_states * _MULTIPLIER + _INCREMENT
            draws = (rng_states >> 11).view(np.int64) * 2.0**-53
            edges = self.first_edge[nodes]
            pending = np.flatnonzero(self._cumulative[edges] <= draws)
            while len(pending):
                edges[pending] = next_edges = edges[pending] + 1
                pending = pending[self._cumulative[next_edges] <= draws[pending]]
            steps.append((active, edges))
            lengths[active] = len(steps)
            nodes = self.target[edges]
            unfinished = np.flatnonzero(nodes)
            active = active[unfinished]
            nodes = nodes[unfinished]
            rng_states = rng_states[unfinished]

        offsets = lengths_to_offsets(lengths)
        path = np.empty(offsets[-1], np.int64)
        for step, (active, edges) in enumerate(steps):
            path[offsets[active] + step] = edges
        return path, offsets
