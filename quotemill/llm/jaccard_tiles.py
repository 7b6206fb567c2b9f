"""Per-task logic of the Jaccard join: filter the candidate pairs between two bundles of sets and verify the rest."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import compress, groupby, islice
from operator import itemgetter

import numpy as np

_PROBE_BATCH_SIZE = 256
_DENSE_CELLS = 1 << 21


class Tile:
    """A block of comparisons between build rows and probe rows, or among the build rows for a self-join.

    Matrices are indexed by (build row, probe row).
    """

    def __init__(
        self, build_rows: list[dict], probe_rows: list[dict] | None = None
    ) -> None:
        self.members = build_rows + (probe_rows or build_rows)
        self.split = len(build_rows)
        all_pairs = np.ones((len(build_rows), len(probe_rows or build_rows)), bool)
        self.pairs = all_pairs if probe_rows else np.triu(all_pairs, 1)

    @classmethod
    def of_rows(cls, rows: Iterable[dict]) -> Iterator[Tile]:
        """Yield tiles from rows sorted by ``tile``, ``is_guest`` and ``node``, skipping duplicate rows."""
        distinct_rows = (
            next(duplicates)
            for _, duplicates in groupby(rows, itemgetter("tile", "is_guest", "node"))
        )
        build_rows: list[dict] = []
        for (tile, is_probe), side_rows in groupby(
            distinct_rows, itemgetter("tile", "is_guest")
        ):
            if not is_probe:
                build_rows = list(side_rows)
            if tile["host"] == tile["guests"] < 0:
                yield cls(build_rows)
            while probe_rows := list(islice(side_rows, _PROBE_BATCH_SIZE)):
                yield cls(build_rows, probe_rows)

    def candidates(self, threshold: Fraction) -> Iterator[dict]:
        """Return the members of pairs that pass the ``size`` filter and overlap on every prefix in ``filters``."""
        sizes = self._column("size")
        sizes = sizes[: self.split, None], sizes[self.split :]
        pair_mask = self.pairs & _meets_threshold(
            np.minimum(*sizes), np.maximum(*sizes), threshold
        )
        for prefixes in zip(*(member["filters"] for member in self.members)):
            pair_mask &= (
                self._overlaps(
                    [np.frombuffer(prefix, np.int32) for prefix in prefixes], pair_mask
                )
                > 0
            )
        return compress(
            self.members, np.concatenate([pair_mask.any(1), pair_mask.any(0)])
        )

    def links(self, sets: Sequence[np.ndarray], threshold: Fraction) -> list[list[int]]:
        """Return each linked node, the smallest node in its local component, and the total ``copies`` it matches."""
        nodes = self._column("node")
        copies = self._column("copies")
        split = self.split
        sizes = np.array([len(shingles) for shingles in sets])
        overlaps = self._overlaps(sets, self.pairs)
        adjacency = self.pairs & _meets_threshold(
            overlaps, sizes[:split, None] + sizes[split:] - overlaps, threshold
        )

        link_counts = np.concatenate(
            [adjacency @ copies[split:], copies[:split] @ adjacency]
        )
        unique_nodes, inverse = np.unique(nodes, return_inverse=True)
        rows, columns = np.nonzero(adjacency)
        roots = unique_nodes[
            _label_components(
                len(unique_nodes), inverse[rows], inverse[split + columns]
            )[inverse]
        ]
        return np.column_stack([nodes, roots, link_counts])[link_counts > 0].tolist()

    def _column(self, name: str) -> np.ndarray:
        return np.array([member[name] for member in self.members])

    def _overlaps(
        self, sets: Sequence[np.ndarray], pair_mask: np.ndarray
    ) -> np.ndarray:
        """Compute pairwise intersection sizes. Only the cells selected by ``pair_mask`` are guaranteed to be filled."""
        result = np.zeros(pair_mask.shape, np.int64)
        if not pair_mask.any():
            return result
        if len(sets) == 2:
            return result + len(np.intersect1d(*sets, assume_unique=True))
        active_indices = np.flatnonzero(
            np.concatenate([pair_mask.any(1), pair_mask.any(0)])
        )
        rows = np.repeat(active_indices, [len(sets[i]) for i in active_indices])
        tokens, columns = np.unique(
            np.concatenate([sets[i] for i in active_indices]), return_inverse=True
        )
        side_has_token = np.zeros((2, len(tokens)), bool)
        side_has_token[(rows >= self.split).astype(int), columns] = True
        is_shared = side_has_token.all(0)
        rows = rows[is_shared[columns]]
        columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]

        n_shared = int(is_shared.sum())
        chunk_size = max(_DENSE_CELLS // len(sets), 1)
        for start in range(0, n_shared, chunk_size):
            in_chunk = (columns >= start) & (columns < start + chunk_size)
            incidence = np.zeros(
                (len(sets), min(chunk_size, n_shared - start)), np.float32
            )
            incidence[rows[in_chunk], columns[in_chunk] - start] = 1
            result += (incidence[: self.split] @ incidence[self.split :].T).astype(
                np.int64
            )
        return result


def _meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _label_components(n_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each vertex with the smallest vertex in its connected component, given the edges (``src``, ``dst``)."""
    labels = np.arange(n_vertices)
    while (labels[src] != labels[dst]).any():
        endpoint_labels = labels[src], labels[dst]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
