"""Executor-side tensored MinHash: compute signatures and compare documents within a tile."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripmart.llm.batches import (
    Words,
    lookup_sorted,
    hash_tuples,
    lists,
    compute_minhashes,
    counts_to_offsets,
    iter_run_bounds,
    sorted_unique,
    slice_text_batches,
)

Tile = dict[str, np.ndarray]
CANDIDATE_COLUMNS = ["largest", "doc_id", "weight", "component_id"]
_OUTPUT_BATCH_ROWS = 50_000


@dataclass(frozen=True)
class TensoredMinHash:
    """Near-duplicate criteria and the LSH scheme used to find candidate pairs.

    A signature has ``half_keys`` left and ``half_keys`` right half keys, each built from
    ``half_rows`` MinHash values. Every left/right pair is the key of one hash table. The defaults
    give 400 tables of six values from 120 values, where independent bands would need 2,400.

    Two documents are candidates if they collide in a table and at least ``min_equal_halves`` half
    keys match. With the defaults, the false negative rate is 1 in 20,000 at similarity 0.75 and
    1 in 800,000 at 0.8. Use ``miss_probability`` to tune the settings for another threshold.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    half_keys: int = 20
    half_rows: int = 3
    min_equal_halves: int = 5

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity is not a candidate."""
        n, p = self.half_keys, similarity**self.half_rows
        pmf = [comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        return sum(
            pmf[left] * pmf[right]
            for left in range(n + 1)
            for right in range(n + 1)
            if not left or not right or left + right < self.min_equal_halves
        )

    def sign(
        self, batches: Iterable[pa.RecordBatch], with_sets: bool
    ) -> Iterator[pa.RecordBatch]:
        """Compute the distinct shingle count and half keys of each text.

        ``content`` holds the serialized shingle set if ``with_sets`` is true, otherwise its digest.
        """
        for batch in slice_text_batches(batches):
            words = Words.of(pc.ascii_lower(batch["text"]))
            shingles, counts = words.windows(self.shingle_words, keep_short=True)
            shingle_sets = [
                sorted_unique(part)
                for part in np.split(shingles, counts_to_offsets(counts)[1:-1])
            ]
            n_halves = 2 * self.half_keys
            minhashes = compute_minhashes(
                shingles, counts[counts > 0], n_halves * self.half_rows
            )
            half_indices = np.arange(n_halves, dtype=np.uint64)
            halves = hash_tuples(
                [half_indices, *np.split(minhashes, self.half_rows, axis=1)]
            )
            encode = np.ndarray.tobytes if with_sets else xxhash.xxh3_128_digest
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "halves": lists(
                        halves.ravel().view(np.int64), (counts > 0) * n_halves
                    ),
                    "content": pa.array(map(encode, shingle_sets), pa.binary()),
                }
            )

    def link(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidates by exact Jaccard similarity and emit a spanning forest per tile."""
        edges = (
            edge for tile in _iter_tiles(batches) for edge in self._spanning_links(tile)
        )
        return _to_record_batches(edges, ["doc_id", "component_id"])

    def shortlist(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Filter each tile to the members of its cross-component candidate pairs.

        A pair that collides in multiple tables is counted only in the first.
        """
        members = (
            member for tile in _iter_tiles(batches) for member in self._involved(tile)
        )
        return _to_record_batches(members, CANDIDATE_COLUMNS)

    def _candidates(
        self, tile: Tile, labels: np.ndarray, idx: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidates for row ``idx`` among subsequent rows in other components.

        Return their indices and the first table in which each one collides with that row.
        """
        sizes, halves = tile["n_shingles"], tile["halves"]
        tail = slice(idx + 1, None)
        smaller = np.minimum(sizes[tail], sizes[idx])
        larger = np.maximum(sizes[tail], sizes[idx])
        passes_size_filter = 100 * smaller >= self.threshold_percent * larger
        indices = (
            np.flatnonzero(passes_size_filter & (labels[tail] != labels[idx])) + idx + 1
        )
        if not len(indices):
            return indices, indices
        matches = halves[indices] == halves[idx]
        left = matches[:, : self.half_keys]
        right = matches[:, self.half_keys :]
        is_candidate = (
            left.any(1) & right.any(1) & (matches.sum(1) >= self.min_equal_halves)
        )
        return indices[is_candidate], left[is_candidate].argmax(
            1
        ) * self.half_keys + right[is_candidate].argmax(1)

    def _spanning_links(self, tile: Tile) -> Iterator[tuple[int, int]]:
        sizes = tile["n_shingles"]
        labels = tile["component_id"].copy()
        for idx in range(len(labels) - 1):
            candidates, _ = self._candidates(tile, labels, idx)
            if not len(candidates):
                continue
            shingles = np.frombuffer(tile["content"][idx], np.uint64)
            candidate_shingles = np.frombuffer(
                b"".join(tile["content"][candidates]), np.uint64
            )
            overlap = np.diff(
                counts_to_offsets(lookup_sorted(shingles, candidate_shingles) >= 0)[
                    counts_to_offsets(sizes[candidates])
                ]
            )
            is_similar = 100 * overlap >= self.threshold_percent * (
                len(shingles) + sizes[candidates] - overlap
            )
            labels_to_merge = np.append(labels[candidates[is_similar]], labels[idx])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        changed = labels != tile["component_id"]
        yield from set(
            zip(tile["component_id"][changed].tolist(), labels[changed].tolist())
        )

    def _involved(self, tile: Tile) -> Iterator[tuple]:
        # Sort the largest component last so the loop can skip it: no candidates follow its rows.
        _, groups, sizes = np.unique(
            tile["component_id"], return_inverse=True, return_counts=True
        )
        order = np.argsort(groups == sizes.argmax(), kind="stable")
        tile = {name: column[order] for name, column in tile.items()}
        has_candidate = np.zeros(len(order), bool)
        for idx in range(len(order) - sizes.max()):
            candidates, first_tables = self._candidates(tile, tile["component_id"], idx)
            candidates = candidates[first_tables == tile["table"][idx]]
            has_candidate[candidates] = True
            has_candidate[idx] |= len(candidates) > 0
        return zip(*(tile[name][has_candidate].tolist() for name in CANDIDATE_COLUMNS))


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Tile]:
    """Yield a dict of column arrays per tile. Input rows must be sorted by ``tile``."""
    pending = None
    for batch in filter(len, batches):
        columns = {
            name: (
                column.flatten().to_numpy().reshape(len(batch), -1)
                if name == "halves"
                else column.to_numpy(zero_copy_only=False)
            )
            for name, column in zip(batch.schema.names, batch.columns)
        }
        for start, stop in iter_run_bounds(columns["tile"]):
            tile = {name: column[start:stop] for name, column in columns.items()}
            if pending and pending["tile"][0] == tile["tile"][0]:
                tile = {
                    name: np.concatenate([pending[name], tile[name]]) for name in tile
                }
            elif pending:
                yield pending
            pending = tile
    if pending:
        yield pending


def _to_record_batches(
    rows: Iterable[tuple], names: list[str]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _OUTPUT_BATCH_ROWS):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*chunk)], names
        )
