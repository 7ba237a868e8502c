"""Executor-side Arrow batch utilities: size-based slicing, word encoding and n-gram hashing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with roughly ``target_bytes`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in iter_run_bounds(
            counts_to_offsets(sizes)[:-1] // target_bytes
        ):
            yield batch.slice(start, stop - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count pair."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, stop)`` indices of each run of equal values."""
    bounds = [*np.flatnonzero(run_start_mask(values)).tolist(), len(values)]
    return zip(bounds, bounds[1:])


def positions_within_runs(start_mask: np.ndarray) -> np.ndarray:
    """Return zero-based positions that reset wherever ``start_mask`` is true."""
    indices = np.arange(len(start_mask))
    return indices - np.maximum.accumulate(np.where(start_mask, indices, 0))


def sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def lookup_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(values.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def mix_uint64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def hash_tuples(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Compute an order-sensitive, element-wise hash across unsigned arrays of the same shape."""
    combined = np.uint64(0)
    for array in arrays:
        combined = (combined + array) * _GOLDEN_GAMMA
    return mix_uint64(combined)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def compute_minhashes(
    hashes: np.ndarray, counts: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return one MinHash signature row per set, given the flattened hashes of non-empty sets."""
    hashes = hashes.astype(np.uint32)
    starts = counts_to_offsets(counts)[:-1]
    multipliers = (
        mix_uint64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    signatures = np.empty((n_hashes, len(counts)), np.uint32)
    permuted = np.empty_like(hashes)
    for row, multiplier in zip(signatures, multipliers):
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts, out=row
        )
    return signatures.T.astype(np.uint64)


class Words(NamedTuple):
    """The words in a batch of texts, flattened and dictionary-encoded."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. Null texts produce no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        flat_tokens = tokens.flatten()
        encoded = flat_tokens.dictionary_encode()
        is_word = pc.binary_length(flat_tokens).to_numpy() > 0
        offsets = counts_to_offsets(is_word)[
            counts_to_offsets(tokens.value_lengths().to_numpy())
        ]
        return cls(
            encoded.dictionary, encoded.indices.to_numpy()[is_word], np.diff(offsets)
        )

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each text in ``codes``."""
        return counts_to_offsets(self.counts)[:-1]

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams of ``width`` words and the n-gram count per text.

        With ``keep_short``, a text with 1 to ``width`` - 1 words yields one n-gram of all its words.
        """
        padded_starts = counts_to_offsets(self.counts + width - 1)
        padded = np.zeros(padded_starts[-1] + width - 1, np.uint64)
        padded[concat_ranges(padded_starts[:-1], self.counts)] = hash_strings(
            self.vocabulary
        )[self.codes]
        hashes = hash_tuples(
            padded[shift : shift + padded_starts[-1]] for shift in range(width)
        )
        counts = np.maximum(
            self.counts - width + 1, (self.counts > 0) * int(keep_short)
        )
        return hashes[concat_ranges(padded_starts[:-1], counts)], counts

    def joined(self, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Decode the given word spans into space-separated strings."""
        words = self.vocabulary.cast(pa.string()).take(
            self.codes[concat_ranges(starts, counts)]
        )
        return pc.binary_join(lists(words, counts), " ")
