"""License notice detection using MinHash LSH over sliding windows.

Templates are grouped by size. For each group, text is scanned in windows that overlap by 50% and
are at least twice the template length, so every notice fits entirely within some window. This gives
a lower bound on their Jaccard similarity, and the band count is chosen to make a collision highly
likely even at that bound. Candidate templates are then verified by exact containment.

The scan requires no shuffle, and each window is compared only with its LSH candidates.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    sort_array,
    when,
)

from tripmart.llm.batches import (
    Words,
    lookup_sorted,
    hash_tuples,
    compute_minhashes,
    counts_to_offsets,
    concat_ranges,
    sorted_unique,
    slice_text_batches,
)
from tripmart.llm.frames import select_texts
from tripmart.llm.license_templates import STANDARD_TEMPLATES, TERMS, LicenseTemplate

# Every task holds the full template index in memory, so cap its size.
MAX_TEMPLATES = 5_000
MAX_TEMPLATE_CHARACTERS = 8 * 2**20

_SHINGLE_WORDS = 2
_BAND_ROWS = 2
_WINDOW_BATCH_SIZE = 1024
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "terms": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)
_MATCHES_SCHEMA = (
    "doc_id long, matches array<struct<"
    "license: string, terms: string, containment: double, start: long, stop: long>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    min_containment_percent: int = 80,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id``, ``licenses``, ``terms`` and ``matches`` for every document.

    Words are case-insensitive alphanumeric tokens. A template matches when one window contains at
    least ``min_containment_percent`` of its distinct word bigrams; the LSH false negative rate for
    such a window is at most ``miss_probability``. When matches mostly overlap, only the best is
    kept, ranked by matched bigram count, then containment, then template order.

    ``matches`` lists each match's ``license``, ``terms``, ``containment`` and word span
    ``[start, stop)``. ``licenses`` holds the sorted, distinct license names. ``terms`` is the most
    restrictive category matched, or null if there are no matches.

    Every input row produces an output row, including duplicates and rows with a null ID. Null and
    empty texts have no matches, long texts are not truncated, and empty input returns no rows.
    """
    if not 0 < min_containment_percent <= 100 or not 0 < miss_probability < 1:
        raise ValueError("The containment or the miss probability is out of range")
    if len(templates) > MAX_TEMPLATES or (
        sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            "There are too many templates for one scan; scan for them in parts"
        )
    for template in templates:
        if (
            template.terms not in TERMS
            or len(re.findall(r"[^\W_]+", template.text)) < 2
        ):
            raise ValueError(f"A template needs known terms and two words: {template}")

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates, min_containment_percent, miss_probability)
        for batch in slice_text_batches(batches):
            matches = pa.array(index.search(batch["text"]), pa.list_(_MATCH_TYPE))
            yield pa.record_batch([batch["doc_id"], matches], ["doc_id", "matches"])

    strictest_terms = coalesce(
        *(
            when(array_contains("matches.terms", terms), terms)
            for terms in reversed(TERMS)
        )
    )
    return (
        select_texts(docs)
        .mapInArrow(scan_partition, _MATCHES_SCHEMA)
        .select(
            "doc_id",
            sort_array(array_distinct("matches.license")).alias("licenses"),
            strictest_terms.alias("terms"),
            "matches",
        )
    )


def min_bands_required(similarity: float, miss_probability: float) -> int:
    """Return the minimum LSH band count that meets ``miss_probability`` at this similarity."""
    return ceil(log(miss_probability) / log(1 - similarity**_BAND_ROWS))


class _SizeGroup(NamedTuple):
    """LSH band index for templates with a shingle count in ``(stride / 2, stride]``."""

    stride: int
    least_needed: int
    n_bands: int
    keys: np.ndarray
    owners: np.ndarray


class TemplateIndex:
    """Per-task, in-memory index of template shingle sets and LSH band keys."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_containment_percent: int,
        miss_probability: float,
    ):
        self.templates = templates
        shingles, counts = _hash_shingles(
            pa.array([t.text for t in templates], pa.string())
        )
        self.known = sorted_unique(shingles)
        self.sets = [
            sorted_unique(part)
            for part in np.split(shingles, counts_to_offsets(counts)[1:-1])
        ]
        self.needed = [ceil(len(s) * min_containment_percent / 100) for s in self.sets]
        by_stride = defaultdict(list)
        for template_id, count in enumerate(counts.tolist()):
            by_stride[1 << (count - 1).bit_length()].append(template_id)
        self.groups = [
            self._group(*group, miss_probability) for group in by_stride.items()
        ]

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the license matches for each text."""
        shingles, counts = _hash_shingles(texts)
        text_starts = counts_to_offsets(counts)
        known_prefix_sums = counts_to_offsets(lookup_sorted(self.known, shingles) >= 0)
        matches = defaultdict(set)
        for group in self.groups:
            n_windows = -(-counts // group.stride)
            text_ids = np.repeat(np.arange(len(counts)), n_windows)
            starts = text_starts[text_ids] + group.stride * concat_ranges(
                np.zeros_like(counts), n_windows
            )
            stops = np.minimum(starts + 2 * group.stride, text_starts[text_ids + 1])
            # Skip MinHash for windows that contain too few template shingles to match.
            n_known = known_prefix_sums[stops] - known_prefix_sums[starts]
            eligible_windows = np.flatnonzero(n_known >= group.least_needed)
            for batch_start in range(0, len(eligible_windows), _WINDOW_BATCH_SIZE):
                windows = eligible_windows[
                    batch_start : batch_start + _WINDOW_BATCH_SIZE
                ]
                sizes = stops[windows] - starts[windows]
                keys = _compute_band_keys(
                    shingles[concat_ranges(starts[windows], sizes)],
                    sizes,
                    group.n_bands,
                )
                for window, window_keys in zip(windows, keys):
                    window_shingles = shingles[starts[window] : stops[window]]
                    start = starts[window] - text_starts[text_ids[window]]
                    candidates = _find_candidate_templates(group, window_keys)
                    matches[text_ids[window]].update(
                        self._verified(candidates, window_shingles, start)
                    )
        return [self._best(matches.get(text_id, ())) for text_id in range(len(texts))]

    def _group(
        self, stride: int, template_ids: list[int], miss_probability: float
    ) -> _SizeGroup:
        sets = [self.sets[template_id] for template_id in template_ids]
        sizes = np.array([len(s) for s in sets])
        min_overlap = np.take(self.needed, template_ids)
        n_bands = min_bands_required(
            (min_overlap / (2 * stride + sizes - min_overlap)).min(), miss_probability
        )
        keys = _compute_band_keys(np.concatenate(sets), sizes, n_bands).ravel()
        order = np.argsort(keys)
        key_template_ids = np.repeat(template_ids, n_bands)
        return _SizeGroup(
            stride, min_overlap.min(), n_bands, keys[order], key_template_ids[order]
        )

    def _verified(
        self, template_ids: np.ndarray, window: np.ndarray, start: int
    ) -> Iterator[tuple]:
        """Yield the ID, matched shingle count and text positions of each verified template."""
        for template_id in template_ids.tolist():
            indices = lookup_sorted(self.sets[template_id], window)
            n_matched = len(set(indices.tolist()) - {-1})
            if n_matched >= self.needed[template_id]:
                yield template_id, n_matched, tuple(
                    (np.flatnonzero(indices >= 0) + start).tolist()
                )

    def _best(self, verified_matches: Iterable[tuple]) -> list[tuple]:
        covered_positions, matches = set(), []
        for template_id, n_matched, positions in sorted(
            verified_matches,
            key=lambda match: (-match[1], len(self.sets[match[0]]), match),
        ):
            if 2 * len(covered_positions.intersection(positions)) <= len(positions):
                covered_positions.update(positions)
                name, terms, _ = self.templates[template_id]
                containment = n_matched / len(self.sets[template_id])
                matches.append(
                    (
                        name,
                        terms,
                        containment,
                        positions[0],
                        positions[-1] + _SHINGLE_WORDS,
                    )
                )
        return sorted(matches, key=lambda match: match[3:])


def _hash_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash bigrams of lowercase alphanumeric tokens, tokenizing each distinct word only once."""
    words = Words.of(texts)
    tokens = Words.of(
        pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", " ")
    )
    n_tokens = tokens.counts[words.codes]
    codes = tokens.codes[concat_ranges(tokens.starts[words.codes], n_tokens)]
    counts = np.diff(counts_to_offsets(n_tokens)[counts_to_offsets(words.counts)])
    return Words(tokens.vocabulary, codes, counts).windows(_SHINGLE_WORDS)


def _compute_band_keys(
    shingles: np.ndarray, counts: np.ndarray, n_bands: int
) -> np.ndarray:
    rows = np.split(
        compute_minhashes(shingles, counts, n_bands * _BAND_ROWS), _BAND_ROWS, axis=1
    )
    return hash_tuples([np.arange(n_bands, dtype=np.uint64), *rows])


def _find_candidate_templates(group: _SizeGroup, keys: np.ndarray) -> np.ndarray:
    """Return the IDs of templates that share at least one band key with a window."""
    starts, stops = (
        np.searchsorted(group.keys, keys, side) for side in ("left", "right")
    )
    return sorted_unique(group.owners[concat_ranges(starts, stops - starts)])
