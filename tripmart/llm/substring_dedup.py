"""Cross-document substring deduplication using relative Lempel-Ziv (RLZ) parsing.

A document's reference is all documents with smaller ids. That is far too large for one index, so
it is partitioned into blocks by content. The *anchor* of a window of words is its minimizer (the
short n-gram with the smallest hash), and consecutive windows with the same anchor form a *passage*.
Identical windows have identical anchors, so an anchor's block contains every possible match for
its passages and no other block needs searching. Passages with a unique anchor are never shuffled.

Parsing is greedy: the block's index gives the earliest occurrence of the next window, and the
factor is extended while the words match. Greedy factors alone would miss a duplicate that crosses
the end of a factor, so parsing resumes at the first window that crosses that boundary.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from tripmart.llm.batches import (
    Words,
    hash_tuples,
    lists,
    counts_to_offsets,
    positions_within_runs,
    concat_ranges,
    run_start_mask,
    slice_text_batches,
)
from tripmart.llm.frames import (
    join_on_doc_id,
    let,
    deduplicate_by_id,
    materialize,
    stores_result,
    select_texts,
)
from tripmart.llm.spans import merge_spans, empty_spans, total_span_length, remove_spans
from tripmart.llm.words import WHITESPACE_PATTERN, WORD_PATTERN, null_to_empty

MIN_WORDS = 13
BLOCK_PASSAGES = 20_000

_PASSAGE_SCHEMA = "anchor long, salt long, doc_id long, start long, text string"
_FACTOR_SCHEMA = "doc_id long, start long, stop long, source_id long, source_start long"


def dedup_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS, block_passages: int = BLOCK_PASSAGES
) -> DataFrame:
    """Remove every run of ``min_words`` words that also occurs in a document with a smaller id.

    Returns, for every document, ``doc_id``, the remaining ``text``, ``n_words`` before removal,
    ``n_removed``, and ``removed``: word spans from ``start`` to ``stop`` (exclusive). Words must
    match exactly, but whitespace between them is ignored. Remaining words keep their trailing
    whitespace. Duplicates within a single document are kept. Matching runs on the original input,
    not the deduplicated text. ``block_passages`` bounds task memory and does not affect the result.

    Null, empty and short texts pass through unchanged, and long texts are not truncated. Rows with
    a null id are dropped and the rest are deduplicated (see ``deduplicate_by_id``). Empty input
    returns no rows.
    """
    docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    spans = materialize(
        factorize(docs, min_words, block_passages)
        .groupBy("doc_id")
        .agg(merge_spans(collect_list(struct("start", "stop"))).alias("removed"))
    )
    removed = coalesce("removed", empty_spans())

    def remove_duplicate_spans(words_with_whitespace: Column) -> Column:
        remaining = concat_ws("", remove_spans(words_with_whitespace, removed))
        return struct(
            when(size(removed) > 0, remaining).otherwise(col("text")).alias("text"),
            size(words_with_whitespace).cast("long").alias("n_words"),
        )

    words_with_whitespace = regexp_extract_all(
        null_to_empty("text"), lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    return join_on_doc_id(docs, spans).select(
        "doc_id",
        inline(array(let(words_with_whitespace, remove_duplicate_spans))),
        total_span_length(removed).alias("n_removed"),
        removed.alias("removed"),
    )


@stores_result
def factorize(
    docs: DataFrame, min_words: int = MIN_WORDS, block_passages: int = BLOCK_PASSAGES
) -> DataFrame:
    """Return the RLZ factors of at least ``min_words`` words. Document ids must be unique.

    The words of ``doc_id`` from ``start`` to ``stop`` (exclusive) match those of the earlier
    document ``source_id`` starting at ``source_start``. Factors may overlap.
    """
    if min_words < 1:
        raise ValueError(f"A factor has at least one word, not {min_words}")
    parser = _FactorParser(min_words)
    texts = select_texts(docs)
    fingerprints = materialize(
        texts.withColumn("digest", unhex(sha2("text", 256)))
        .mapInArrow(
            parser.outline,
            "doc_id long, digest binary, n_words long, anchors array<long>",
        )
        .filter(col("n_words") >= min_words)
    )
    exact_duplicates = materialize(_find_exact_duplicate_factors(fingerprints))
    originals = join_on_doc_id(
        fingerprints, exact_duplicates.select("doc_id"), "left_anti"
    )
    candidates = materialize(_find_shared_passages(originals, block_passages))
    counts_by_skew = dict(
        candidates.groupBy("crowded").agg(F.sum(size("numbers"))).collect()
    )

    def extract_passages(skewed: bool) -> DataFrame:
        selected = join_on_doc_id(
            texts, candidates.filter(col("crowded") == skewed), "inner"
        )
        return selected.mapInArrow(
            parser.windows if skewed else parser.passages, _PASSAGE_SCHEMA
        )

    passages = extract_passages(skewed=False)
    if counts_by_skew.get(True):
        passages = passages.union(
            _replicate_earliest_across_salts(materialize(extract_passages(skewed=True)))
        )
    n_rows = counts_by_skew.get(False, 0) + counts_by_skew.get(True, 0) * parser.reach
    block = pmod(xxhash64("anchor", "salt"), lit(max(1, ceil(n_rows / block_passages))))
    blocks = passages.select(block.alias("block"), "doc_id", "start", "text").groupBy(
        "block"
    )
    return exact_duplicates.union(
        blocks.applyInArrow(lambda rows: parser.parse(rows), _FACTOR_SCHEMA)
    )


def _find_exact_duplicate_factors(fingerprints: DataFrame) -> DataFrame:
    """Return one whole-document factor for each exact duplicate of an earlier text.

    These documents add nothing to the reference, so they can be excluded from parsing.
    """
    duplicate_groups = materialize(
        fingerprints.groupBy("digest")
        .agg(F.min("doc_id").alias("source_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    zero = lit(0).cast("long")
    return (
        fingerprints.join(duplicate_groups, "digest")
        .filter(col("doc_id") > col("source_id"))
        .select("doc_id", zero, "n_words", "source_id", zero)
        .toDF("doc_id", "start", "stop", "source_id", "source_start")
    )


def _find_shared_passages(fingerprints: DataFrame, block_passages: int) -> DataFrame:
    """Return, per document, the indices (``numbers``) of passages whose anchor is not unique.

    An anchor with more passages than fit in a block is a skewed key. It is flagged as ``crowded``,
    with its salting factor in ``salts``.
    """
    anchors = fingerprints.select(
        "doc_id", posexplode("anchors").alias("number", "anchor")
    )
    shared_anchors = materialize(
        anchors.groupBy("anchor")
        .count()
        .filter(col("count") > 1)
        .select("anchor", F.ceil(col("count") / block_passages).alias("salts"))
    )
    return (
        anchors.join(shared_anchors, "anchor")
        .groupBy("doc_id", (col("salts") > 1).alias("crowded"))
        .agg(collect_list("number").alias("numbers"), F.max("salts").alias("salts"))
    )


def _replicate_earliest_across_salts(windows: DataFrame) -> DataFrame:
    """Replicate each window's earliest occurrence to every block containing a later one."""
    first = F.min(struct("doc_id", "start"))
    earliest = (
        windows.groupBy("anchor", "text")
        .agg(first.alias("first"), collect_set("salt").alias("salts"))
        .filter(size("salts") > 1)
    )
    return windows.union(earliest.select("anchor", explode("salts"), "first.*", "text"))


@dataclass(frozen=True)
class _FactorParser:
    """Executor-side logic for finding factors of at least ``width`` words."""

    width: int

    @property
    def reach(self) -> int:
        """Number of candidate anchor n-grams per window; also the maximum windows per passage."""
        return self.width - ceil(self.width / 3) + 1

    def outline(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's fingerprint: its digest, word count and passage anchors."""
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"])
            row_idx, _, _, anchors = self._cut(words)
            doc_anchors = lists(
                anchors.view(np.int64), np.bincount(row_idx, minlength=len(batch))
            )
            yield pa.record_batch(
                [batch["doc_id"], batch["digest"], pa.array(words.counts), doc_anchors],
                ["doc_id", "digest", "n_words", "anchors"],
            )

    def passages(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one unsalted row per candidate passage, including its text."""
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"])
            row_idx, starts, counts, anchors = self._wanted(batch, words)
            yield self._spell(
                batch, words, row_idx, starts, counts, anchors, np.zeros_like(starts)
            )

    def windows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one salted row per candidate window, using the full window hash as its anchor."""
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"])
            row_idx, starts, counts, _ = self._wanted(batch, words)
            row_idx = np.repeat(row_idx, counts)
            starts = concat_ranges(starts, counts)
            hashes, windows_per_doc = words.windows(self.width)
            anchors = hashes[counts_to_offsets(windows_per_doc)[row_idx] + starts]
            # Salt by position too, so even the windows of one long text are spread across blocks.
            salt_keys = batch["doc_id"].to_numpy()[row_idx], starts
            n_salts = batch["salts"].to_numpy()[row_idx] * self.reach
            salts = (
                hash_tuples(key.view(np.uint64) for key in salt_keys).view(np.int64)
                % n_salts
            )
            yield self._spell(
                batch, words, row_idx, starts, np.ones_like(starts), anchors, salts
            )

    def parse(self, block: pa.Table) -> pa.Table:
        """Factorize a block's passages in lockstep against its passages from earlier documents."""
        block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        words = Words.of(block["text"].combine_chunks())
        doc_ids = np.repeat(block["doc_id"].to_numpy(), words.counts)
        positions = concat_ranges(block["start"].to_numpy(), words.counts)
        remaining = np.repeat(words.starts + words.counts, words.counts) - np.arange(
            len(positions)
        )
        earliest = self._index(words)

        factors, cursors = [], words.starts
        while len(cursors):
            sources = earliest[cursors]
            is_earlier = doc_ids[sources] < doc_ids[cursors]
            limits = np.minimum(remaining[cursors], remaining[sources]) * is_earlier
            lengths = _match_lengths(words.codes, cursors, sources, limits)
            is_match = lengths >= self.width
            factors.append(np.stack([cursors, sources, lengths])[:, is_match])
            steps = np.where(is_match, lengths - self.width + 1, 1)
            cursors = (cursors + steps)[remaining[cursors] - steps >= self.width]

        targets, sources, lengths = np.concatenate(factors, axis=1)
        return pa.table(
            {
                "doc_id": doc_ids[targets],
                "start": positions[targets],
                "stop": positions[targets] + lengths,
                "source_id": doc_ids[sources],
                "source_start": positions[sources],
            }
        )

    def _index(self, words: Words) -> np.ndarray:
        """Map each window's start position to the start of the first window with the same hash."""
        hashes, counts = words.windows(self.width)
        window_starts = concat_ranges(words.starts, counts)
        _, first_idx, inverse_idx = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        earliest = np.zeros(len(words.codes), np.int64)
        earliest[window_starts] = window_starts[first_idx[inverse_idx]]
        return earliest

    def _cut(self, words: Words) -> tuple[np.ndarray, ...]:
        """Split texts into passages; return each one's row, start word, window count and anchor."""
        ngram_hashes, n_ngrams = words.windows(self.width - self.reach + 1)
        n_windows = np.maximum(words.counts - self.width + 1, 0)
        first_ngram_idx = concat_ranges(counts_to_offsets(n_ngrams)[:-1], n_windows)
        min_hashes = ngram_hashes.copy()
        for shift in range(1, self.reach):
            np.minimum(
                min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift]
            )
        anchors = min_hashes[first_ngram_idx]
        row_idx = np.repeat(np.arange(len(n_windows)), n_windows)
        run_positions = positions_within_runs(
            run_start_mask(anchors) | run_start_mask(row_idx)
        )
        offsets = np.flatnonzero(run_positions % self.reach == 0)
        starts = offsets - counts_to_offsets(n_windows)[row_idx[offsets]]
        return (
            row_idx[offsets],
            starts,
            np.diff(offsets, append=len(anchors)),
            anchors[offsets],
        )

    def _wanted(self, batch: pa.RecordBatch, words: Words) -> list[np.ndarray]:
        passages = self._cut(words)
        doc_offsets = np.searchsorted(passages[0], np.arange(len(batch)))
        indices = batch["numbers"]
        selected = (
            np.repeat(doc_offsets, indices.value_lengths())
            + indices.flatten().to_numpy()
        )
        return [column[selected] for column in passages]

    def _spell(
        self, batch: pa.RecordBatch, words: Words, *passages: np.ndarray
    ) -> pa.RecordBatch:
        row_idx, starts, n_windows, anchors, salts = passages
        return pa.record_batch(
            {
                "anchor": anchors.view(np.int64),
                "salt": salts,
                "doc_id": batch["doc_id"].take(row_idx),
                "start": starts,
                "text": words.joined(
                    words.starts[row_idx] + starts, n_windows + self.width - 1
                ),
            }
        )


def _match_lengths(
    codes: np.ndarray, targets: np.ndarray, sources: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length in words of each target/source pair, capped at its limit."""
    lengths = np.zeros(len(targets), np.int64)
    active = np.flatnonzero(limits > 0)
    while len(active):
        offsets = lengths[active]
        active = active[
            codes[targets[active] + offsets] == codes[sources[active] + offsets]
        ]
        lengths[active] += 1
        active = active[lengths[active] < limits[active]]
    return lengths
