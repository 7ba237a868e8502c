"""Pack document pieces into as few fixed-size training sequences as possible.

Only the histogram of piece lengths is collected to the driver, and its row count is bounded by the
sequence capacity. The resulting plan lists which lengths share a sequence and how often. Each
piece's placement is then computed from its rank among pieces of the same length.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tripmart.llm.batches import counts_to_offsets
from tripmart.llm.frames import materialize, with_prefix_sums
from tripmart.llm.packing_plan import Plan, plan_packing

# Approximate maximum rows per bucket when ranking pieces of the same length.
_BUCKET_ROWS = 1_000_000
_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, preserving other columns.

    Sequences are numbered from 0 and hold at most ``capacity`` tokens, without gaps. Duplicate rows
    are packed as separate pieces, and empty input produces an empty result. Existing
    ``sequence_id`` and ``offset`` columns are overwritten. Raises ``ValueError`` if a ``length`` is
    null or outside ``[1, capacity]``. Placements are deterministic per ``doc_id`` and ``piece``.
    """
    pieces = materialize(pieces.drop(*_PLACEMENT_COLUMNS))
    is_valid_length = col("length").between(1, capacity)
    counts = dict(
        pieces.groupBy(when(is_valid_length, col("length"))).count().collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    histogram = np.array([counts.get(length, 0) for length in range(capacity + 1)])
    slots = pieces.sparkSession.sparkContext.broadcast(
        _build_slots(plan_packing(histogram))
    )
    length_offsets = counts_to_offsets(histogram)

    def assign_placements(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_pieces, first_sequences, slot_offsets = slots.value
        for batch in batches:
            piece_idx = (
                length_offsets[batch["length"].to_numpy()] + batch["rank"].to_numpy()
            )
            slot_idx = np.searchsorted(first_pieces, piece_idx, "right") - 1
            sequence_ids = (
                first_sequences[slot_idx] + piece_idx - first_pieces[slot_idx]
            )
            yield pa.record_batch(
                [batch["row"], sequence_ids, slot_offsets[slot_idx]],
                ["row", *_PLACEMENT_COLUMNS],
            )

    # Salt frequent lengths across more buckets to avoid skewed tasks.
    rows_per_bucket = min(_BUCKET_ROWS, max(1, histogram.sum() // capacity))
    n_buckets = lit((histogram // rows_per_bucket + 1).tolist())[
        col("length").cast("int")
    ]
    bucket = pmod(xxhash64("doc_id", "piece"), n_buckets)
    bucketed = pieces.select(struct("*").alias("row"), "length", bucket.alias("lane"))
    order_cols = ["row.doc_id", "row.piece"]
    ranked = with_prefix_sums(
        bucketed, {"rank": lit(1)}, ["length"], "lane", order_cols
    )
    schema = (
        StructType()
        .add("row", pieces.schema)
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return ranked.mapInArrow(assign_placements, schema).select(
        "row.*", *_PLACEMENT_COLUMNS
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            ids.alias("ids"),
        )
    )


def _build_slots(plan: Plan) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each slot's first piece index, first sequence id and offset, sorted by piece length.

    A slot is one position in a pattern. It maps consecutive pieces to the consecutive sequences
    that use that pattern.
    """
    slots, first_sequence = [], 0
    for pattern, n_sequences in sorted(plan.items()):
        pattern_slots = zip(pattern, counts_to_offsets(pattern).tolist())
        slots += [
            (length, first_sequence, offset, n_sequences)
            for length, offset in pattern_slots
        ]
        first_sequence += n_sequences
    _, first_sequences, slot_offsets, n_sequences = (
        np.array(sorted(slots), np.int64).reshape(-1, 4).T
    )
    return counts_to_offsets(n_sequences)[:-1], first_sequences, slot_offsets
