"""Cluster near-duplicate documents with tensored MinHash LSH.

1. Deduplicate documents with identical shingle sets, using the smallest id as the representative.
2. Build hash table keys from pairs of half keys. A half key unique to one document cannot cause a
   collision, so most documents skip key generation entirely.
3. Assign each colliding document to the one bucket leader it collides with most often, and verify
   those candidates by exact Jaccard similarity. This resolves even a very large cluster of
   near-duplicates in linear time.
4. Find and verify the remaining candidates in buckets that still span multiple components. No edge
   proposed by the tables is lost, and no bucket is truncated.

Documents are compared in tiles of bounded size. Each tile emits a spanning forest instead of all
matching pairs.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    length,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tripmart.llm.components import connected_components
from tripmart.llm.frames import (
    join_on_doc_id,
    index_range,
    let,
    deduplicate_by_id,
    materialize,
    stores_result,
    select_texts,
)
from tripmart.llm.minhash import CANDIDATE_COLUMNS, TensoredMinHash

BLOCK_DOCUMENTS = 1000
# For block sizing, a document's weight increases by one per this many shingles.
_SHINGLES_PER_DOCUMENT = 2000
_SHINGLE_BYTES = 8
_SIGNATURE = "doc_id long, n_shingles long, halves array<long>, content binary"
_LINK = "doc_id long, component_id long"


def find_near_duplicates(
    docs: DataFrame,
    scheme: TensoredMinHash = TensoredMinHash(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Each document is represented by its set of word shingles after ASCII lowercasing; a text shorter
    than a shingle forms a single shingle. Documents are connected when their Jaccard similarity is
    at or above the threshold. ``component_id`` is the smallest id in the connected component, and
    that document is kept. ``block_documents`` bounds the work per task without affecting results.

    Texts that are null or contain no words have an empty set, match nothing and are kept. Long
    texts are not truncated. Rows with a null id are dropped and the rest are deduplicated by id
    (see ``deduplicate_by_id``). Empty input produces an empty result.
    """
    return _find_duplicate_components(deduplicate_by_id(docs), scheme, block_documents)


def drop_near_duplicates(
    docs: DataFrame, scheme: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _find_duplicate_components(docs, scheme, BLOCK_DOCUMENTS)
        .filter(~col("kept"))
        .select("doc_id")
    )
    return join_on_doc_id(docs, duplicate_ids, "left_anti")


@stores_result
def _find_duplicate_components(
    docs: DataFrame, scheme: TensoredMinHash, block_documents: int
) -> DataFrame:
    texts = select_texts(docs)
    signatures = materialize(
        texts.mapInArrow(partial(scheme.sign, with_sets=False), _SIGNATURE)
    )
    representatives = materialize(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("content")
        .agg(F.min("doc_id").alias("first"))
    )
    deduplicated = signatures.join(
        representatives.select(col("first").alias("doc_id")), "doc_id", "left_semi"
    )
    members = _find_bucket_members(deduplicated, scheme)

    colliding_texts = join_on_doc_id(
        texts, materialize(members.select("doc_id").distinct()), "left_semi"
    )
    shingle_sets = materialize(
        colliding_texts.mapInArrow(partial(scheme.sign, with_sets=True), _SIGNATURE)
    )

    def verify_candidates(tiles: DataFrame) -> DataFrame:
        return _map_tiles(tiles.join(shingle_sets, "doc_id"), scheme.link, _LINK)

    labels = connected_components(
        verify_candidates(_build_leader_tiles(members, block_documents))
    )
    candidates = _find_candidates(
        _with_component_ids(members, labels), shingle_sets, scheme, block_documents
    )
    if not candidates.isEmpty():
        tiles = _bucket_tiles(
            candidates, _find_multi_component_buckets(candidates, block_documents)
        )
        labels = connected_components(labels.union(verify_candidates(tiles)))

    return (
        signatures.join(representatives, "content", "left")
        .withColumn("first", coalesce("first", "doc_id"))
        .join(labels.withColumnRenamed("doc_id", "first"), "first", "left")
        .select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "first").alias("component_id"),
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def _find_bucket_members(signatures: DataFrame, scheme: TensoredMinHash) -> DataFrame:
    """Return the members of multi-document buckets, with each bucket's leader (smallest id)."""
    weight = 1 + floor(col("n_shingles") / _SHINGLES_PER_DOCUMENT)
    halves = signatures.select(
        "doc_id", weight.alias("weight"), posexplode("halves").alias("number", "half")
    )
    shared_halves = materialize(halves.groupBy("half").count().filter(col("count") > 1))
    is_left = col("number") < scheme.half_keys
    half_key = struct("number", "half")
    table_id = (
        col("left.number") * scheme.half_keys + col("right.number") % scheme.half_keys
    )
    bucket_keys = (
        materialize(
            halves.join(shared_halves, "half", "left_semi")
            .groupBy("doc_id", "weight")
            .agg(
                collect_list(when(is_left, half_key)).alias("lefts"),
                collect_list(when(~is_left, half_key)).alias("rights"),
            )
            .filter(size("lefts") + size("rights") >= scheme.min_equal_halves)
        )
        .withColumn("left", explode("lefts"))
        .withColumn("right", explode("rights"))
        .select(
            "doc_id",
            "weight",
            xxhash64("left.half", "right.half").alias("bucket"),
            table_id.alias("table"),
        )
    )
    leaders = materialize(
        bucket_keys.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    return materialize(bucket_keys.join(leaders.drop("members"), "bucket"))


def _build_leader_tiles(members: DataFrame, block_documents: int) -> DataFrame:
    """Group documents by most frequent leader, split into blocks and add the leader to each."""
    assignments = materialize(
        members.filter(col("doc_id") != col("leader"))
        .groupBy("doc_id", "weight", "leader")
        .count()
        .groupBy("doc_id", "weight")
        .agg(max_by("leader", struct("count", -col("leader"))).alias("leader"))
    )
    leaders = materialize(
        assignments.groupBy("leader").agg(
            ceil(F.sum("weight") / block_documents).alias("blocks")
        )
    )
    member_blocks = assignments.join(leaders, "leader").select(
        "leader", _block_id("blocks"), "doc_id"
    )
    leader_blocks = leaders.select(
        "leader", explode(index_range(col("blocks"))), "leader"
    )
    return (
        member_blocks.toDF("leader", "block", "doc_id")
        .union(leader_blocks)
        .select(xxhash64("leader", "block").alias("tile"), "doc_id")
        .withColumn("component_id", col("doc_id"))
    )


def _find_candidates(
    members: DataFrame,
    shingle_sets: DataFrame,
    scheme: TensoredMinHash,
    block_documents: int,
) -> DataFrame:
    """Use signatures to find documents with a candidate in another component, and rebucket them.

    A large cluster and the documents just below its similarity threshold collide in hundreds of
    tables. Buckets with the same largest component are therefore merged, so each shingle set is
    shuffled to the merged bucket only once.
    """
    buckets = _find_multi_component_buckets(members, block_documents)
    oversized_buckets = buckets.filter(col("stray_blocks") > 1)
    if not oversized_buckets.isEmpty():
        members = _prune_oversized_buckets(
            members, oversized_buckets, shingle_sets, scheme
        )
        buckets = _find_multi_component_buckets(members, block_documents)
    truncated_halves = transform(
        "halves", lambda half: shiftright(half, 32).cast("int")
    )
    signatures = shingle_sets.select(
        "doc_id", "n_shingles", truncated_halves.alias("halves")
    )
    tiles = _bucket_tiles(members.drop("leader"), buckets).join(signatures, "doc_id")
    schema = ", ".join(f"{name} long" for name in CANDIDATE_COLUMNS)
    candidates = _map_tiles(tiles, scheme.shortlist, schema)
    return materialize(candidates.withColumnRenamed("largest", "bucket").distinct())


def _prune_oversized_buckets(
    members: DataFrame,
    crowded: DataFrame,
    shingle_sets: DataFrame,
    scheme: TensoredMinHash,
) -> DataFrame:
    """Remove members of oversized buckets that cannot match any other document in those buckets.

    Shared boilerplate puts many dissimilar documents in one bucket, and comparing them takes
    quadratic time. Documents with too many unique shingles cannot reach the similarity threshold.
    """
    oversized_members = materialize(members.join(crowded, "bucket", "left_semi"))
    byte_positions = sequence(lit(1), length("content"), lit(_SHINGLE_BYTES))
    shingles = let(
        "content",
        lambda raw: transform(
            byte_positions, lambda pos: substring(raw, pos, _SHINGLE_BYTES)
        ),
    )
    unmatchable_docs = (
        shingle_sets.join(
            oversized_members.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        .select("doc_id", "n_shingles", explode(shingles).alias("shingle"))
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            *(F.min(c).alias(c) for c in ("doc_id", "n_shingles")),
        )
        .filter(col("holders") == 1)
        .groupBy("doc_id", "n_shingles")
        .count()
        .filter(
            100 * col("count") > (100 - scheme.threshold_percent) * col("n_shingles")
        )
    )
    other_members = members.join(crowded, "bucket", "left_anti")
    return materialize(
        other_members.unionByName(
            oversized_members.join(unmatchable_docs, "doc_id", "left_anti")
        )
    )


def _find_multi_component_buckets(
    members: DataFrame, block_documents: int
) -> DataFrame:
    """Return multi-component buckets with their ``largest`` component and block counts.

    ``blocks`` covers all members; ``stray_blocks`` covers those outside the largest component.
    """
    return materialize(
        members.groupBy("bucket", "component_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            max_by("component_id", struct("weight", "component_id")).alias("largest"),
            ceil(F.sum("weight") / block_documents).alias("blocks"),
            ceil((F.sum("weight") - F.max("weight")) / block_documents).alias(
                "stray_blocks"
            ),
        )
        .filter(col("stray_blocks") > 0)
    )


def _bucket_tiles(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Split each bucket into tiles so that every cross-component pair shares a tile.

    At least one document in each such pair is outside the largest component. A tile combines a
    block of those documents with a block of all members, so blocks of the largest component are
    never compared with each other.
    """
    column_tiles = transform(
        index_range(col("stray_blocks")),
        lambda row: xxhash64("bucket", row, _block_id("blocks")),
    )
    row_tiles = transform(
        index_range(col("blocks")),
        lambda column: xxhash64("bucket", _block_id("stray_blocks"), column),
    )
    is_outside_largest = col("component_id") != col("largest")
    tile_ids = when(is_outside_largest, array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    tiled = members.join(buckets, "bucket").withColumn("tile", explode(tile_ids))
    return tiled.drop("bucket", "blocks", "stray_blocks")


def _block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(n_blocks_col))


def _with_component_ids(rows: DataFrame, labels: DataFrame) -> DataFrame:
    joined = rows.join(labels, "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _map_tiles(rows: DataFrame, func: Callable, schema: str) -> DataFrame:
    return (
        rows.repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(func, schema)
    )
