"""Queries that run the corpus operators with production settings on a data directory's tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, crc32, sha2

from tripmart.llm.licenses import scan_licenses
from tripmart.llm.line_dedup import dedup_lines
from tripmart.llm.mixing import assign_cyclic_weights, plan_mix
from tripmart.llm.near_duplicates import find_near_duplicates
from tripmart.llm.packing import pack_pieces
from tripmart.llm.quality import evaluate_quality
from tripmart.llm.substring_dedup import dedup_substrings
from tripmart.llm.tokens import tokenize_into_pieces
from tripmart.llm.top_k import quantize, top_k_search
from tripmart.llm.toxicity import train_chain
from tripmart.llm.url_filters import ALLOW, BLOCK, evaluate_urls, build_rule_table
from tripmart.llm.words import words
from tripmart.sources.tables import table_path

# Each rule matches a host and a path prefix.
URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)

VECTOR_SCALE = 64
NEIGHBOURS = 20
# Vectors whose id is a multiple of this value are used as query vectors.
QUERY_EVERY = 20

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents for packing; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    return evaluate_urls(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top-k embeddings by inner product for each query vector."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return top_k_search(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and mark the first of each cluster as kept."""
    return find_near_duplicates(read_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules and its source's failure rate."""
    return evaluate_quality(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rules_failed",
        "host",
        "host_failure_rate",
        "host_blocked",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier chain on the labels (spam, then toxicity) and score every document."""
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (1 - col("quality")).alias("spam"), "toxic"
    )
    return (
        train_chain(docs, labels, ["spam", "toxic"])
        .score(docs)
        .select(
            "doc_id",
            col("scores.toxic").alias("toxic_score"),
            (col("scores.toxic") > 0.5).alias("toxic"),
            col("scores.spam").alias("spam_score"),
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return dedup_lines(read_table(spark, data_dir)).drop("removed")


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining words."""
    kept_sha256 = sha2(concat_ws(" ", words("text")), 256)
    return dedup_substrings(read_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", kept_sha256.alias("kept_sha256")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license notices in every document, and the most restrictive terms among them."""
    return scan_licenses(read_table(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack the pieces into training sequences."""
    return pack_pieces(
        training_pieces(read_table(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and count the words each document contributes."""
    docs = read_table(spark, data_dir)
    mix = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    placement_stats = mix.placements.groupBy("doc_id").agg(
        count("*").alias("copies"), F.min("shard").alias("first_shard")
    )
    return (
        mix.documents.join(placement_stats, "doc_id", "left")
        .fillna({"copies": 0})
        .withColumn("taken", col("size") * col("copies"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "copies",
            "first_shard",
        )
    )
