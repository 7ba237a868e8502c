"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the input columns, including any extra ones.

The first four stages drop rows with a null ``doc_id`` and deduplicate on ``doc_id``. Nulls in other
columns pass through, texts are never truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tripmart.llm.frames import materialize
from tripmart.llm.line_dedup import drop_repeated_lines
from tripmart.llm.mixing import assign_cyclic_weights, mix_documents
from tripmart.llm.near_duplicates import drop_near_duplicates
from tripmart.llm.packing import assemble_sequences, pack_pieces
from tripmart.llm.quality import drop_low_quality_documents
from tripmart.llm.queries import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    read_table,
    training_pieces,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (e.g. null or empty text) or have a blocked source."""
    return drop_low_quality_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents that become empty are dropped. Null and already empty texts pass through unchanged.
    """
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate group. Null and empty texts are not grouped."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its weight. Texts with no words are dropped."""
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into pieces with token ids and sequence positions.

    A null or empty text yields one piece containing only the end-of-document token.
    """
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    assemble_sequences(run(spark, args.folder)).write.parquet(args.output)


if __name__ == "__main__":
    main()
