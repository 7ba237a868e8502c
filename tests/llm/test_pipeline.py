"""End-to-end tests for the corpus pipeline."""

from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import documents, replace_random_words, make_random_text
from tripmart.llm.frames import materialize


def test_each_stage_processes_previous_stage_output(spark):
    footer = f"{make_random_text(1, 6)}\n{make_random_text(2, 6)}"
    article = make_random_text(3, 200)
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, "la " * 80),
        (None, make_random_text(4, 60)),
    ]
    rows += [
        (10, f"{make_random_text(5, 60)}\n{footer}"),
        (11, f"{make_random_text(6, 60)}\n{footer}"),
    ]
    rows += [
        (12, rows[-1][1]),
        (20, article),
        (20, article),
        (21, replace_random_words(article, 0, 2)),
    ]
    rows += [
        (n, make_random_text(n, 30_000 if n == 30 else 60), None) for n in range(30, 60)
    ]
    docs = documents(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        results[name] = docs.collect()

    def get_doc_ids(stage_name):
        return sorted(row.doc_id for row in results[stage_name])

    assert get_doc_ids("quality_rules") == [10, 11, 12, 20, 21, *range(30, 60)]
    assert get_doc_ids("line_dedup") == [10, 11, 20, 21, *range(30, 60)]
    texts = {row.doc_id: row.text for row in results["line_dedup"]}
    assert texts[10].endswith(footer) and texts[11] == make_random_text(6, 60)
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])
    assert get_doc_ids("near_dedup") == [10, 11, 20, *range(30, 60)]
    copy_counts = Counter(get_doc_ids("mixing"))
    assert copy_counts[10] == copy_counts[11] == copy_counts[20] == 3
    assert max(copy_counts[n] for n in range(30, 60)) == 1
    assert (
        Counter(row.doc_id for row in results["packing"] if row.piece == 0)
        == copy_counts
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    empty_df = documents(spark, []).withColumn("n_chars", lit(0).cast("long"))
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        packed_df.columns
    )
