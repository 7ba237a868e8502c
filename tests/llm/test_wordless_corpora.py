"""Tests for partitions that contain only nulls, empty strings or invalid UTF-8."""

import pytest

from tests.comparing import assert_rows_equal
from tripmart.llm.licenses import scan_licenses
from tripmart.llm.near_duplicates import find_near_duplicates
from tripmart.llm.queries import training_pieces
from tripmart.llm.substring_dedup import dedup_substrings
from tripmart.llm.toxicity import train_chain


def toxicity(docs):
    return train_chain(docs, docs.selectExpr("doc_id", "0 AS toxic"), ["toxic"]).score(
        docs
    )


@pytest.mark.parametrize(
    ("operator", "holds"),
    [
        (scan_licenses, "terms IS NULL"),
        (find_near_duplicates, "kept"),
        (dedup_substrings, "n_removed = 0"),
        (training_pieces, "length = 1 OR doc_id = 3"),
        (toxicity, "scores.toxic < 0.5"),
    ],
)
def test_null_empty_and_invalid_texts_get_default_result(spark, operator, holds):
    # The last text is deliberately invalid UTF-8.
    text_expr = "array(NULL, '', NULL, string(X'FFC328'))[id] AS text"
    docs = spark.range(4, numPartitions=4).selectExpr("id AS doc_id", text_expr)
    assert_rows_equal(
        operator(docs).selectExpr("doc_id", holds), [(n, True) for n in range(4)]
    )
