"""Tests that corpus queries match their reference SQL, where an equivalent exists."""

import pytest

from tests.comparing import assert_matches_sql
from tripmart.llm import queries, sql


@pytest.mark.parametrize(
    "name",
    [
        "url_verdicts",
        "nearest_vectors",
        "near_duplicate_groups",
        "deduplicated_substrings",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    result_df = getattr(queries, name)(spark, sample_dir)
    assert_matches_sql(result_df, getattr(sql, name.upper()), sample_dir)


def test_quality_metrics_match_reference_sql(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        verdicts_df.select(verdicts_df.columns[:7]), sql.TEXT_MEASURES, sample_dir
    )
