"""Compare distributed order statistics with a reference that sorts each group in memory."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.comparing import assert_rows_equal
from tripmart.operators import order_statistics as stats
from tripmart.operators.literals import literal_table

QUANTILE_SPANS = {
    "least": stats.percentile(0),
    "median": stats.MEDIAN,
    "p90": stats.percentile(0.9),
    "most": stats.percentile(1),
    "trimmed": stats.trimmed_mean(10),
}

values = st.one_of(
    st.sampled_from([-250.0, -1.0, -0.0, 0.0, 1e-9, 1.0, 3.5, 3.5001, 4000.0]),
    st.integers(-500, 500).map(lambda n: n / 8),
)
keys = st.sampled_from(["a", "a", "a", "b", None])

SINGLE_BUCKET_ROWS = [("a", 10 + n * 1e-7) for n in range(101)]
SKEWED_ROWS = [("a", 7.0)] * 90 + [("a", float(n)) for n in range(20)] + [("b", None)]


def sorted_groups(rows):
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    return {key: sorted(group) for key, group in groups.items()}


@pytest.mark.parametrize(
    "statistics", [stats.discrete_statistics, stats.continuous_statistics]
)
@given(rows=st.lists(st.tuples(keys, st.none() | values), min_size=20, max_size=120))
@example(rows=SINGLE_BUCKET_ROWS)
@example(rows=SKEWED_ROWS)
@example(rows=[("a", 1.0), ("b", 1.0), ("b", 900.0)])
@example(rows=[])
def test_order_statistics_match_in_memory_reference(spark, statistics, rows):
    expected = []
    for key, group in sorted_groups(rows).items():
        trim_count = len(group) // 10
        trimmed_mean = float(np.mean(group[trim_count : len(group) - trim_count]))
        expected.append(
            (
                key,
                len(group),
                *np.quantile(group, [0, 0.5, 0.9, 1]).tolist(),
                trimmed_mean,
            )
        )
    df = literal_table(spark, rows, "key string, value double")
    assert_rows_equal(statistics(df, ["key"], col("value"), QUANTILE_SPANS), expected)


@given(
    rows=st.lists(st.tuples(st.sampled_from("ab"), values), min_size=20, max_size=80)
)
@example(rows=SINGLE_BUCKET_ROWS)
def test_cumulative_counts_match_in_memory_reference(spark, rows):
    groups = sorted_groups(rows)
    histogram = [(key, value + 0.0, n) for (key, value), n in Counter(rows).items()]
    expected = [
        (key, value, n, sum(other <= value for other in groups[key]), len(groups[key]))
        for key, value, n in histogram
    ]
    histogram_df = literal_table(spark, histogram, "key string, value double, n bigint")
    assert_rows_equal(
        stats.cumulative_counts(histogram_df, ["key"], "value", ["n"]), expected
    )
