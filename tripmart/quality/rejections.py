"""Audits of the rows rejected during cleaning and their rejection reasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    trunc,
    when,
)

from tripmart.functions import rules
from tripmart.functions.clock import calendar_date, month_key, calendar_months_between
from tripmart.operators.cleaning import (
    conform,
    standardize_column_names,
    with_source_month,
)
from tripmart.schema import PICKUP, PICKUP_MONTH, SOURCE_FILE, SOURCE_MONTH


def row_count_audit(raw: DataFrame) -> DataFrame:
    """Count rows before and after cleaning per source month (null if the file name has none).

    Pre-aggregates by file and pickup month, so the source month is parsed per group, not per row.
    """
    source_column = SOURCE_MONTH if SOURCE_MONTH in raw.columns else SOURCE_FILE
    counts = (
        standardize_column_names(raw)
        .groupBy(source_column, trunc(calendar_date(PICKUP), "month").alias(PICKUP))
        .agg(count("*").alias("rows"), count_if(rules.is_clean("month")).alias("sound"))
    )
    valid_count = when(rules.is_in_source_month(), col("sound")).otherwise(0)
    return (
        with_source_month(counts)
        .groupBy(SOURCE_MONTH)
        .agg(F.sum("rows").alias("rows_in"), F.sum(valid_count).alias("rows_kept"))
        .withColumn("kept_share", col("rows_kept") / col("rows_in"))
    )


def rejected_rows_by_rule(raw: DataFrame) -> DataFrame:
    """Count rows per file and rule that fail the rule first, fail it at all, or fail only it.

    The last count is the number of rows that relaxing the rule would recover. Rows are
    pre-aggregated by a bitmask of failed rules, so all three come from at most 64 groups per file.
    """
    rule_exprs = rules.quality_rules()
    bits = {name: 1 << position for position, name in enumerate(rule_exprs)}
    mask_expr = sum(
        when(rule, 0).otherwise(bits[name]) for name, rule in rule_exprs.items()
    )
    rule_bits = create_map(*(lit(item) for entry in bits.items() for item in entry))
    failure_mask = col("failures")
    bit = col("bit")
    conditions = {
        "rows_dropped": failure_mask % (bit * 2) == bit,
        "rows_failing": failure_mask.bitwiseAND(bit) == bit,
        "rows_failing_only": failure_mask == bit,
    }
    return (
        conform(raw)
        .groupBy(SOURCE_FILE, mask_expr.alias("failures"))
        .count()
        .select("*", explode(rule_bits).alias("rule", "bit"))
        .groupBy(SOURCE_FILE, "rule")
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def misfiled_trips(raw: DataFrame) -> DataFrame:
    """Count trips delivered in the wrong month's file, by source month and pickup month.

    Cleaning drops these rather than reassigning them. ``otherwise_clean`` counts the valid trips
    lost as a result.
    """
    return (
        conform(raw)
        .filter(~rules.is_in_source_month())
        .groupBy(SOURCE_MONTH, month_key(PICKUP).alias(PICKUP_MONTH))
        .agg(
            count("*").alias("trips"),
            count_if(rules.is_clean(ignoring="month")).alias("otherwise_clean"),
        )
        .select(
            SOURCE_MONTH,
            PICKUP_MONTH,
            calendar_months_between(SOURCE_MONTH, PICKUP_MONTH).alias("months_late"),
            "trips",
            "otherwise_clean",
        )
    )
