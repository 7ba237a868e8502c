"""Helpers for fitting MLlib linear models on trips pre-aggregated by feature values.

Training makes several passes over the input, and the number of distinct feature combinations
(cells) plateaus long before the number of trips does.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tripmart.functions.values import ColumnOrName, as_column
from tripmart.runtime import checkpoint


def cell_weight() -> Column:
    """Return an aggregate expression that weights each cell by its trip count."""
    return count("*").cast("double").alias("weight")


def category(value: ColumnOrName) -> Column:
    """Cast to a categorical feature. Nulls are often predictive, so they get their own category."""
    return coalesce(as_column(value).cast("string"), lit("missing"))


def fit_to_cells(
    estimator: LinearRegression | LogisticRegression, cells: DataFrame, shrinkage: float
) -> PipelineModel | None:
    """Fit ``label`` on all other columns except ``weight``; return ``None`` for empty input.

    ``shrinkage`` is the ridge penalty relative to the total weighted loss, so it regularizes rare
    categories and has less effect as their trip counts grow. Categories not seen in training do
    not affect predictions.
    """
    cells = checkpoint(cells)
    total_weight = cells.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return None
    encoder = RFormula(formula="label ~ . - weight", handleInvalid="keep")
    estimator = estimator.copy().setParams(
        weightCol="weight", regParam=shrinkage / total_weight, standardization=False
    )
    return Pipeline(stages=[encoder, estimator]).fit(cells)
