"""Predict at pickup time whether a trip will result in an incident."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, hour, lit, posexplode

from tripmart.functions.trips import incident_flag
from tripmart.models.linear import category, cell_weight, fit_to_cells
from tripmart.runtime import scratch_folder
from tripmart.schema import PICKUP, PICKUP_ZONE
from tripmart.storage import join


def fit_incident_model(facts: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on vendor, rate code, zone and hour; ``None`` for empty input."""
    features = _categorical_features()
    rate = col("rate")
    weight = col("weight")
    label_weights = posexplode(array((1 - rate) * weight, rate * weight)).alias(
        "label", "weight"
    )
    cells = (
        facts.groupBy(*(expr.alias(name) for name, expr in features.items()))
        .agg(avg(incident_flag()).alias("rate"), cell_weight())
        .select(*features, label_weights)
        .filter(weight > 0)
    )
    regression = LogisticRegression(family="binomial", maxIter=50, tol=1e-4)
    model = fit_to_cells(regression, cells, shrinkage=2)
    return model and _strip_training_summary(model, facts.sparkSession)


def predict_risk(model: PipelineModel | None, trips: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted incident probability, or null if ``model`` is ``None``."""
    if model is None:
        return trips.withColumn("risk", lit(None).cast("double"))
    scored = model.transform(trips.withColumns(_categorical_features()))
    return scored.select(
        *trips.columns, vector_to_array("probability")[1].alias("risk")
    )


def _strip_training_summary(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """Drop the training summary by saving and reloading the regression model.

    The summary references the SparkSession and would be serialized with the model for every scoring
    task. Serialization fails once the session has used ``observe`` on a query, as cleaning does.
    """
    encoder, regression = model.stages
    path = join(scratch_folder(spark, "model"), "incidents")
    regression.save(path)
    return PipelineModel([encoder, LogisticRegressionModel.load(path)])


def _categorical_features() -> dict[str, Column]:
    return {
        "_vendor": category("vendorid"),
        "_rate_code": category("ratecode_id"),
        "_zone": category(PICKUP_ZONE),
        "_hour": category(hour(PICKUP)),
    }
