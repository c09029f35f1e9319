"""Traffic volume from what is known before a reading: time, place, weather and incidents."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Enriched columns that a prediction may use besides the time itself.
KNOWN_BEFOREHAND = ("hour", "day_of_week", "number_of_lanes", "population_density", "weather_condition", "incident_type")
_FEATURES = ("at", "place", "lanes", "weekday", "weather_condition", "incident_type")


def _with_features(enriched: DataFrame) -> DataFrame:
    """Categories only, so that missing and unseen values need no special case: a value that
    was never learned has no weight."""
    weekend = F.when(F.col("day_of_week") >= 5, "weekend").otherwise("workday")
    return enriched.select(
        "traffic_id",
        "timestamp",
        "traffic_volume",
        F.concat_ws("-", weekend, "hour").alias("at"),
        F.coalesce(F.col("number_of_lanes").cast("string"), F.lit("unknown")).alias("lanes"),
        F.coalesce(F.col("population_density").cast("string"), F.lit("unknown")).alias("place"),
        F.col("day_of_week").cast("string").alias("weekday"),
        "weather_condition",
        "incident_type",
    )


def learn_volume(enriched: DataFrame) -> PipelineModel:
    """Fit the logarithm of the volume by a linear model, so that hour and road scale each other.

    The Huber loss keeps wrong values in the feed from pulling the fit. Categories are hashed
    into a fixed number of weights, whatever the number of places.
    """
    rows = _with_features(enriched).withColumn("log_volume", F.log1p(F.greatest("traffic_volume", F.lit(0.0))))
    hasher = FeatureHasher(inputCols=list(_FEATURES), outputCol="features", numFeatures=4096)
    regression = LinearRegression(labelCol="log_volume", loss="huber", regParam=1e-4, maxIter=60)
    return Pipeline(stages=[hasher, regression]).fit(rows)


def predict_volume(model: PipelineModel, enriched: DataFrame) -> DataFrame:
    """traffic_id, timestamp, traffic_volume and predicted_volume of each row."""
    predicted = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return model.transform(_with_features(enriched)).select("traffic_id", "timestamp", "traffic_volume", predicted.alias("predicted_volume"))
