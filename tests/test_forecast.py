"""Volume prediction on later readings, with values that were never seen before."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from roadflow.plans.report_jobs import star_join_enriched_job, traffic_volume_prediction_job
from roadflow.operators.forecast import learn_volume, predict_volume


def test_predictions_beat_a_constant_by_far(spark, medium):
    rows = traffic_volume_prediction_job(spark, medium).collect()
    earlier = [r[0] for r in star_join_enriched_job(spark, medium).where("timestamp < '2025-06-01'").select("traffic_volume").collect()]
    usual = statistics.median(earlier)
    error = statistics.median(abs(r.predicted_volume - r.traffic_volume) for r in rows)
    assert len(rows) > 500 and error <= 0.7 * statistics.median(abs(usual - r.traffic_volume) for r in rows)


def test_missing_and_unseen_values_are_predicted(spark, small):
    rows = star_join_enriched_job(spark, small)
    strange = rows.limit(5).withColumn("number_of_lanes", F.lit(77)).withColumn("population_density", F.lit(None).cast("double")).withColumn("weather_condition", F.lit("Hail"))
    assert all(r.predicted_volume is not None and r.predicted_volume >= 0 for r in predict_volume(learn_volume(rows), strange).collect())
    assert traffic_volume_prediction_job(spark, small, "2000-01-01 00:00:00").count() == 0
