"""Data-quality jobs over a delivery folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import quality, quantiles
from roadflow.plans.catalog import enriched, typed_feed
from roadflow.schemas import MEASURES
from roadflow.session import work_dir
from roadflow.sources.tables import SourceTables


def null_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_profile(typed_feed(spark, source_dir))


def drop_missing_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.drop_missing_keys(typed_feed(spark, source_dir))


def unparseable_value_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unparseable_value_profile(SourceTables(spark, source_dir).road_readings())


def label_spelling_variants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.label_spelling_variants(SourceTables(spark, source_dir).road_readings())


def sensor_location_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sensor_location_conflicts(typed_feed(spark, source_dir))


def duplicate_source_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_source_rows(SourceTables(spark, source_dir).road_readings())


def feed_validation_flags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.feed_validation_flags(typed_feed(spark, source_dir))


def sensor_daily_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sensor_daily_summary(typed_feed(spark, source_dir))


def sensor_reading_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sensor_reading_gaps(typed_feed(spark, source_dir))


def approx_speed_percentiles_by_hour_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.approx_speed_percentiles_by_hour(typed_feed(spark, source_dir))


def _materialized_enriched(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Enriched readings written once to the shared folder, so that the many quartile
    passes scan Parquet (with pushed-down range filters) instead of redoing the joins."""
    path = work_dir(spark, "enriched")
    enriched(spark, source_dir).select(*(columns or "*")).write.parquet(path)
    return spark.read.parquet(path)


def exact_quartiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = _materialized_enriched(spark, source_dir, *MEASURES)
    return quantiles.quartile_frame(rows, quantiles.exact_quartiles(rows))


def approx_quartiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = enriched(spark, source_dir)
    return quantiles.quartile_frame(rows, quantiles.approx_quartiles(rows))


def remove_outliers_exact_job(spark: SparkSession, source_dir: str, k: float = 1.5) -> DataFrame:
    return quantiles.remove_outliers(_materialized_enriched(spark, source_dir), k=k, exact=True)


def remove_outliers_approx_job(spark: SparkSession, source_dir: str, k: float = 1.5) -> DataFrame:
    return quantiles.remove_outliers(_materialized_enriched(spark, source_dir), k=k, exact=False)
