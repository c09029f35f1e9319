"""The star join: facts with their five dimensions, peak category and derived metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.metrics import MISSING_TIME_KEY, peak_category, total_emissions_estimate, vehicles_per_unit_density
from roadflow.schemas import ENRICHED_COLUMNS, FEED_MEASURES, MEASURES


def star_join(
    fact: DataFrame,
    dim_time: DataFrame,
    dim_location: DataFrame,
    dim_weather: DataFrame,
    dim_incident: DataFrame,
    dim_congestion: DataFrame,
    max_id: int | None = None,
) -> DataFrame:
    """Enriched readings: one row per fact whose time member has a known timestamp.

    Inner joins on the surrogate keys, so a fact whose key has no member is left out.
    The label dimensions are seeded and tiny and are broadcast; how time and
    location are joined is left to Spark, which knows their size in bytes. Facts with a
    missing time are dropped first, as a shuffle would send them all to one task, and labels
    are joined last, so that their text is not shuffled.
    ``max_id`` optionally restricts the scope to fact ids up to that value.
    """
    if max_id is not None:
        fact = fact.where(F.col("traffic_id") <= F.lit(max_id))
    time = dim_time.where(F.col("timestamp").isNotNull())
    joined = (
        fact.where(F.col("time_id") != F.lit(MISSING_TIME_KEY))
        .join(time, "time_id")
        .join(dim_location, "location_id")
        .join(F.broadcast(dim_weather), "weather_id")
        .join(F.broadcast(dim_incident), "incident_id")
        .join(F.broadcast(dim_congestion), "congestion_id")
    )
    return joined.select(
        "traffic_id",
        "timestamp",
        "hour",
        peak_category("hour").alias("peak_category"),
        "day_of_week",
        "weather_condition",
        "incident_type",
        "number_of_lanes",
        "population_density",
        "congestion_level",
        *MEASURES,
        vehicles_per_unit_density("traffic_volume", "traffic_density").alias("vehicles_per_unit_density"),
        total_emissions_estimate("emission_levels", "traffic_volume").alias("total_emissions_estimate"),
    ).select(*ENRICHED_COLUMNS)


def facts_with_members(tables: dict[str, DataFrame]) -> DataFrame:
    """Every fact with the values of its members, those with a missing time or place included."""
    rows = tables["fact_traffic"].join(tables["dim_time"], "time_id").join(tables["dim_location"], "location_id")
    for table, key in (("dim_weather", "weather_id"), ("dim_incident", "incident_id"), ("dim_congestion", "congestion_id")):
        rows = rows.join(F.broadcast(tables[table]), key)
    labels = ("weather_condition", "incident_type", "number_of_lanes", "population_density", "congestion_level")
    return rows.select("traffic_id", "timestamp", *labels, *FEED_MEASURES)


def report_scope(enriched: DataFrame, max_id: int = 61000) -> DataFrame:
    """Enriched rows with a known time and a fact id at most ``max_id``.

    Fact ids are source row ids, so the cap is an id bound, not a row count.
    """
    return enriched.where(F.col("timestamp").isNotNull() & (F.col("traffic_id") <= F.lit(max_id)))
