"""Aggregate reports over enriched readings.

Every report is a grouped aggregate that Spark computes partially on each task before
the shuffle, so a hot label costs one partial row per task. Sorting is applied only to
the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.quantiles import grouped_quantiles
from roadflow.schemas import EVENING_PEAK, LOW_SPEED_THRESHOLD, MORNING_PEAK


def _total_volume() -> F.Column:
    # A group whose volumes are all null sums to 0, as a report total should.
    return F.coalesce(F.sum("traffic_volume"), F.lit(0.0)).alias("total_volume")


def volume_by_weather(enriched: DataFrame) -> DataFrame:
    """Total volume per weather condition, largest first (ties by label)."""
    return (
        enriched.where(F.col("weather_condition").isNotNull())
        .groupBy("weather_condition")
        .agg(_total_volume())
        .orderBy(F.desc("total_volume"), F.asc("weather_condition"))
    )


def volume_by_peak(enriched: DataFrame) -> DataFrame:
    """Total volume of the morning and evening peaks, morning first; absent peaks are omitted."""
    morning, evening = MORNING_PEAK[0], EVENING_PEAK[0]
    return (
        enriched.where(F.col("peak_category").isin(morning, evening))
        .groupBy("peak_category")
        .agg(_total_volume())
        .orderBy(F.when(F.col("peak_category") == morning, 0).otherwise(1))
    )


def volume_by_congestion(enriched: DataFrame) -> DataFrame:
    """Total volume per congestion level, labels in ascending order."""
    return (
        enriched.where(F.col("congestion_level").isNotNull())
        .groupBy("congestion_level")
        .agg(_total_volume())
        .orderBy("congestion_level")
    )


def report_totals(enriched: DataFrame) -> DataFrame:
    """The weather, peak and congestion volume series stacked as (report, label, total).

    One scan and one shuffle: the three groupings are computed together as grouping
    sets, and Off Peak is dropped from the peak series.
    """
    morning, evening = MORNING_PEAK[0], EVENING_PEAK[0]
    sets = enriched.groupingSets(
        [["weather_condition"], ["peak_category"], ["congestion_level"]],
        "weather_condition",
        "peak_category",
        "congestion_level",
    ).agg(
        _total_volume(),
        F.grouping_id().alias("_set"),
    )
    report = (
        F.when(F.col("_set") == 3, "weather").when(F.col("_set") == 5, "peak").when(F.col("_set") == 6, "congestion")
    )
    label = F.coalesce("weather_condition", "peak_category", "congestion_level")
    stacked = sets.select(report.alias("report"), label.alias("label"), "total_volume")
    keep_peak = (F.col("report") != "peak") | F.col("label").isin(morning, evening)
    return stacked.where(F.col("label").isNotNull() & keep_peak)


def congestion_by_weather(enriched: DataFrame) -> DataFrame:
    """Readings per weather condition at each congestion level, 0 where none."""

    def level(name: str) -> F.Column:
        return F.count_if(F.col("congestion_level") == name)

    return (
        enriched.where(F.col("weather_condition").isNotNull())
        .groupBy("weather_condition")
        .agg(level("Low").alias("low_count"), level("Medium").alias("medium_count"), level("High").alias("high_count"))
    )


def avg_volume_by_hour(enriched: DataFrame) -> DataFrame:
    """Mean volume and reading count per hour of day."""
    return (
        enriched.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("traffic_volume").alias("avg_volume"))
    )


def daily_volume_by_location(enriched: DataFrame) -> DataFrame:
    """Readings, total volume and mean speed per calendar day and location pair."""
    return (
        enriched.groupBy(
            F.to_date("timestamp").alias("reading_date"), "number_of_lanes", "population_density"
        ).agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum("traffic_volume").alias("total_volume"),
            F.avg("traffic_speed").alias("avg_speed"),
        )
    )


def weekday_hour_volume_profile(enriched: DataFrame) -> DataFrame:
    """Readings, mean volume and mean speed per (weekday, hour), Monday = 0."""
    return enriched.groupBy("day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("traffic_volume").alias("avg_volume"),
        F.avg("traffic_speed").alias("avg_speed"),
    )


def emissions_by_weather_and_peak(enriched: DataFrame) -> DataFrame:
    """Readings, total estimated emissions and total volume per (weather, peak category)."""
    return enriched.groupBy("weather_condition", "peak_category").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("total_emissions_estimate").alias("total_emissions"),
        F.sum("traffic_volume").alias("total_volume"),
    )


def incident_impact_on_speed(enriched: DataFrame, threshold: float = LOW_SPEED_THRESHOLD) -> DataFrame:
    """Per incident type: readings, mean speed and travel time, share of low-speed readings."""
    low = F.when(F.col("traffic_speed") < F.lit(threshold), 1.0).otherwise(0.0)
    return enriched.groupBy("incident_type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("traffic_speed").alias("avg_speed"),
        F.avg("travel_time").alias("avg_travel_time"),
        F.avg(low).alias("low_speed_share"),
    )


def location_peak_share(enriched: DataFrame) -> DataFrame:
    """Per location and calendar day: total volume and the shares of it in the morning
    and evening peaks (null when the day's total volume is 0)."""
    morning, evening = MORNING_PEAK[0], EVENING_PEAK[0]

    def peak_volume(name: str) -> F.Column:
        return F.sum(F.when(F.col("peak_category") == name, F.col("traffic_volume")).otherwise(0.0))

    daily = enriched.groupBy(
        "number_of_lanes", "population_density", F.to_date("timestamp").alias("reading_date")
    ).agg(
        F.sum("traffic_volume").alias("total_volume"),
        peak_volume(morning).alias("_morning"),
        peak_volume(evening).alias("_evening"),
    )
    total = F.col("total_volume")
    return daily.select(
        "number_of_lanes",
        "population_density",
        "reading_date",
        "total_volume",
        F.when(total != 0, F.col("_morning") / total).alias("morning_share"),
        F.when(total != 0, F.col("_evening") / total).alias("evening_share"),
    )


def travel_time_reliability(enriched: DataFrame) -> DataFrame:
    """Per location and peak category, how far a bad trip exceeds a typical one.

    The typical and the late time are the exact median and 95th percentile of the travel
    times; their ratio is null unless the typical time is above 0.
    """
    times = grouped_quantiles(
        enriched, ["number_of_lanes", "population_density", "peak_category"], "travel_time", {"typical_time": 0.5, "late_time": 0.95}
    )
    typical = F.when(F.col("typical_time") > 0, F.col("typical_time"))
    return times.withColumnRenamed("n", "readings").withColumn("reliability_index", F.col("late_time") / typical)


def vehicle_delay_by_cause(enriched: DataFrame) -> DataFrame:
    """Vehicle hours lost per location, split into delay from incidents, weather and demand.

    Delay counts from the location's normal time, the median travel time outside the peaks in
    clear weather without an incident. Locations without such readings have null delays.
    """
    place = ["number_of_lanes", "population_density"]
    calm = enriched.where((F.col("peak_category") == "Off Peak") & (F.col("weather_condition") == "Clear") & (F.col("incident_type") == "No Incident"))
    normal = grouped_quantiles(calm, place, "travel_time", {"normal_time": 0.5}).select(F.struct(*place).alias("place"), "normal_time")
    rows = enriched.select(F.struct(*place).alias("place"), "traffic_volume", "travel_time", "weather_condition", "incident_type").join(normal, "place", "left")
    lost = F.greatest("traffic_volume", F.lit(0.0)) * F.greatest(F.col("travel_time") - F.col("normal_time"), F.lit(0.0)) / 60
    lost = F.when(F.col("normal_time").isNotNull(), lost)
    cause = F.when(F.col("incident_type") != "No Incident", "incident").when(F.col("weather_condition") != "Clear", "weather").otherwise("demand")
    sums = [F.sum(F.when(F.col("lost").isNotNull(), F.when(F.col("cause") == c, F.col("lost")).otherwise(0.0))).alias(f"{c}_delay") for c in ("incident", "weather", "demand")]
    total = F.col("incident_delay") + F.col("weather_delay") + F.col("demand_delay")
    found = rows.select("place", "normal_time", lost.alias("lost"), cause.alias("cause")).groupBy("place").agg(F.count("*").alias("readings"), F.max("normal_time").alias("normal_time"), *sums)
    return found.select("place.*", "readings", "normal_time", "incident_delay", "weather_delay", "demand_delay", total.alias("total_delay"))
