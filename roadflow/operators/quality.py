"""Data-quality profiles of the raw feed and of enriched readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.metrics import time_key
from roadflow.functions.parsing import trimmed
from roadflow.operators.typed import distinct_rows, typed_value_columns
from roadflow.schemas import (
    CHECKED_MEASURES,
    CONGESTION_LABELS,
    ENRICHED_COLUMNS,
    FEED_COLUMNS,
    INCIDENT_LABELS,
    LOW_SPEED_THRESHOLD,
    WEATHER_LABELS,
)
from roadflow.sources.feed import select_feed_columns

KEY_FIELDS = ("timestamp", "traffic_volume", "traffic_speed", "traffic_density")

# Source columns whose text is parsed into a value, in feed order.
PARSED_SOURCE_COLUMNS = (
    "Timestamp",
    "Traffic_Volume",
    "Traffic_Speed",
    "Traffic_Density",
    "Travel_Time",
    "Delay_Reduction",
    "Emission_Levels",
    "Queue_Length_Reduction",
    "Number_of_Lanes",
    "Population_Density",
)

LABEL_COLUMNS = {
    "Weather_Conditions": WEATHER_LABELS,
    "Traffic_Incidents": INCIDENT_LABELS,
    "Congestion_Level": CONGESTION_LABELS,
}


def null_profile(typed: DataFrame) -> DataFrame:
    """One row: for each column, how many rows are null after typing."""
    return typed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in typed.columns])


def drop_missing_keys(df: DataFrame, cols: Sequence[str] = KEY_FIELDS) -> DataFrame:
    """Rows whose key fields (time, volume, speed, density by default) are all present."""
    return df.na.drop(how="any", subset=list(cols))


def row_frequencies(enriched: DataFrame, cols: Sequence[str] | None = None, key: str = "traffic_id") -> DataFrame:
    """How often each combination of ``cols`` occurs among cleaned enriched rows, most first.

    Cleaned rows have a time, volume, speed and density; rows with a null in ``cols`` are
    skipped. When ``cols`` includes the fact key, every combination is unique by
    construction, so each row counts once and no shuffle is needed.
    """
    cols = list(cols or ENRICHED_COLUMNS)
    clean = drop_missing_keys(enriched).na.drop(how="any", subset=cols)
    if key in cols:
        return clean.select(*cols, F.lit(1).cast("bigint").alias("n"))
    return clean.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"))


def unparseable_value_profile(raw: DataFrame) -> DataFrame:
    """Per parsed source column: cells that are null, and non-null cells that do not parse.

    Both counts come from one pass over the feed; the ten results are then unpivoted.
    """
    feed = select_feed_columns(raw)
    names = {src: FEED_COLUMNS[src] for src in PARSED_SOURCE_COLUMNS}
    typed_cols = typed_value_columns()
    aggs = []
    for src, dst in names.items():
        aggs.append(F.count_if(F.col(src).isNull()).alias(f"{src}__nulls"))
        aggs.append(F.count_if(F.col(src).isNotNull() & typed_cols[dst].isNull()).alias(f"{src}__bad"))
    wide = feed.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(src).alias("column_name"),
                    F.col(f"{src}__nulls").alias("source_nulls"),
                    F.col(f"{src}__bad").alias("unparseable"),
                )
                for src in PARSED_SOURCE_COLUMNS
            ]
        )
    )
    return wide.select(stacked)


def _case_fold(c: F.Column) -> F.Column:
    # Upper then lower case approximates full Unicode case folding (for example 'ß' -> 'ss'; the long s needs its own step).
    return F.lower(F.upper(F.translate(c, "ſ", "s")))


def label_spelling_variants(raw: DataFrame) -> DataFrame:
    """Label texts that miss their dimension's labels, with row counts and a likely label.

    The suggestion is the label equal to the text once surrounding white space is removed
    and case is folded; texts that match no label get null.
    """
    feed = select_feed_columns(raw)
    pairs = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in LABEL_COLUMNS])
    )
    long = feed.select(pairs)
    off_label = F.lit(False)
    for column, labels in LABEL_COLUMNS.items():
        off_label = off_label | ((F.col("column_name") == column) & ~F.col("text").isin(*labels))
    counted = (
        long.where(F.col("text").isNotNull() & off_label)
        .groupBy("column_name", "text")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    folded = _case_fold(trimmed(F.col("text")))
    suggestion = F.lit(None).cast("string")
    for column, labels in LABEL_COLUMNS.items():
        for label in labels:
            suggestion = F.when(
                (F.col("column_name") == column) & (folded == F.lit(label.lower())), F.lit(label)
            ).otherwise(suggestion)
    return counted.select("column_name", "text", "rows", suggestion.alias("suggested_label"))


def sensor_location_conflicts(typed: DataFrame) -> DataFrame:
    """Sensors that report more than one (lanes, density) location, with reading counts.

    Two aggregation levels: readings per (sensor, location), then locations per sensor;
    both aggregate map-side, so a busy sensor does not overload one task.
    """
    known = typed.where(
        F.col("sensor_id").isNotNull() & F.col("number_of_lanes").isNotNull() & F.col("population_density").isNotNull()
    )
    per_location = known.groupBy("sensor_id", "number_of_lanes", "population_density").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_location.groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("locations"), F.sum("n").alias("readings"))
        .where(F.col("locations") > 1)
    )


def duplicate_source_rows(raw: DataFrame) -> DataFrame:
    """Row ids on more than one feed line: number of lines and of distinct line versions.

    Versions compare every column's source text, null equal to null, by a SHA-256 digest of
    the whole line, so that the shuffle carries ids and digests instead of lines.
    """
    row_id = next(c for c in raw.columns if c.lower() == "row_id")
    # Each text follows its length, so different lines never give the same sequence.
    cells = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c).cast("string")), F.lit("-")) for c in raw.columns]
    lines = raw.select(F.col(row_id).cast("bigint").alias("row_id"), F.unhex(F.sha2(F.concat(*cells), 256)).alias("_line"))
    versions = lines.repartition("row_id").groupBy("row_id", "_line").agg(F.count(F.lit(1)).alias("_lines"))
    return (
        versions.groupBy("row_id")
        .agg(F.sum("_lines").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )


def is_valid_reading(time_col: str = "timestamp") -> F.Column:
    """The stream's validation rule: a known time and non-negative checked measures."""
    cond = F.col(time_col).isNotNull()
    for m in CHECKED_MEASURES:
        cond = cond & F.col(m).isNotNull() & (F.col(m) >= 0)
    return F.coalesce(cond, F.lit(False))


def feed_validation_flags(typed: DataFrame, threshold: float = LOW_SPEED_THRESHOLD) -> DataFrame:
    """The stream's valid and low-speed alert flags, applied to each distinct feed row."""
    valid = is_valid_reading()
    return distinct_rows(typed).select(
        "row_id",
        valid.alias("valid"),
        (valid & (F.col("traffic_speed") < F.lit(threshold))).alias("alert"),
    )


def usual_speeds(typed: DataFrame) -> DataFrame:
    """Number and mean speed of each sensor's valid readings per hour of the day, on any date."""
    valid = distinct_rows(typed).where(is_valid_reading() & F.col("sensor_id").isNotNull())
    return valid.groupBy("sensor_id", F.hour("timestamp").alias("hour")).agg(
        F.count("*").alias("usual_readings"), F.avg("traffic_speed").alias("usual_speed")
    )


def sensor_daily_summary(typed: DataFrame) -> DataFrame:
    """Per sensor and calendar day: distinct readings, total volume, slowest speed."""
    rows = distinct_rows(typed).where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy("sensor_id", F.to_date("timestamp").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("traffic_volume").alias("total_volume"),
        F.min("traffic_speed").alias("min_speed"),
    )


def sensor_reading_gaps(typed: DataFrame) -> DataFrame:
    """Silent stretches of each sensor: runs of whole clock hours without any reading
    between two hours that have readings.

    Readings are first reduced to distinct (sensor, hour) pairs, aggregated map-side, so
    the per-sensor ordering sees at most one row per hour of the time span however busy
    the sensor is. One row per gap: first and last missing hour, and how many hours.
    """
    hour_us = 3_600_000_000
    hours = (
        typed.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("sensor_id", F.floor(time_key("timestamp") / F.lit(hour_us)).alias("h"))
        .distinct()
    )
    w = Window.partitionBy("sensor_id").orderBy("h")
    with_prev = hours.withColumn("prev", F.lag("h").over(w)).where(F.col("h") - F.col("prev") > 1)

    def as_time(hour_index):
        return F.timestamp_add("HOUR", hour_index, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))

    return with_prev.select(
        "sensor_id",
        as_time(F.col("prev") + 1).alias("gap_start"),
        as_time(F.col("h") - 1).alias("gap_end"),
        (F.col("h") - F.col("prev") - 1).cast("bigint").alias("missing_hours"),
    )


def approx_speed_percentiles_by_hour(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per hour of day: exact reading count, approximate median and 90th percentile speed.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches across
    tasks; its rank error is at most n / ``accuracy``.
    """
    rows = distinct_rows(typed).where(F.col("timestamp").isNotNull() & F.col("traffic_speed").isNotNull())
    q = F.percentile_approx("traffic_speed", [0.5, 0.9], accuracy)
    return (
        rows.groupBy(F.hour("timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("hour", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )
