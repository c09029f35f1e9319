"""Typed readings: the raw feed with its text cells parsed into values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.parsing import finite_number, reading_time, whole_number
from roadflow.schemas import FEED_MEASURES
from roadflow.sources.feed import select_feed_columns

_SOURCE_MEASURES = {m: "_".join(p.capitalize() for p in m.split("_")) for m in FEED_MEASURES}


def typed_value_columns() -> dict[str, F.Column]:
    """Typed value of each parsed column, over feed columns bound by ``select_feed_columns``."""
    out = {"timestamp": reading_time("Timestamp")}
    out.update({m: finite_number(src) for m, src in _SOURCE_MEASURES.items()})
    out["number_of_lanes"] = whole_number("Number_of_Lanes")
    out["population_density"] = finite_number("Population_Density")
    return out


def typed_readings(raw: DataFrame) -> DataFrame:
    """One typed row per raw feed row; repeated lines stay.

    Labels and the sensor id keep their text unchanged. Measures and population density
    keep finite decimal numbers, lane counts whole numbers, times the exact
    ``YYYY-MM-DD HH:MM:SS`` form of a real calendar time; anything else is null.
    """
    feed = select_feed_columns(raw)
    typed = typed_value_columns()
    return feed.select(
        F.col("Row_Id").try_cast("bigint").alias("row_id"),
        F.col("Sensor_Id").alias("sensor_id"),
        typed["timestamp"].alias("timestamp"),
        *[typed[m].alias(m) for m in FEED_MEASURES],
        F.col("Weather_Conditions").alias("weather_conditions"),
        F.col("Traffic_Incidents").alias("traffic_incidents"),
        F.col("Congestion_Level").alias("congestion_level"),
        typed["number_of_lanes"].alias("number_of_lanes"),
        typed["population_density"].alias("population_density"),
    )


def distinct_rows(typed: DataFrame) -> DataFrame:
    """One row per row id.

    Lines that share a row id are re-deliveries of the same line, so any one of them
    stands for all. Lines are dealt out by row id before they are compared: few are repeated,
    and comparing them earlier would sort every task's whole scan in memory.
    """
    return typed.repartition("row_id").dropDuplicates(["row_id"])
