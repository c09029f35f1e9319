"""Key lookups, fact rows and the quarantine of rejected feed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.metrics import time_key
from roadflow.schemas import MEASURES

_LABEL_KEYS = (
    # (typed label column, dimension table, id column, dimension label column)
    ("weather_conditions", "dim_weather", "weather_id", "weather_condition"),
    ("traffic_incidents", "dim_incident", "incident_id", "incident_type"),
    ("congestion_level", "dim_congestion", "congestion_id", "congestion_level"),
)

REJECT_REASONS = ("unknown_weather", "unknown_incident", "unknown_congestion", "missing_measure")


def _attach_location(rows: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Left join on the (lanes, density) pair, nulls matching nulls.

    Spark broadcasts a small dimension; otherwise the join shuffles, and adaptive execution
    splits a hot location.
    """
    dim = dim_location.select(
        "location_id",
        F.col("number_of_lanes").alias("_dim_lanes"),
        F.col("population_density").alias("_dim_density"),
    )
    cond = rows["number_of_lanes"].eqNullSafe(dim["_dim_lanes"]) & rows["population_density"].eqNullSafe(
        dim["_dim_density"]
    )
    return rows.join(dim, cond, "left").drop("_dim_lanes", "_dim_density")


def _attach_labels(rows: DataFrame, label_dims: dict[str, DataFrame]) -> DataFrame:
    """Exact, case-sensitive label matches against the seeded label dimensions.

    The label dimensions hold a handful of seeded rows, so they are broadcast.
    """
    for text_col, table, id_col, label_col in _LABEL_KEYS:
        dim = label_dims[table].select(id_col, F.col(label_col).alias(f"_{label_col}"))
        rows = rows.join(F.broadcast(dim), rows[text_col] == dim[f"_{label_col}"], "left").drop(f"_{label_col}")
    return rows


def key_lookups(typed: DataFrame, dim_location: DataFrame, label_dims: dict[str, DataFrame]) -> DataFrame:
    """Attach the five dimension keys to every typed reading; rows are neither added nor lost.

    ``time_id`` is computed from the reading time with the same function that keys the
    time dimension, so no join with that dimension is needed.
    """
    rows = typed.withColumn("time_id", time_key("timestamp"))
    rows = _attach_location(rows, dim_location)
    return _attach_labels(rows, label_dims)


def one_per_id(rows: DataFrame, key: str) -> DataFrame:
    """One row per id, in partitions that each hold a range of ids.

    Rows are dealt out before they are compared, so tasks neither sort nor hash a whole scan
    for the few repeated ids, and a table stored by id needs no further shuffle.
    """
    return rows.repartitionByRange(key).dropDuplicates([key])


def fact_rows(typed: DataFrame, dim_location: DataFrame, label_dims: dict[str, DataFrame], loaded: DataFrame | None = None) -> DataFrame:
    """Facts of a feed: one per row id whose labels are known and measures complete.

    Negative measures load; unparseable times keep the missing-time member and missing
    lane counts or densities keep their null location member. Fact ids in ``loaded`` are left
    out. The facts come in ranges of ids (``one_per_id``), after a single shuffle of the rows.
    """
    complete = typed.where(F.expr(" AND ".join(f"{m} IS NOT NULL" for m in MEASURES)))
    labelled = _attach_labels(complete, label_dims).where(
        F.col("weather_id").isNotNull() & F.col("incident_id").isNotNull() & F.col("congestion_id").isNotNull()
    )
    located = _attach_location(labelled.withColumn("time_id", time_key("timestamp")), dim_location)
    facts = located.select(
        F.col("row_id").alias("traffic_id"),
        "time_id",
        "weather_id",
        "incident_id",
        "location_id",
        "congestion_id",
        *MEASURES,
    )
    return one_per_id(facts if loaded is None else unseen_facts(facts, loaded), "traffic_id")


def unseen_facts(facts: DataFrame, existing: DataFrame) -> DataFrame:
    """Facts whose id the existing fact table does not hold yet."""
    return facts.join(existing.select("traffic_id"), "traffic_id", "left_anti")


def rejection_reason(weather_ok, incident_ok, congestion_ok, measures_ok):
    return (
        F.when(~weather_ok, F.lit(REJECT_REASONS[0]))
        .when(~incident_ok, F.lit(REJECT_REASONS[1]))
        .when(~congestion_ok, F.lit(REJECT_REASONS[2]))
        .when(~measures_ok, F.lit(REJECT_REASONS[3]))
    )


def rejected_rows(typed: DataFrame, label_dims: dict[str, DataFrame]) -> DataFrame:
    """Distinct row ids that the fact load drops, each with the first reason that applies.

    Reasons in order: unknown weather, unknown incident, unknown congestion label (exact
    match, null included), then any missing measure. Times and locations never cause a
    rejection.
    """
    labelled = _attach_labels(typed, label_dims)
    measures_ok = F.expr(" AND ".join(f"{m} IS NOT NULL" for m in MEASURES))
    reason = rejection_reason(
        F.col("weather_id").isNotNull(),
        F.col("incident_id").isNotNull(),
        F.col("congestion_id").isNotNull(),
        measures_ok,
    )
    return (
        labelled.select("row_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["row_id"])
    )
