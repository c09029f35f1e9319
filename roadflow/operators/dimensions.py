"""Dimension members and their surrogate keys.

* Label dimensions (weather, incident, congestion) are seeded from fixed label lists;
  a label's id is its 1-based position in the list.
* Time members are the distinct reading times plus one member for a missing time. The
  id is a pure function of the time (see ``time_key``), so it never changes between
  loads and can be computed wherever a reading's key is needed.
* Location members are the distinct (lane count, population density) pairs, where a
  missing value is a value of its own. Ids come from a 64-bit hash of the pair with
  explicit null markers; the rare hash collision is detected and resolved by re-hashing
  with a salt, so ids are unique and members written earlier keep theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.metrics import time_key
from roadflow.schemas import CONGESTION_LABELS, INCIDENT_LABELS, WEATHER_LABELS

LABEL_DIMENSIONS = {
    "dim_weather": ("weather_id", "weather_condition", WEATHER_LABELS),
    "dim_incident": ("incident_id", "incident_type", INCIDENT_LABELS),
    "dim_congestion": ("congestion_id", "congestion_level", CONGESTION_LABELS),
}

# Upper bound on re-hash rounds; each round only touches members whose ids collided.
_MAX_SALT_ROUNDS = 16


def seeded_label_dimension(spark: SparkSession, table: str) -> DataFrame:
    """The seeded members of one label dimension, ids 1..n in label order."""
    id_col, label_col, labels = LABEL_DIMENSIONS[table]
    return spark.createDataFrame(
        [(i + 1, label) for i, label in enumerate(labels)], f"{id_col} bigint, {label_col} string"
    )


def time_members(typed: DataFrame) -> DataFrame:
    """One member per distinct reading time, plus the missing-time member when needed."""
    ts = F.col("timestamp")
    return (
        typed.select("timestamp")
        .distinct()
        .select(
            time_key(ts).alias("time_id"),
            ts.alias("timestamp"),
            F.hour(ts).alias("hour"),
            F.weekday(ts).alias("day_of_week"),
        )
    )


def location_pairs(typed: DataFrame) -> DataFrame:
    """Distinct (lane count, population density) pairs, nulls included."""
    return typed.select("number_of_lanes", "population_density").distinct()


def location_hash(lanes, density, salt: int = 0):
    """64-bit hash of a location pair with explicit null markers.

    ``xxhash64`` skips null inputs, which would give (null, 1) and (1, null) the same
    hash; the markers keep them apart. ``+ 0.0`` folds -0.0 into 0.0, which Spark's
    grouping and joins already treat as equal.
    """
    d = density + F.lit(0.0)
    return F.xxhash64(
        F.lit(salt),
        lanes.isNull(),
        F.coalesce(lanes, F.lit(0)),
        d.isNull(),
        F.coalesce(d, F.lit(0.0)),
    )


def _null_safe_pair_match(left: DataFrame, right: DataFrame):
    return left["number_of_lanes"].eqNullSafe(right["number_of_lanes"]) & left["population_density"].eqNullSafe(
        right["population_density"]
    )


def unseen_pairs(pairs: DataFrame, existing: DataFrame) -> DataFrame:
    """Pairs that the existing location members do not hold (nulls match nulls)."""
    known = existing.select("number_of_lanes", "population_density")
    return pairs.join(known, _null_safe_pair_match(pairs, known), "left_anti")


def assign_location_ids(new_pairs: DataFrame, existing: DataFrame) -> DataFrame:
    """Give unseen location pairs ids that differ from each other and from existing ids."""
    lanes, density = F.col("number_of_lanes"), F.col("population_density")
    # Persisted so the uniqueness check and the later write share one computation of
    # the distinct pairs; the frame is as small as the dimension.
    candidates = new_pairs.select(location_hash(lanes, density).alias("location_id"), lanes, density).persist()
    taken = existing.select("location_id")
    for salt in range(1, _MAX_SALT_ROUNDS + 1):
        ids = taken.unionByName(candidates.select("location_id"))
        clashes = ids.groupBy("location_id").count().where(F.col("count") > 1).select("location_id")
        if clashes.isEmpty():
            return candidates
        clashing = candidates.join(clashes, "location_id", "left_semi")
        kept = candidates.join(clashes, "location_id", "left_anti")
        rehashed = clashing.select(location_hash(lanes, density, salt).alias("location_id"), lanes, density)
        candidates = kept.unionByName(rehashed)
    raise RuntimeError("could not find collision-free location ids")


def location_members(typed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Location members for the feed's unseen pairs, with ids disjoint from ``existing``."""
    pairs = location_pairs(typed)
    if existing is None:
        existing = pairs.sparkSession.createDataFrame(
            [], "location_id bigint, number_of_lanes int, population_density double"
        )
    else:
        pairs = unseen_pairs(pairs, existing)
    return assign_location_ids(pairs, existing)
