"""Sensor messages: decode, parse against the message schema, validate, alert, encode.

All transforms are stateless column expressions, so the same functions serve batch
tables of topic records and streaming topic sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow import session
from roadflow.functions import json_text as J
from roadflow.functions.metrics import speed_in_kmh
from roadflow.functions.parsing import finite_number, reading_time
from roadflow.operators.quality import is_valid_reading
from roadflow.operators.typed import distinct_rows
from roadflow.schemas import ALERT_TYPE, FEED_MEASURES, LOW_SPEED_THRESHOLD, MESSAGE_MEASURE_KEYS

# Message keys read from each record, and the working column of each.
_MESSAGE_KEYS = {
    "Timestamp": "_ts",
    **{key: f"_{name}" for key, name in MESSAGE_MEASURE_KEYS.items()},
    "Sensor_Id": "_sensor_id",
    "speed_unit": "_speed_unit",
    "direction": "_direction",
}

PARSED_COLUMNS = (
    "partition",
    "offset",
    "timestamp_text",
    "reading_time",
    *FEED_MEASURES,
    "sensor_id",
    "speed_unit",
    "direction",
)

ALERT_COLUMNS = ("partition", "offset", "reading_time", "traffic_speed", "traffic_volume", "sensor_id", "alert_type")


def classify_records(records: DataFrame) -> DataFrame:
    """Topic records with their raw text, a well-formed flag and the parsed reading.

    Well-formed: the text is exactly one JSON object, ``Timestamp`` is a string and each
    measure a number wherever the key is present and not null. Absent keys and JSON null
    give null; measures that are not finite become null; other keys are ignored.
    Keeps ``arrival_time`` (the record time) and any ``headers`` for downstream routing.

    The work is staged (document, then each field and its JSON type, then values) so
    every variant lookup is computed once per record.
    """
    session.configure(records.sparkSession)
    extra = ["headers"] if "headers" in records.columns else []
    docs = records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("arrival_time"),
        *extra,
        J.decoded_text(F.col("value")).alias("raw_text"),
    )
    docs = J.with_single_value(docs, "raw_text", "_obj")
    o = F.col("_obj")
    fields = docs.select(
        "*",
        J.json_type(o).alias("_obj_type"),
        *[J.field(o, key).alias(alias) for key, alias in _MESSAGE_KEYS.items()],
    )
    typed = fields.select("*", *[J.json_type(F.col(a)).alias(f"{a}_type") for a in _MESSAGE_KEYS.values()])

    def kind_ok(alias: str, ok) -> F.Column:
        t = F.col(f"{alias}_type")
        return F.col(alias).isNull() | (t == "VOID") | ok(t)

    well_formed = F.coalesce(F.col("_obj_type").startswith("OBJECT"), F.lit(False)) & kind_ok(
        "_ts", lambda t: t == "STRING"
    )
    for name in MESSAGE_MEASURE_KEYS.values():
        well_formed = well_formed & kind_ok(f"_{name}", J.is_number_type)

    def optional_string(alias: str) -> F.Column:
        return F.when(F.col(f"{alias}_type") == "STRING", F.try_variant_get(F.col(alias), "$", "string"))

    # Values are read without type gates: a well-formed record has the right types, and
    # rows that are not well-formed are never read as readings.
    values = typed.select(
        "partition",
        "offset",
        "arrival_time",
        *extra,
        "raw_text",
        F.coalesce(well_formed, F.lit(False)).alias("well_formed"),
        F.try_variant_get(F.col("_ts"), "$", "string").alias("timestamp_text"),
        *[F.try_variant_get(F.col(f"_{m}"), "$", "double").alias(m) for m in FEED_MEASURES],
        optional_string("_sensor_id").alias("sensor_id"),
        optional_string("_speed_unit").alias("speed_unit"),
        optional_string("_direction").alias("direction"),
    )
    out = values.select(
        "partition",
        "offset",
        "arrival_time",
        *extra,
        "raw_text",
        "well_formed",
        "timestamp_text",
        reading_time("timestamp_text").alias("reading_time"),
        *[J.finite(F.col(m)).alias(m) for m in FEED_MEASURES],
        "sensor_id",
        "speed_unit",
        "direction",
    )
    return J.plan_barrier(out)


def parse_messages(records: DataFrame) -> DataFrame:
    """Well-formed records parsed against the message schema."""
    return classify_records(records).where("well_formed").select(*PARSED_COLUMNS)


def malformed_messages(records: DataFrame) -> DataFrame:
    """Records that are not well-formed readings, with their raw text."""
    return classify_records(records).where(~F.col("well_formed")).select("partition", "offset", "raw_text")


def non_negative(parsed: DataFrame) -> DataFrame:
    """Readings whose volume, speed, density, travel time and emissions are present and >= 0."""
    cond = F.lit(True)
    for m in ("traffic_volume", "traffic_speed", "traffic_density", "travel_time", "emission_levels"):
        cond = cond & F.col(m).isNotNull() & (F.col(m) >= 0)
    return parsed.where(cond)


def valid_readings(parsed: DataFrame) -> DataFrame:
    """Readings with a parseable time and non-negative checked measures."""
    return parsed.where(is_valid_reading("reading_time"))


def low_speed_alerts(valid: DataFrame, threshold: float = LOW_SPEED_THRESHOLD) -> DataFrame:
    """Valid readings with speed strictly below ``threshold``, tagged as congestion alerts."""
    return valid.where(F.col("traffic_speed") < F.lit(threshold)).select(
        *ALERT_COLUMNS[:-1], F.lit(ALERT_TYPE).alias("alert_type")
    )


def fill_message_defaults(parsed: DataFrame) -> DataFrame:
    """Missing speed becomes 0.0, unit ``kmh`` and direction ``unknown``; only nulls are filled."""
    return parsed.na.fill({"traffic_speed": 0.0, "speed_unit": "kmh", "direction": "unknown"})


def with_speed_kmh(parsed: DataFrame) -> DataFrame:
    """Adds ``speed_kmh``: speed times 3.6 when the unit is exactly ``mps``, else unchanged."""
    return parsed.withColumn("speed_kmh", speed_in_kmh("traffic_speed", "speed_unit"))


def normalized_readings(parsed: DataFrame, threshold: float = LOW_SPEED_THRESHOLD) -> DataFrame:
    """Defaults filled, speed in km/h, validated on km/h speed and flagged for low speed."""
    rows = with_speed_kmh(fill_message_defaults(parsed))
    checked = rows.withColumn("traffic_speed", F.col("speed_kmh"))
    return valid_readings(checked).select(
        "partition",
        "offset",
        "reading_time",
        "traffic_volume",
        "speed_kmh",
        "speed_unit",
        "direction",
        (F.col("speed_kmh") < F.lit(threshold)).alias("low_speed"),
    )


def is_valid_flag() -> F.Column:
    """True for a well-formed record that passes validation."""
    return F.col("well_formed") & is_valid_reading("reading_time")


def route_counts(records: DataFrame, threshold: float = LOW_SPEED_THRESHOLD) -> DataFrame:
    """One row accounting for every record: malformed, rejected, valid and alert counts."""
    c = classify_records(records)
    valid = is_valid_flag()
    return c.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("well_formed")).alias("malformed"),
        F.count_if(F.col("well_formed") & ~valid).alias("rejected"),
        F.count_if(valid).alias("valid"),
        F.count_if(valid & (F.col("traffic_speed") < F.lit(threshold))).alias("alerts"),
    )


MESSAGE_FIELDS = ("Timestamp", *MESSAGE_MEASURE_KEYS)


def message_json(timestamp_text: F.Column, measures: dict[str, F.Column]) -> F.Column:
    """JSON text of a reading with exactly the eight message keys, nulls written out."""
    fields = [timestamp_text.alias("Timestamp")]
    fields += [measures[name].alias(key) for key, name in MESSAGE_MEASURE_KEYS.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def encode_messages(typed: DataFrame) -> DataFrame:
    """One JSON message per distinct feed row id, in the stream's message schema."""
    rows = distinct_rows(typed)
    ts = F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss")
    return rows.select("row_id", message_json(ts, {m: F.col(m) for m in FEED_MEASURES}).alias("value"))


_RECOVERED_KEYS = {"timestamp": "timestamp_text", **{k.lower(): m for k, m in MESSAGE_MEASURE_KEYS.items()}, "sensor_id": "sensor_id"}
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def recover_readings(records: DataFrame) -> DataFrame:
    """Every record that gives no valid reading, read once more with allowances.

    An array of one object stands for the object, keys match in any letter case, numbers may
    come as text, and a T may stand between date and time. ``recovered`` tells whether a valid
    reading came out; a record that holds one of the keys twice is never recovered, as either
    value could be the right one. All records keep their raw text.
    """
    failed = classify_records(records).where(~is_valid_flag()).select("partition", "offset", "raw_text")
    docs = J.with_single_value(failed, "raw_text", "_doc")
    in_array = F.when(J.is_object(F.col("_doc")), F.concat(F.lit("["), "raw_text", F.lit("]"))).when(J.is_array(F.col("_doc")), F.col("raw_text"))
    # Unlike an object, a map keeps repeated keys.
    docs = docs.withColumn("_objects", F.from_json(in_array, "array<map<string, variant>>")).drop("_doc")
    entries = F.when(F.size("_objects") == 1, F.map_entries(F.get("_objects", F.lit(0))))
    folded = F.transform(entries, lambda e: F.struct(F.translate(e["key"], _UPPER, _LOWER).alias("key"), e["value"].alias("value")))
    docs = docs.withColumn("_entries", F.filter(folded, lambda e: e["key"].isin(*_RECOVERED_KEYS))).drop("_objects")
    docs = J.plan_barrier(docs)
    single = F.size(F.array_distinct(F.transform("_entries", lambda e: e["key"]))) == F.size("_entries")

    def text(key: str, only_strings: bool) -> F.Column:
        value = F.get(F.filter("_entries", lambda e: e["key"] == key), F.lit(0))["value"]
        kind = J.json_type(value)
        usable = (kind == "STRING") if only_strings else (kind == "STRING") | J.is_number_type(kind)
        return F.when(usable, F.try_variant_get(value, "$", "string"))

    texts = docs.select("partition", "offset", "raw_text", single.alias("_single"), *[text(k, k in ("timestamp", "sensor_id")).alias(c) for k, c in _RECOVERED_KEYS.items()])
    blank = F.regexp_replace("timestamp_text", r"^(\s*[0-9]{4}-[0-9]{2}-[0-9]{2})T", "$1 ")
    read = texts.select("partition", "offset", "raw_text", "_single", reading_time(blank).alias("reading_time"), *[finite_number(m).alias(m) for m in FEED_MEASURES], "sensor_id")
    recovered = F.coalesce(F.col("_single") & is_valid_reading("reading_time"), F.lit(False))
    return J.plan_barrier(read.withColumn("recovered", recovered).drop("_single"))
