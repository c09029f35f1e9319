"""Message parsing: strict JSON objects with typed schema keys, and the validation rules.

The message texts below are made up for the tests, including the deliberately broken ones.
"""

from __future__ import annotations

import json
import math

import pandas as pd
import pytest

from roadflow.operators import messages as M

GOOD = {
    "Timestamp": "2025-03-04 05:06:07", "Traffic_Volume": 412, "Traffic_Speed": 47.5, "Traffic_Density": 70,
    "Travel_Time": 8.25, "Delay_Reduction": 1.5, "Emission_Levels": 0.75, "Queue_Length_Reduction": 3.25,
}


def _records(spark, texts):
    rows = [(None if t is None else t.encode("utf-8") if isinstance(t, str) else t, 0, i) for i, t in enumerate(texts)]
    pdf = pd.DataFrame(rows, columns=["value", "partition", "offset"])
    df = spark.createDataFrame(pdf, "value binary, partition int, offset bigint")
    return df.selectExpr(
        "cast(null as binary) as key", "value", "'sensors' as topic", "partition", "offset",
        "timestamp'2025-01-01 00:00:05' as timestamp", "0 as timestampType",
    )


def _classified(spark, texts):
    return {r.offset: r for r in M.classify_records(_records(spark, texts)).collect()}


@pytest.mark.parametrize(
    "text",
    [
        None, "", "   ", "sensor offline", "null", '"502"', "[" + json.dumps(GOOD) + "]", json.dumps(GOOD)[:40],
        json.dumps(GOOD) + " trailing", json.dumps(GOOD) + "]", json.dumps(GOOD) + "] junk", json.dumps(GOOD) + "],[{}",
        json.dumps(GOOD)[:-1] + ', "x": -NaN}', json.dumps(GOOD)[:-1] + ",}", json.dumps({**GOOD, "Traffic_Volume": "1204"}),
        json.dumps({**GOOD, "Traffic_Speed": "NaN"}), json.dumps({**GOOD, "Timestamp": 20250101}),
        json.dumps({**GOOD, "Traffic_Speed": True}), json.dumps({**GOOD, "Travel_Time": {"v": 1}}),
        json.dumps(GOOD) + json.dumps(GOOD),
    ],
)
def test_malformed_texts(spark, text):
    row = _classified(spark, [text])[0]
    assert row.well_formed is False
    assert row.raw_text == (None if text is None else text)


def test_well_formed_objects_and_their_values(spark):
    texts = [
        json.dumps(GOOD),
        "{}",
        json.dumps({k.lower(): v for k, v in GOOD.items()}),
        '  {"Timestamp": "2025-01-01 01:00:00", "Traffic_Speed": NaN, "Traffic_Volume": -Infinity, "x": [NaN]}  ',
        json.dumps({**GOOD, "Traffic_Volume": None, "extra": "ignored", "Sensor_Id": 7, "speed_unit": "mps"}),
        json.dumps({**GOOD, "Timestamp": "2025-02-30 00:00:00"}),
        '{"Traffic_Volume": "twice", "Traffic_Volume": 5}',
    ]
    rows = _classified(spark, texts)
    assert all(rows[i].well_formed for i in range(len(texts)))
    assert rows[0].traffic_volume == 412.0 and rows[0].timestamp_text == GOOD["Timestamp"]
    assert rows[1].timestamp_text is None and rows[1].traffic_volume is None
    assert rows[2].traffic_volume is None
    assert rows[3].traffic_speed is None and rows[3].traffic_volume is None
    assert rows[4].traffic_volume is None and rows[4].sensor_id is None and rows[4].speed_unit == "mps"
    assert rows[5].reading_time is None
    assert rows[6].traffic_volume == 5.0


def test_invalid_utf8_is_replaced_in_raw_text(spark):
    row = _classified(spark, [b"\xff\xfe" + b'estamp": "2025"'])[0]
    assert row.well_formed is False and row.raw_text.startswith("��")


def test_validation_and_alert_rules(spark):
    speeds = [0.0, 4.99, 5.0, -1.0, None]
    texts = [json.dumps({**GOOD, "Traffic_Speed": s}) for s in speeds]
    texts.append(json.dumps({**GOOD, "Delay_Reduction": -3.0, "Queue_Length_Reduction": None}))
    texts.append(json.dumps({**GOOD, "Timestamp": "2025-01-01T00:00:00"}))
    parsed = M.parse_messages(_records(spark, texts))
    valid = {r.offset for r in M.valid_readings(parsed).collect()}
    alerts = {r.offset: r.alert_type for r in M.low_speed_alerts(M.valid_readings(parsed)).collect()}
    assert valid == {0, 1, 2, 5}
    assert alerts == {0: "Congestion: Low Speed", 1: "Congestion: Low Speed"}


def test_defaults_and_speed_units(spark):
    texts = [
        json.dumps({**GOOD, "Traffic_Speed": 10, "speed_unit": "mps"}),
        json.dumps({**GOOD, "Traffic_Speed": None}),
        json.dumps({**GOOD, "Traffic_Speed": 10, "speed_unit": "MPS", "direction": ""}),
    ]
    parsed = M.parse_messages(_records(spark, texts))
    filled = {r.offset: r for r in M.fill_message_defaults(parsed).collect()}
    assert (filled[1].traffic_speed, filled[1].speed_unit, filled[1].direction) == (0.0, "kmh", "unknown")
    assert filled[2].direction == ""
    kmh = {r.offset: r.speed_kmh for r in M.with_speed_kmh(parsed).collect()}
    assert kmh == {0: 36.0, 1: None, 2: 10.0}
    normalized = {r.offset: r.low_speed for r in M.normalized_readings(parsed).collect()}
    assert normalized == {0: False, 1: True, 2: False}


def _python_parse(value):
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    ts = obj.get("Timestamp")
    if ts is not None and not isinstance(ts, str):
        return None
    for key in M.MESSAGE_MEASURE_KEYS:
        v = obj.get(key)
        if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return None
    return obj


def test_classification_matches_python_json_on_the_odd_topic(spark, data_dir):
    path = str(data_dir / "odd" / "reading_messages.parquet")
    pdf = pd.read_parquet(path)
    expected = {(p, o): _python_parse(v) for p, o, v in zip(pdf.partition, pdf.offset, pdf.value)}
    got = {(r.partition, r.offset): r for r in M.classify_records(spark.read.parquet(path)).collect()}
    assert got.keys() == expected.keys()
    for key, obj in expected.items():
        assert got[key].well_formed == (obj is not None), key
        if obj is not None:
            v = obj.get("Traffic_Speed")
            want = None if v is None or not math.isfinite(v) else float(v)
            assert got[key].traffic_speed == want


def test_routes_partition_the_records(spark, medium):
    records = spark.read.parquet(f"{medium}/reading_messages.parquet")
    c = M.route_counts(records).first()
    assert c.records == c.malformed + c.rejected + c.valid
    assert c.alerts <= c.valid
    assert c.records == records.count()


def test_encoded_messages_parse_back(spark, small):
    from roadflow.plans.catalog import typed_feed

    typed = typed_feed(spark, small)
    encoded = M.encode_messages(typed)
    records = encoded.selectExpr(
        "cast(null as binary) key", "cast(value as binary) value", "'t' topic", "0 partition", "row_id offset",
        "current_timestamp() timestamp", "0 timestampType",
    )
    back = M.parse_messages(records).selectExpr("offset as row_id", "reading_time as timestamp", *M.FEED_MEASURES)
    original = typed.dropDuplicates(["row_id"]).select("row_id", "timestamp", *M.FEED_MEASURES)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, original.collect()), key=repr)


def test_non_finite_tokens_inside_strings_stay_text(spark):
    text = json.dumps({**GOOD, "Sensor_Id": "a,NaN,b"})[:-1] + ', "x": NaN}'
    row = _classified(spark, [text])[0]
    assert row.well_formed and row.sensor_id == "a,NaN,b"
