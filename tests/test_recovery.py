"""Lenient reading of records that gave no valid reading, and large messages. The records are made up for the test."""

from __future__ import annotations

import json
import time

from roadflow.operators.messages import parse_messages, recover_readings
from roadflow.schemas import MESSAGE_MEASURE_KEYS

GOOD = {"Timestamp": "2025-01-05 02:00:00", **{k: i + 1.5 for i, k in enumerate(MESSAGE_MEASURE_KEYS)}, "Sensor_Id": "RS-1"}


def _records(spark, texts):
    rows = [(None, None if t is None else t.encode(), "t", 0, i) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    return frame.selectExpr("*", "timestamp'2025-01-06 00:00:00' AS timestamp", "0 AS timestampType")


def test_recovery_allows_what_is_meant_and_nothing_else(spark):
    text = json.dumps(GOOD)
    lower = json.dumps({k.lower(): v for k, v in GOOD.items()})
    recovered = {
        f"[{text}]": {},
        lower: {},
        text.replace("05 02", "05T02"): {},
        json.dumps(GOOD | {"Traffic_Speed": " 33.67 "}): {"traffic_speed": 33.67},
        json.dumps({**GOOD, "Delay_Reduction": "none", "Traffic_Speed": "2.5"}): {"delay_reduction": None},
        json.dumps({**GOOD, "Delay_Reduction": {"a": 1}, "Sensor_Id": 5}): {"delay_reduction": None, "sensor_id": None},
    }
    kept = [
        None, "", "null", "[]", f"[{text}, {text}]", f"[[{text}]]", f"[{text}]x", lower[:-1] + ', "Timestamp": "2025-01-05 02:00:00"}',
        lower[:-1] + ', "sensor_id": "RS-2"}', json.dumps(GOOD | {"Traffic_Speed": True}), json.dumps(GOOD | {"Traffic_Volume": "-1"}), lower.replace("2025-01-05", "2025-02-30"),
    ]
    rows = {r.offset: r for r in recover_readings(_records(spark, [text, *recovered, *kept])).collect()}
    assert sorted(rows) == list(range(1, len(recovered) + len(kept) + 1))  # the valid reading is none of them
    for i, (raw, values) in enumerate(recovered.items(), 1):
        assert rows[i].recovered and rows[i].raw_text == raw and str(rows[i].reading_time) == "2025-01-05 02:00:00"
        expected = {"traffic_volume": 1.5, "traffic_speed": 2.5, "delay_reduction": 5.5, "sensor_id": "RS-1"} | values
        assert {c: rows[i][c] for c in expected} == expected
    for i, raw in enumerate(kept, len(recovered) + 1):
        assert not rows[i].recovered and (rows[i].raw_text or "") == (raw or "")


def test_large_messages_with_bare_numbers_parse_fast(spark):
    text = json.dumps(GOOD)[:-1] + ', "note": [' + "NaN, " * 200_000 + '"NaN \\" NaN"]}'
    bad = text.replace("1.5", "1NaN", 1)
    parse_messages(_records(spark, [text[:50]])).collect()
    start = time.monotonic()
    assert [r.offset for r in parse_messages(_records(spark, [text, bad])).collect()] == [0]
    assert time.monotonic() - start < 20
