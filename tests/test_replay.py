"""Replay files: readability, elements and identical copies, on made-up file contents."""

from __future__ import annotations

import json

from roadflow.operators import replay as R

READING = {"Timestamp": "2025-01-01 00:00:00", "Traffic_Volume": 10, "Traffic_Speed": 4.0, "Traffic_Density": 30,
           "Travel_Time": 5.5, "Delay_Reduction": 1.0, "Emission_Levels": 0.2, "Queue_Length_Reduction": 3.0}


def _files(spark, contents):
    rows = [(path, text) for path, text in contents.items()]
    return spark.createDataFrame(rows, "file_path string, content string").selectExpr(
        "file_path", "timestamp'2025-01-02 00:00:00' as modified_at", "content"
    )


def test_file_checks(spark):
    body = "[\n" + ",\n".join(json.dumps(READING) for _ in range(3)) + "\n]"
    files = {
        "a.json": body,
        "a (copy).json": body,
        "bom.json": "\ufeff" + body.replace("\n", "\r\n"),
        "empty.json": "[]",
        "trailing.json": body[:-2] + ",\n]",
        "truncated.json": body[:50],
        "mixed.json": json.dumps([READING, 5, None, {"Traffic_Volume": -3}]),
    }
    got = {r.file_path: (r.readable, r.elements, r.copy_of) for r in R.replay_file_check(_files(spark, files)).collect()}
    assert got == {
        "a.json": (True, 3, "a (copy).json"),
        "a (copy).json": (True, 3, "a.json"),
        "bom.json": (True, 3, None),
        "empty.json": (True, 0, None),
        "trailing.json": (False, None, None),
        "truncated.json": (False, None, None),
        "mixed.json": (True, 2, None),
    }


def test_readings_and_messages(spark):
    files = {"m.json": json.dumps([READING, "x", {"Traffic_Volume": "12", "Timestamp": 5}])}
    rows = {r.element_index: r for r in R.replay_file_readings(_files(spark, files)).collect()}
    assert set(rows) == {0, 2}
    assert rows[0].traffic_speed == 4.0 and rows[0].reading_time is not None
    assert rows[2].traffic_volume is None and rows[2].timestamp_text is None
    msgs = {r.element_index: json.loads(r.value) for r in R.replay_messages(_files(spark, files)).collect()}
    assert list(msgs[2]) == ["Timestamp", *[k for k in READING if k != "Timestamp"]]
    assert all(v is None for v in msgs[2].values())
    assert msgs[0]["Traffic_Volume"] == 10
