"""Typed parsing of feed cells, on hand-made rows that include dirty values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from roadflow.operators.typed import typed_readings


def _feed(spark, rows):
    cols = [
        "Row_Id", "Sensor_Id", "Timestamp", "Traffic_Volume", "Traffic_Speed", "Traffic_Density", "Travel_Time",
        "Delay_Reduction", "Emission_Levels", "Queue_Length_Reduction", "Weather_Conditions", "Traffic_Incidents",
        "Congestion_Level", "Number_of_Lanes", "Population_Density",
    ]
    full = [dict(zip(cols, [None] * len(cols))) | r for r in rows]
    return spark.createDataFrame([Row(**r) for r in full], ", ".join(
        f"{c} {'bigint' if c == 'Row_Id' else 'string'}" for c in cols))


def test_numbers_accept_only_plain_finite_decimals(spark):
    cells = {
        "12": 12.0, " 4.50 ": 4.5, "-250": -250.0, "+3": 3.0, "1e3": 1000.0, "1E-2": 0.01,
        "N/A": None, "NA": None, "NaN": None, "inf": None, "None": None, "null": None, "-": None, " ": None,
        "7\n": 7.0, "7\u2028": 7.0, "\xa07": 7.0, "7\x00": None, "7d": None,
        "": None, "#VALUE!": None, "1,204": None, "two": None, "0x1A": None, "1e400": None, "5.": None, ".5": None,
    }
    df = _feed(spark, [{"Row_Id": i, "Traffic_Volume": text} for i, text in enumerate(cells)])
    got = {r.row_id: r.traffic_volume for r in typed_readings(df).collect()}
    assert [got[i] for i in range(len(cells))] == list(cells.values())


def test_lane_counts_are_whole_numbers_in_int_range(spark):
    cells = {"3": 3, " 2 ": 2, "+4": 4, "-1": -1, "3.0": None, "two": None, "2147483648": None, "": None}
    df = _feed(spark, [{"Row_Id": i, "Number_of_Lanes": t} for i, t in enumerate(cells)])
    got = {r.row_id: r.number_of_lanes for r in typed_readings(df).collect()}
    assert [got[i] for i in range(len(cells))] == list(cells.values())


def test_times_need_the_exact_form_of_a_real_calendar_time(spark):
    cells = {
        "2025-01-01 00:00:00": dt.datetime(2025, 1, 1),
        "  2025-03-31 09:00:00 ": dt.datetime(2025, 3, 31, 9),
        "2024-02-29 01:02:03": dt.datetime(2024, 2, 29, 1, 2, 3),
        "2025-02-30 10:00:00": None, "2025-13-01 08:00:00": None, "0000-00-00 00:00:00": None,
        "2025-01-01T17:00:00": None, "03/05/2025 20:00": None, "24:00": None, "not recorded": None,
        "2025-01-01 24:00:00": None,
    }
    df = _feed(spark, [{"Row_Id": i, "Timestamp": t} for i, t in enumerate(cells)])
    got = {r.row_id: r.timestamp for r in typed_readings(df).collect()}
    assert [got[i] for i in range(len(cells))] == list(cells.values())


def test_labels_and_sensor_ids_keep_their_text(spark):
    df = _feed(spark, [{"Row_Id": 1, "Sensor_Id": " rs-1 ", "Weather_Conditions": "Rain ", "Congestion_Level": None}])
    row = typed_readings(df).first()
    assert (row.sensor_id, row.weather_conditions, row.congestion_level) == (" rs-1 ", "Rain ", None)


def test_columns_bind_by_name_whatever_their_order(spark):
    df = spark.createDataFrame(
        [("7", "x", "2025-01-01 01:00:00", "55")], "Traffic_Speed string, Extra string, Timestamp string, Row_Id string"
    )
    row = typed_readings(df).first()
    assert (row.row_id, row.traffic_speed, row.timestamp, row.traffic_volume) == (
        55, 7.0, dt.datetime(2025, 1, 1, 1), None
    )


def test_times_with_an_explicit_format(spark):
    from roadflow.functions.parsing import reading_time

    df = spark.createDataFrame([("03/05/2025 20:00",), ("2025-05-03 20:00:00",), ("31/02/2025 01:00",)], "t string")
    got = [r[0] for r in df.select(reading_time("t", "dd/MM/yyyy HH:mm")).collect()]
    assert got == [dt.datetime(2025, 5, 3, 20), None, None]
