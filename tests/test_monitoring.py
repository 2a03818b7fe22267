"""Operational reports whose results depend on each sensor's own history or on text patterns."""

import datetime as dt

from gaugeflow.operators import monitoring as M
from gaugeflow.sources.schemas import TABLES

T0 = dt.datetime(2026, 2, 1)


def test_anomalies_follow_each_sensors_own_range(spark):
    # Both sensors measure the same type; 30 is usual for one of them and odd for the other.
    values = {"cool": [10.0, 10.5, 11.0, 11.5] * 10 + [30.0, None], "warm": [29.0, 29.5, 30.0, 30.5] * 10 + [30.0], "new": [1.0, 99.0]}
    rows = [(n, sensor, v, T0, T0 + dt.timedelta(minutes=n)) for sensor, vs in values.items() for n, v in enumerate(vs)]
    sensors = spark.createDataFrame([(s, None, 1, s, None, T0, T0) for s in ("cool", "warm")], TABLES["sensors"])
    found = M.reading_anomalies(spark.createDataFrame(rows, TABLES["readings"]), sensors).collect()
    assert [(r["sensor_id"], r["value"], r["type_id"]) for r in found] == [("cool", 30.0, 1)]


def test_fault_patterns_ignore_numbers_case_and_spacing(spark):
    # Log texts made up for the test.
    texts = [" BOOT COUNT 17 ", "boot\t count 5\nat line 3", "heap low: 90 bytes", "", None, "é 1a"]
    logs = spark.createDataFrame([(n, f"g{n % 2}", t, T0) for n, t in enumerate(texts)], TABLES["logs"])
    assert sorted(map(tuple, M.log_fault_patterns(logs).collect())) == [("", 1, 1, 3), ("boot count #", 2, 2, 1), ("heap low: # bytes", 1, 1, 2), ("é #", 1, 1, 5)]
