"""Queries built on landed messages, against plain-Python versions of their definitions."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import compare as CMP
import message_model as M
import message_queries_model as Q
from gaugeflow.plans import alerting, ingest

FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir):
    root = f"{data_dir}/{request.param}"
    raw = pq.read_table(f"{root}/raw_messages.parquet").to_pylist()
    m = M.model([(r["seq"], r["received_at"], r["payload"]) for r in raw])
    sensors = pq.read_table(f"{root}/sensors.parquet").to_pylist()
    gateways = pq.read_table(f"{root}/gateways.parquet").to_pylist()
    readings = pq.read_table(f"{root}/readings.parquet").to_pylist()
    merged = Q.sensor_catalog(sensors, m["devices"], m["readings"])
    gcat = Q.gateway_catalog(gateways, m["valid"])
    return {"root": root, "m": m, "sensors": sensors, "gateways": gateways, "readings": readings,
            "merged": merged, "gcat": gcat, "raw": raw}


def test_sensor_catalog(spark, case):
    got = {r.id: tuple(r)[1:] for r in ingest.sensor_catalog(spark, case["root"]).collect()}
    assert got == case["merged"]


def test_gateway_catalog(spark, case):
    got = {r.id: tuple(r)[1:] for r in ingest.gateway_catalog(spark, case["root"]).collect()}
    assert got == case["gcat"]


def test_catalog_changes(spark, case):
    got = {r.sensor_id: (r.change, r.announcements) for r in ingest.catalog_changes(spark, case["root"]).collect()}
    assert got == Q.catalog_changes(case["sensors"], case["m"]["devices"], case["merged"])


def test_readings_typed_by_batch(spark, case):
    got = sorted(tuple(r) for r in ingest.readings_typed_by_batch(spark, case["root"]).collect())
    assert got == Q.readings_typed_by_batch(case["readings"], case["sensors"], case["merged"])


def test_moved_sensors(spark, case):
    got = {r.sensor_id: (list(r.gateways), r.announcements) for r in ingest.moved_sensors(spark, case["root"]).collect()}
    assert got == Q.moved_sensors(case["m"]["devices"], case["sensors"])


def test_announcement_history(spark, case):
    got = sorted((tuple(r) for r in ingest.sensor_announcement_history(spark, case["root"]).collect()), key=str)
    assert got == Q.announcement_history(case["m"]["devices"])


def test_gateway_last_seen(spark, case):
    got = {r.gateway_id: (r.messages, r.last_seen) for r in ingest.gateway_last_seen(spark, case["root"]).collect()}
    assert got == Q.gateway_last_seen(case["gcat"], case["m"]["valid"])


def test_daily_counts(spark, case):
    got = {(r.day, r.reason): r.rejects for r in ingest.reject_counts_daily(spark, case["root"]).collect()}
    assert got == dict(Q.reject_counts_daily(case["m"]["rejects"]))
    got = {(r.day, r.branch): (r.messages, r.rejected) for r in ingest.message_type_counts_daily(spark, case["root"]).collect()}
    assert got == Q.message_type_counts_daily(case["m"]["route"], case["m"]["rejects"])
    got = {(r.gateway_id, r.day): (r.publications, r.logs, r.identifications)
           for r in ingest.gateway_traffic_daily(spark, case["root"]).collect()}
    assert got == Q.gateway_traffic_daily(case["m"]["valid"])


def test_busiest_gateways(spark, case):
    got = [tuple(r) for r in ingest.busiest_gateways(spark, case["root"]).orderBy("rank").collect()]
    assert got == Q.busiest_gateways(case["m"]["valid"])


def test_resent_and_log_summary_and_drivers(spark, case):
    got = {(r.sensor_id, r.gathered_at, r.value): (r.copies, r.first_id, r.last_id)
           for r in ingest.resent_publications(spark, case["root"]).collect()}
    assert got == Q.resent_publications(case["m"]["readings"])
    got = {r.gateway_id: tuple(r)[1:] for r in ingest.gateway_log_summary(spark, case["root"]).collect()}
    assert got == Q.gateway_log_summary(case["m"]["logs"])
    got = {r.driver: (r.elements, r.registered) for r in ingest.device_driver_census(spark, case["root"]).collect()}
    assert got == Q.device_driver_census(case["m"]["elements"])


def test_duplicate_landings_are_counted(spark, case):
    from collections import Counter
    c = Counter(r["seq"] for r in case["raw"])
    got = {r.seq: r.copies for r in ingest.duplicate_landings(spark, case["root"]).collect()}
    assert got == {s: n for s, n in c.items() if n > 1}


def test_ingest_counts(spark, case):
    got = {r.table_name: r.row_count for r in ingest.ingest_messages(spark, case["root"]).collect()}
    m = case["m"]
    assert got == {"readings": len(case["readings"]) + len(m["readings"]), "logs": len(m["logs"]),
                   "rejects": len(m["rejects"]), "gateways": len(case["gcat"]), "sensors": len(case["merged"])}


def test_reingest_day(spark, case):
    day = dt.date(2026, 2, 25)
    got = sorted(tuple(r) for r in ingest.reingest_day(spark, case["root"], day.isoformat()).collect())
    assert got == sorted(r for r in case["m"]["readings"] if r[4].date() == day)


def test_ingest_then_alert_matches_sql_over_the_ingested_tables(spark, case):
    root = case["root"]
    con = CMP.duck(root)
    new = pa.table({"id": [r[0] for r in case["m"]["readings"]], "sensor_id": [r[1] for r in case["m"]["readings"]],
                    "value": pa.array([r[2] for r in case["m"]["readings"]], pa.float64()),
                    "gathered_at": pa.array([r[3] for r in case["m"]["readings"]], pa.timestamp("us")),
                    "created_at": pa.array([r[4] for r in case["m"]["readings"]], pa.timestamp("us"))})
    cat = case["merged"]
    sens = pa.table({"id": list(cat), "gateway_id": [v[0] for v in cat.values()],
                     "type_id": pa.array([v[1] for v in cat.values()], pa.int32()), "name": [v[2] for v in cat.values()],
                     "description": pa.array([v[3] for v in cat.values()], pa.string()),
                     "created_at": pa.array([v[4] for v in cat.values()], pa.timestamp("us")),
                     "updated_at": pa.array([v[5] for v in cat.values()], pa.timestamp("us"))})
    con.register("new_readings", new)
    con.register("merged_sensors", sens)
    con.execute("CREATE OR REPLACE VIEW readings AS SELECT * FROM read_parquet('%s/readings.parquet') UNION ALL SELECT * FROM new_readings" % root)
    con.execute("CREATE OR REPLACE VIEW sensors AS SELECT * FROM merged_sensors")
    df = alerting.ingest_then_alert(spark, root)
    a = CMP.rows_of_spark(df)
    b = CMP.rows_of_duck(con, alerting.ALERT_NOTIFICATIONS_SQL, df.columns)
    assert CMP.same_rows(a, b), CMP.diff(a, b)


def test_gateway_silences(spark, case):
    got = sorted(tuple(r) for r in ingest.gateway_silences(spark, case["root"]).collect())
    assert got == Q.gateway_silences(case["m"]["valid"])


def test_gateway_silences_on_built_rows(spark):
    from gaugeflow.operators.monitoring import gateway_silences

    t0 = dt.datetime(2026, 3, 1, 0, 0, 0)

    def at(seconds):
        return t0 + dt.timedelta(seconds=seconds)

    rows = [
        ("g1", at(0), 1, None), ("g1", at(0), 2, None),            # same arrival twice
        ("g1", at(1800), 3, None),                                  # exactly the limit: not a silence
        ("g1", at(3600.5), 4, None),                                # 1800.5 s later
        ("g1", at(3700), 5, "bad_value"),                           # rejected: does not end a silence
        ("g1", at(3 * 86400), 6, None),                             # across many empty hours
        (None, at(10), 7, None), (None, at(99999), 8, None),        # no gateway
        ("g2", at(5), 9, None),                                     # single message
    ]
    df = spark.createDataFrame(rows, "gateway_id string, received_at timestamp_ntz, seq long, reason string")
    got = sorted(tuple(r) for r in gateway_silences(df).collect())
    assert got == [("g1", at(1800), at(3600.5), 1800.5), ("g1", at(3600.5), at(3 * 86400), 3 * 86400 - 3600.5)]
