"""Moving the store under declared keys, the second message format and types told from values."""

import json

import pytest
from compare import diff, rows_of_spark
from message_model import decode, device_time, gateway_uuid, number, round_tenth, to_second
from pyspark.sql import functions as F

from gaugeflow.operators import second_format as SF
from gaugeflow.operators import type_inference as TI
from gaugeflow.plans import catalog, ingest, jobs, monitoring
from gaugeflow.sources.schemas import TABLES
from gaugeflow.sources.store import TableStore
from gaugeflow.sources.tables import read_table

KEYS = {"gateways": {"environment_id": "environments"}, "sensors": {"gateway_id": "gateways", "type_id": "sensor_types"},
        "readings": {"sensor_id": "sensors"}, "logs": {"gateway_id": "gateways"}, "rules": {"sensor_id": "sensors", "type_id": "sensor_types"}}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_row_is_loaded_or_refused(spark, data_dir, monkeypatch, scale):
    given, migrate = {}, jobs.migrate
    monkeypatch.setattr(jobs, "migrate", lambda store, tables: given.update(store=store, tables=tables) or migrate(store, tables))
    found = rows_of_spark(catalog.migrate_store(spark, f"{data_dir}/{scale}"))
    loaded, refused, ids = {}, [], {}
    for name, table in given["tables"].items():
        loaded[name] = []
        for row in table.collect():
            failing = [k for k, parent in KEYS.get(name, {}).items() if row[k] is not None and row[k] not in ids[parent]]
            if failing:
                refused.append((name, str(row["id"]), failing[0]))
            else:
                loaded[name].append(row)
        ids[name] = {r["id"] for r in loaded[name]}
        written = given["store"].read_run(name, 1).where("part = 'loaded'").select(table.columns)
        assert diff(rows_of_spark(written), [tuple(r) for r in loaded[name]]) == ([], []), name
    assert len(loaded) == 8 and refused and diff(found, refused) == ([], [])


def _second_format(rows):
    """(id, kind, device, value, message, device time, arrival), message by message."""
    for seq, (received, payload) in {r["seq"]: (r["received_at"], bytes(r["payload"])) for r in rows}.items():
        sent = decode(payload) or {}
        date, data = sent.get("date"), sent.get("data")
        time = device_time(date.replace(" ", "T", 1)) if isinstance(date, str) and "T" not in date.split(".")[0] else None
        if time is None:
            continue
        if sent.get("type") == "collect" and isinstance(sent.get("uuid_sensor"), str) and (data is None or number(data) is not None):
            yield seq, "reading", sent["uuid_sensor"], None if data is None else round_tenth(number(data)), None, time, to_second(received)
        if sent.get("type") == "log" and gateway_uuid(sent) is None and isinstance(sent.get("uuid_gateway"), str):
            yield seq, "log", sent["uuid_gateway"], None, data if isinstance(data, str) else None, time, to_second(received)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_second_format_message_by_message(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    expected = list(_second_format(read_table(spark, root, "raw_messages").collect()))
    assert expected and diff(rows_of_spark(ingest.ingest_other_format(spark, root)), expected) == ([], [])


def test_second_format_is_added_once(spark, tmp_path):
    # Messages made up for the test.
    sent = [{"type": "collect", "uuid_sensor": "s1", "data": "7.25", "date": "2026-2-3 4:05:06.9"}, {"type": "collect", "uuid_sensor": "s1", "date": "2026-02-03 04:05:06"},
            {"type": "collect", "uuid_sensor": "s2", "data": "dry", "date": "2026-02-03 04:05:06"}, {"type": "collect", "uuid_sensor": "s2", "data": 1, "date": "2026-02-03T04:05:06"},
            {"type": "log", "uuid_gateway": "g1", "data": "up", "date": "2026-02-03 04:05:06"}, {"type": "log", "uuid_gateway": "g2", "gateway": {"uuid": "g2"}, "date": "2026-02-03 04:05:06"},
            {"type": "configuration", "uuid_gateway": "g3", "date": "2026-02-03 04:05:06"}]
    rows = [(k, bytearray(json.dumps(m).encode())) for k, m in enumerate(sent)]
    raw = spark.createDataFrame(rows + rows[:1], "seq long, payload binary").withColumn("received_at", F.expr("timestamp_ntz'2026-02-03 05:00:00.5'"))
    store = TableStore(spark, str(tmp_path))
    for name in ("sensors", "gateways"):
        store.write_dim(name, spark.createDataFrame([], TABLES[name]), 0)
    for batch in (1, 1, 2):
        found = {(r["id"], r["device_id"], r["value"], r["message"]) for r in jobs.ingest_second_format(store, raw, batch).collect()}
        assert found == {(0, "s1", 7.2, None), (1, "s1", None, None), (4, "g1", None, "up")}
        assert sorted(r["id"] for r in store.read_fact("readings").collect()) == [0, 1] and store.read_fact("logs").count() == 1
        assert [(r["id"], r["name"]) for t in ("sensors", "gateways") for r in store.read_dim(t).collect()] == [("s1", "temporary_name_s1"), ("g1", "temporary_name_g1")]
    assert SF.decode(raw.limit(0)).count() == 0


def test_types_follow_from_values_alone(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    readings, sensors, types = (read_table(spark, root, t) for t in ("readings", "sensors", "sensor_types"))
    found = {r["sensor_id"]: r for r in monitoring.infer_sensor_types(spark, root).collect()}
    many = {r["sensor_id"] for r in readings.where("value is not null").groupBy("sensor_id").count().where("count >= 10").collect()}
    judged = [r for s, r in found.items() if s in many and r["stored_type"] is not None]
    assert len(judged) >= 50 and sum(r["stored_type"] == r["predicted_type"] for r in judged) >= 0.95 * len(judged)
    # A sensor's own stored type has no part in the answer.
    for sensor in sorted(r["sensor_id"] for r in judged)[::60]:
        for other in (None, 3):
            changed = sensors.withColumn("type_id", F.when(F.col("id") == sensor, F.lit(other).cast("int")).otherwise(F.col("type_id")))
            again = TI.infer_types(readings, changed, types).where(F.col("sensor_id") == sensor).first()
            assert (again["stored_type"], again["predicted_type"]) == (other, found[sensor]["predicted_type"])
    # Values unlike those of any type.
    strange = spark.createDataFrame([("x", v) for v in (1e6, 2e6, -5e3, float("nan"))], "sensor_id string, value double")
    assert [r["predicted_type"] for r in TI.infer_types(readings.select("sensor_id", "value").unionByName(strange), sensors, types).where("sensor_id = 'x'").collect()] == [None]
