"""Jobs over ingested tables: measurement history, closing sites, the message backlog, forecasts."""

import datetime as dt
from collections import Counter

from compare import diff, rows_of_spark
from pyspark.sql import functions as F

from gaugeflow.operators import forecast as FC
from gaugeflow.plans import alerting, catalog, jobs, monitoring
from gaugeflow.sources.store import TableStore
from gaugeflow.sources.tables import read_table


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _watched(monkeypatch):
    """Stores made while a query runs, in order."""
    made, start = [], TableStore.__init__

    def watched(self, *args, **options):
        start(self, *args, **options)
        made.append(self)

    monkeypatch.setattr(TableStore, "__init__", watched)
    return made


def test_each_reading_is_published_or_set_aside(spark, data_dir, monkeypatch):
    root, made = f"{data_dir}/odd", _watched(monkeypatch)
    found = rows_of_spark(monitoring.measurement_history(spark, root))
    store = made[0]
    readings, sensors, gateways = (_rows(store.read_fact("readings")), *({r["id"]: r for r in _rows(store.read_dim(t))} for t in ("sensors", "gateways")))
    types, places = ({r["id"]: r for r in _rows(read_table(spark, root, t))} for t in ("sensor_types", "environments"))
    seen, history, aside = set(), [], {}
    for r in sorted(readings, key=lambda r: r["id"]):
        key, sensor = (r["sensor_id"], r["gathered_at"], r["value"]), sensors.get(r["sensor_id"], {})
        kind = types.get(sensor.get("type_id"))
        reason = "resent" if key in seen else "no_type" if not kind else "no_value" if r["value"] is None else None
        if reason is None and (r["gathered_at"] is None or r["gathered_at"] < dt.datetime(2001, 1, 1)):
            reason = "bad_clock"
        seen.add(key)
        if reason:
            aside[r["id"]] = reason
            continue
        place = places.get(gateways.get(sensor["gateway_id"], {}).get("environment_id"), {})
        history.append((r["id"], r["sensor_id"], sensor["name"], kind["name"], kind["unit"], place.get("name"), r["value"], r["gathered_at"], r["created_at"]))
    assert set(aside.values()) == {"resent", "no_type", "no_value", "bad_clock"}
    assert diff(found, history) == ([], [])
    written = {r["id"]: r["reason"] for r in _rows(store.read_run("measurements", 1).where("part = 'quarantine'"))}
    assert written == aside and len(found) + len(aside) == len(readings)


def test_no_row_refers_to_a_closed_site(spark, data_dir, monkeypatch):
    root, made = f"{data_dir}/sf0.001", _watched(monkeypatch)
    deleted = Counter(r["table_name"] for r in _rows(catalog.decommission_sites(spark, root)))
    before, left = made[0], made[-1]
    ids = {t: {r["id"] for r in _rows(left.read_dim(t))} for t in ("environments", "gateways", "logs", "sensors", "readings", "alert_rules")}
    old = {t: _rows(read_table(spark, root, t)) for t in ("environments", "alert_rules")} | {
        "gateways": _rows(before.read_dim("gateways")), "sensors": _rows(before.read_dim("sensors")), "logs": _rows(before.read_fact("logs")), "readings": _rows(before.read_fact("readings"))}
    links = {"gateways": ("environment_id", "environments"), "logs": ("gateway_id", "gateways"), "sensors": ("gateway_id", "gateways"), "readings": ("sensor_id", "sensors"), "alert_rules": ("sensor_id", "sensors")}
    gone = {"environments": {1, 2, 3}}
    for table, (key, parent) in links.items():
        gone[table] = {r["id"] for r in old[table] if r[key] in gone[parent]}
    for table, rows in old.items():
        assert ids[table] == {r["id"] for r in rows} - gone[table] and deleted[table] == len(gone[table]), table
    assert deleted["logs"] and deleted["readings"]


def test_each_waiting_message_is_sent_once(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    found = rows_of_spark(alerting.deliver_alert_backlog(spark, root, outage_ticks=12))
    replay, active = rows_of_spark(alerting.alert_replay(spark, root)), rows_of_spark(alerting.active_subscribers(spark, root))
    last = rows_of_spark(alerting.conditions_replay(spark, root).agg(F.max("tick")))[0][0]
    waited = [(r[0], r[1]) for r in replay if r[0] > last - dt.timedelta(hours=2)]
    assert Counter(m[:4] for m in found) == Counter((*w, *s) for w in waited for s in active)
    now = {(r[0], r[1]): r[2] for r in rows_of_spark(alerting.alert_notifications(spark, root))}
    assert {(m[1], m[3]): m[4] for m in found if m[0] == last} == now
    # Messages queued later replace none, and a run that is repeated sends the same again under its own number only.
    store = TableStore(spark, str(tmp_path))
    rows = [(last + dt.timedelta(minutes=10 * k), 1, k % 2, "x", "y") for k in range(6)]  # made up for the test
    queued = spark.createDataFrame(rows, "tick timestamp_ntz, rule_id long, subscriber_id long, code string, message string")
    jobs.queue_alerts(store, queued.where("subscriber_id = 0"), 1)
    assert jobs.send_alerts(store, 1).count() == 3
    jobs.queue_alerts(store, queued.where("subscriber_id = 1"), 2)
    assert jobs.send_alerts(store, 2).count() == 3 == jobs.send_alerts(store, 2).count()
    assert jobs.send_alerts(store, 3).count() == 0 and store.read_table("sent").count() == 6


def test_forecasts_beat_the_mean_and_use_no_later_value(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    values = {r["id"]: r["value"] for r in _rows(read_table(spark, root, "readings"))}
    found = _rows(monitoring.reading_forecast(spark, root))
    cut = min(r["created_at"] for r in found)
    old = _rows(alerting.typed_readings(spark, root).where(F.col("created_at") < F.lit(cut)))
    for type_id, most in ((1, 0.75), (2, 0.75), (6, 0.95)):
        earlier = [r["value"] for r in old if r["type_id"] == type_id and r["value"] is not None]
        mean, rows = sum(earlier) / len(earlier), [r for r in found if r["type_id"] == type_id]
        assert sum(abs(r["predicted"] - values[r["id"]]) for r in rows) <= most * sum(abs(mean - values[r["id"]]) for r in rows)
    at = dt.datetime(2026, 2, 1, 5)
    made = spark.createDataFrame([(1, "a", 1, at, 10.0), (2, "b", 1, at + dt.timedelta(hours=6), 20.0)], "id long, sensor_id string, type_id int, created_at timestamp_ntz, value double")
    new = spark.createDataFrame([(3, "c", 1, at, None), (4, "a", 2, at, 1.0)], made.schema)
    model = FC.merged_sums(FC.hourly_sums(made.where("id = 1")), FC.hourly_sums(made.where("id = 2")))
    assert [(r["id"], r["predicted"] < 15) for r in FC.forecast(new, model).collect()] == [(3, True)]
