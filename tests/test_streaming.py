"""Streams: equal to batch, restartable from their checkpoints, and idempotent per batch."""

import tempfile
import time

from pyspark.sql import functions as F

from gaugeflow.operators import alerts as A
from gaugeflow.operators import catalog as C
from gaugeflow.operators import ingest as I
from gaugeflow.operators import state as S
from gaugeflow.plans import jobs, streams
from gaugeflow.sources.store import TableStore
from gaugeflow.sources.tables import read_table
from gaugeflow.streaming import jobs as SJ


def _land(df, folder, parts):
    seqs = sorted(r.seq for r in df.select("seq").distinct().collect())
    step = len(seqs) // parts + 1
    for i in range(parts):
        chunk = seqs[i * step:(i + 1) * step]
        if chunk:
            df.filter(F.col("seq").between(chunk[0], chunk[-1])).coalesce(1).write.mode("append").parquet(folder)


def _tables(store):
    return {
        "readings": sorted(store.read_fact("readings").collect()),
        "logs": sorted(store.read_fact("logs").collect()),
        "rejects": sorted(store.read_fact("rejects").collect()),
        "sensors": sorted(C.contract_sensors(store.read_dim("sensors")).collect()),
        "gateways": sorted(C.contract_gateways(store.read_dim("gateways")).collect()),
    }


def test_ingest_stream_restarts_and_equals_batch(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    raw = read_table(spark, root, "raw_messages")
    base = tempfile.mkdtemp(prefix="stream-test-")
    batch_store = jobs.bootstrap_store(spark, root, f"{base}/batch")
    jobs.ingest_batch(batch_store, raw, 1)
    want = _tables(batch_store)

    store = jobs.bootstrap_store(spark, root, f"{base}/stream")
    landing = f"{base}/landing"
    half = raw.filter(F.col("seq") <= raw.approxQuantile("seq", [0.5], 0.0)[0])
    _land(half, landing, 2)
    SJ.start_ingest(spark, store, landing, max_files=1).awaitTermination()
    # Stopped; more files land, including copies of rows already handled, then it restarts.
    _land(raw.subtract(half), landing, 2)
    raw.limit(25).coalesce(1).write.mode("append").parquet(landing)
    SJ.start_ingest(spark, store, landing, max_files=1).awaitTermination()
    assert _tables(store) == want

    # A batch replayed under its own id changes nothing.
    last = store.versions("sensors")[-1]
    jobs.ingest_batch(store, raw.limit(25), last)
    assert _tables(store) == want
    latest = sorted(store.read_dim("latest_per_sensor").collect())
    assert latest == sorted(tuple(r)[:5] for r in S.latest_per_sensor(store.read_fact("readings").filter(
        F.col("id").isin([x.id for x in I.readings(I.decode_messages(raw)).collect()]))).collect())


def test_latest_per_sensor_and_reject_count_streams(spark, data_dir):
    root = f"{data_dir}/odd"
    raw = read_table(spark, root, "raw_messages")
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing = f"{base}/landing"
    _land(raw, landing, 2)
    store = TableStore(spark, f"{base}/store")
    SJ.start_latest_per_sensor(spark, store, landing).awaitTermination()
    SJ.start_reject_counts(spark, store, landing).awaitTermination()
    raw.limit(40).coalesce(1).write.mode("append").parquet(landing)  # landing copies arrive later
    SJ.start_latest_per_sensor(spark, store, landing).awaitTermination()
    SJ.start_reject_counts(spark, store, landing).awaitTermination()
    d = I.decode_messages(raw)
    want_latest = sorted(tuple(r)[:5] for r in S.latest_per_sensor(I.readings(d)).collect())
    assert sorted(tuple(r) for r in store.read_dim("latest_per_sensor").select(
        "sensor_id", "reading_id", "value", "gathered_at", "created_at").collect()) == want_latest
    want_counts = sorted(tuple(r) for r in I.rejected_messages(d).groupBy("reason").count().collect())
    assert sorted(tuple(r) for r in store.read_dim("reject_counts").collect()) == want_counts


def test_alert_stream_ticks_without_new_data(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    base = tempfile.mkdtemp(prefix="stream-test-")
    readings_folder = f"{base}/readings"
    read_table(spark, root, "readings").coalesce(1).write.parquet(readings_folder)
    current = {n: read_table(spark, root, n) for n in ("alert_rules", "sensor_labels", "subscribers", "sensors")}
    rules, labels, subs, sensors = current.values()
    store = TableStore(spark, f"{base}/store")
    q = SJ.start_alerts(spark, store, readings_folder, current.get, interval_seconds=2)
    try:
        deadline = time.time() + 120
        while time.time() < deadline and len(store.versions("alert_state")) < 3:
            time.sleep(1)
    finally:
        q.stop()
    assert len(store.versions("alert_state")) >= 3  # ticks kept running with no new readings
    want = sorted(tuple(r) for r in A.notifications(
        A.fired_rules(rules, labels, S.latest_per_type(read_table(spark, root, "readings"), sensors)), subs).collect())
    out = store.read_table("outbox")
    assert out.select("tick").distinct().count() == 1
    assert sorted(tuple(r) for r in out.select("rule_id", "code", "message").collect()) == want
    # Restart from the checkpoint: the next tick still alerts.
    before = len(store.versions("alert_state"))
    SJ.start_alerts(spark, store, readings_folder, current.get, trigger={"availableNow": True}).awaitTermination()
    assert len(store.versions("alert_state")) > before
    assert sorted(tuple(r) for r in store.read_table("outbox").select("rule_id", "code", "message").collect()) == want
    # A rule that changes between two ticks counts at the second.
    fired = A.fired_rules(rules, labels, S.latest_per_type(read_table(spark, root, "readings"), sensors)).first()
    current["alert_rules"] = rules.filter(F.col("id") == fired["rule_id"]).withColumn("id", F.lit(9001).cast("long"))
    SJ.start_alerts(spark, store, readings_folder, current.get, trigger={"availableNow": True}).awaitTermination()
    assert {r["rule_id"] for r in store.read_table("outbox").collect()} == {9001}


def test_stored_history_streams_in_order(spark, data_dir):
    store = streams.streamed_store(spark, f"{data_dir}/sf0.001")
    ledger = spark.read.parquet(store.path("messages")).groupBy("batch").agg(F.min("seq").alias("low"), F.max("seq").alias("high"))
    ranges = [(r["low"], r["high"]) for r in ledger.orderBy("batch").collect()]
    assert len(ranges) > 2
    assert all(before[1] < after[0] for before, after in zip(ranges, ranges[1:]))
