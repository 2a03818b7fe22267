"""Jobs that write: idempotent ingest, one-day rebuilds, the report export, seeding."""

import csv
import datetime as dt
import glob
import tempfile

from pyspark.sql import functions as F

from gaugeflow.operators import catalog as C
from gaugeflow.operators import ingest as I
from gaugeflow.operators import rules as R
from gaugeflow.plans import catalog as PC
from gaugeflow.plans import jobs
from gaugeflow.sources.schemas import TABLES
from gaugeflow.sources.store import TableStore
from gaugeflow.sources.tables import read_table


def _snapshot(store):
    return (sorted(store.read_fact("readings").collect()), sorted(store.read_fact("logs").collect()),
            sorted(store.read_fact("rejects").collect()), sorted(C.contract_sensors(store.read_dim("sensors")).collect()),
            sorted(C.contract_gateways(store.read_dim("gateways")).collect()))


def test_ingest_twice_leaves_the_same_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    raw = read_table(spark, root, "raw_messages")
    store = jobs.bootstrap_store(spark, root, tempfile.mkdtemp(prefix="jobs-test-"))
    jobs.ingest_batch(store, raw, 1)
    first = _snapshot(store)
    jobs.ingest_batch(store, raw, 1)   # retried under the same id
    assert _snapshot(store) == first
    jobs.ingest_batch(store, raw, 2)   # the same messages landed again as a new batch
    assert _snapshot(store) == first
    stored = read_table(spark, root, "readings").count()
    assert len(first[0]) == stored + I.readings(I.decode_messages(raw)).count()


def test_reingest_day_replaces_only_that_day(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    store = TableStore(spark, tempfile.mkdtemp(prefix="jobs-test-"))
    rows = I.readings(I.decode_messages(read_table(spark, root, "raw_messages")))
    jobs_days = [r[0] for r in rows.select(F.to_date("created_at")).distinct().collect()]
    store.write_fact("readings", rows, 1, "created_at")
    day = sorted(jobs_days)[1].isoformat()
    others = sorted(store.read_fact("readings").filter(F.to_date("created_at") != F.lit(day).cast("date")).collect())
    for _ in range(2):
        store.replace_fact_day("readings", rows, day, 7, "created_at")
        got = store.read_fact("readings")
        assert sorted(got.filter(F.to_date("created_at") != F.lit(day).cast("date")).collect()) == others
        assert sorted(got.filter(F.to_date("created_at") == F.lit(day).cast("date")).collect()) == \
            sorted(rows.filter(F.to_date("created_at") == F.lit(day).cast("date")).collect())


def test_retry_after_a_day_rebuild_adds_nothing(spark, data_dir):
    root = f"{data_dir}/odd"
    raw = read_table(spark, root, "raw_messages")
    store = jobs.bootstrap_store(spark, root, tempfile.mkdtemp(prefix="jobs-test-"))
    jobs.ingest_batch(store, raw, 1)
    first = _snapshot(store)
    rows = I.readings(I.decode_messages(raw))
    day = rows.select(F.max(F.to_date("created_at"))).first()[0].isoformat()
    store.replace_fact_day("readings", rows, day, 7, "created_at")
    assert _snapshot(store) == first
    jobs.ingest_batch(store, raw, 1)
    assert _snapshot(store) == first


def test_rule_ids_are_not_given_again(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    store = TableStore(spark, tempfile.mkdtemp(prefix="jobs-test-"))
    rules, labels = read_table(spark, root, "alert_rules"), read_table(spark, root, "sensor_labels")
    store.write_dim("rules", rules, 0)
    label, greatest = labels.first()["label"], rules.agg(F.max("id")).first()[0]
    # Bot requests made up for the test.
    create = spark.createDataFrame([(2, dt.datetime(2026, 3, 1), f"/{label}", "/IGUAL", "/3")], TABLES["rule_requests"])
    delete = spark.createDataFrame([(1, f"/{greatest}")], TABLES["delete_requests"])
    none = spark.createDataFrame([], TABLES["rule_requests"])
    jobs.rule_commands(store, none, delete, labels, 1)
    for _ in range(2):  # the second time is a retry
        ids = {r["id"] for r in jobs.rule_commands(store, create, spark.createDataFrame([], TABLES["delete_requests"]), labels, 2).collect()}
        assert greatest not in ids and greatest + 1 in ids and len(ids) == rules.count()


def test_report_export_pages(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    pages = R.report_pages(R.list_rules(read_table(spark, root, "alert_rules"), read_table(spark, root, "sensor_labels")))
    out = tempfile.mkdtemp(prefix="jobs-test-") + "/report"
    jobs.export_report(pages, out)
    n_pages = pages.select(F.max("page")).first()[0]
    for p in range(1, n_pages + 1):
        files = glob.glob(f"{out}/page={p}/*.csv")
        assert files
        rows = []
        for f in files:
            with open(f, newline="", encoding="utf-8") as fh:
                r = list(csv.reader(fh))
                if r:
                    assert r[0] == ["ID", "Sensor", "Condição", "Valor"]
                    rows += r[1:]
        assert len(rows) == (30 if p < n_pages else pages.filter(F.col("page") == p).count())


def test_seed_only_empty_tables(spark, data_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="jobs-test-"))
    at = dt.datetime(2026, 1, 1)
    PC.seed_store(store, at)
    types = sorted((r.id, r.name, r.unit) for r in store.read_dim("sensor_types").collect())
    assert types[0] == (1, "temperature", "°C") and types[5] == (6, "wind", "km/h") and len(types) == 6
    envs = sorted((r.id, r.name) for r in store.read_dim("environments").collect())
    assert envs[0] == (1, "Reservatório R1") and envs[-1] == (24, "Reservatório R24")
    assert store.read_dim("readings").count() == 0
    before = store.versions("sensor_types")
    PC.seed_store(store, at)
    assert store.versions("sensor_types") == before


def test_seed_when_tables_are_missing(spark):
    rows = PC.seed_dimensions(spark, tempfile.mkdtemp(prefix="jobs-test-")).collect()
    assert len(rows) == 30 and ("environments", 24, "Reservatório R24") in [tuple(r) for r in rows]
