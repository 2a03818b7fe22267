"""Stream queries run to completion over the stored tables (``availableNow``), for checking results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.plans import jobs
from gaugeflow.session import fresh_folder
from gaugeflow.sources.landing import land_files
from gaugeflow.sources.store import TableStore
from gaugeflow.sources.tables import read_table
from gaugeflow.streaming import commands as SC
from gaugeflow.streaming import jobs as SJ


def _landed_messages(spark: SparkSession, root: str, folder: str) -> dict:
    landing = f"{folder}/landing"
    return {"landing": landing, "max_files": land_files(read_table(spark, root, "raw_messages"), landing, "seq")}


def streamed_store(spark: SparkSession, root: str) -> TableStore:
    """A store into which all landed messages were streamed in seq order."""
    folder = fresh_folder(spark, "stream-ingest")
    store = jobs.bootstrap_store(spark, root, f"{folder}/store")
    SJ.start_ingest(spark, store, **_landed_messages(spark, root, folder)).awaitTermination()
    return store


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed messages through ingest in several micro-batches; row counts at the end."""
    return jobs.ingest_counts(streamed_store(spark, root))


def stream_latest_per_sensor(spark: SparkSession, root: str) -> DataFrame:
    folder = fresh_folder(spark, "stream-latest")
    store = TableStore(spark, f"{folder}/store")
    q = SJ.start_latest_per_sensor(spark, store, **_landed_messages(spark, root, folder))
    q.awaitTermination()
    return store.read_dim("latest_per_sensor")


def stream_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    folder = fresh_folder(spark, "stream-rejects")
    store = TableStore(spark, f"{folder}/store")
    q = SJ.start_reject_counts(spark, store, **_landed_messages(spark, root, folder))
    q.awaitTermination()
    return store.read_dim("reject_counts")


def stream_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Run the alert stream until the stored readings are consumed; the outbox of the last tick."""
    folder = fresh_folder(spark, "stream-alerts")
    store = TableStore(spark, f"{folder}/store")
    readings_folder = f"{folder}/readings"
    land_files(read_table(spark, root, "readings"), readings_folder, "id")
    q = SJ.start_alerts(spark, store, readings_folder, lambda name: read_table(spark, root, name), trigger={"availableNow": True})
    q.awaitTermination()
    return store.read_table("outbox")


def stream_bot_commands(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stored bot commands as three streams; the rules and subscribers afterwards."""
    folder = fresh_folder(spark, "stream-commands")
    store = TableStore(spark, f"{folder}/store")
    store.write_dim("rules", read_table(spark, root, "alert_rules"), 0)
    store.write_dim("subscribers", read_table(spark, root, "subscribers"), 0)
    landings = {}
    for name in SC.REQUESTS:
        landings[name] = f"{folder}/{name}"
        land_files(read_table(spark, root, name), landings[name], "seq")
    labels = read_table(spark, root, "sensor_labels")
    SC.start_commands(spark, store, landings, lambda: labels, max_files=1).awaitTermination()
    SC.settle(store, labels)
    rules = store.read_dim("rules").select(F.lit("rules").alias("table_name"), "id", "sensor_id", "condition", "value")
    subscribers = store.read_dim("subscribers").select(F.lit("subscribers").alias("table_name"), "id", "code", "active")
    return rules.unionByName(subscribers, allowMissingColumns=True)
