"""Continuous ingest, running state and live alerting as Structured Streaming queries.

Every stream checkpoints its progress under the store. Work per micro-batch happens in
``foreachBatch`` with the batch id as the version of everything it writes, so a batch replayed
after a restart overwrites its own earlier attempt: nothing is lost or written twice. No
watermark is used, because late device times must always be accepted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.times import ntz_literal, utc_now_second
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.operators import alerts as A
from gaugeflow.operators import ingest as I
from gaugeflow.operators import state as S
from gaugeflow.plans import jobs
from gaugeflow.sources.schemas import RAW_MESSAGES, READINGS
from gaugeflow.sources.store import TableStore


def _latest_state_merge(previous: DataFrame | None, new_readings: DataFrame) -> DataFrame:
    """Latest reading per sensor after adding ``new_readings`` to the previous state."""
    rows = new_readings.select("sensor_id", F.col("id").alias("reading_id"), "value", "gathered_at", "created_at")
    if previous is not None:
        rows = previous.select("sensor_id", "reading_id", "value", "gathered_at", "created_at").unionByName(rows)
    agg = rows.groupBy("sensor_id").agg(F.max(F.struct("created_at", "reading_id", "value", "gathered_at")).alias("_l"))
    return agg.select("sensor_id", F.col("_l.reading_id").alias("reading_id"), F.col("_l.value").alias("value"),
                      F.col("_l.gathered_at").alias("gathered_at"), F.col("_l.created_at").alias("created_at"))


def _landed(spark: SparkSession, landing: str, max_files: int | None) -> DataFrame:
    """The stream of landed messages; a micro-batch takes all new files unless the caller sets a limit."""
    reader = spark.readStream.schema(RAW_MESSAGES)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(landing)


def start_ingest(spark: SparkSession, store: TableStore, landing: str, trigger: dict | None = None,
                 max_files: int | None = None) -> StreamingQuery:
    """Ingest landed message files continuously into the store's tables.

    Each micro-batch is one ingest batch (id = micro-batch id + 1) against the tables the previous
    batch left. The latest reading per sensor is kept as a versioned state table beside them.
    """
    source = _landed(spark, landing, max_files)

    def run(batch_df: DataFrame, batch_id: int) -> None:
        b = batch_id + 1
        out = jobs.ingest_batch(store, batch_df, b)
        prev = store.read_dim("latest_per_sensor", before=b)
        store.write_dim("latest_per_sensor", _latest_state_merge(prev, I.readings(out["decoded"])), b)
        store.drop_stage(b)

    trig = trigger or {"availableNow": True}
    return (source.writeStream.foreachBatch(run).option("checkpointLocation", store.path("_checkpoints/ingest"))
            .trigger(**trig).start())


def start_latest_per_sensor(spark: SparkSession, store: TableStore, landing: str, trigger: dict | None = None,
                            max_files: int | None = None) -> StreamingQuery:
    """Keep the latest reading of every sensor while messages stream in.

    The per-sensor maximum is a streaming aggregation whose state lives in the checkpoint;
    each micro-batch's updated rows are merged into a versioned table. Landing copies need no
    special care: the maximum of a row and its copy is the row.
    """
    source = _landed(spark, landing, max_files)
    rd = I.readings(I.decode_messages(source, dedupe=False))
    agg = rd.groupBy("sensor_id").agg(F.max(F.struct("created_at", "id", "value", "gathered_at")).alias("_l"))
    updates = agg.select("sensor_id", F.col("_l.id").alias("id"), F.col("_l.value").alias("value"),
                         F.col("_l.gathered_at").alias("gathered_at"), F.col("_l.created_at").alias("created_at"))

    def run(batch_df: DataFrame, batch_id: int) -> None:
        b = batch_id + 1
        prev = store.read_dim("latest_per_sensor", before=b)
        store.write_dim("latest_per_sensor", _latest_state_merge(prev, batch_df), b)

    trig = trigger or {"availableNow": True}
    return (updates.writeStream.outputMode("update").foreachBatch(run)
            .option("checkpointLocation", store.path("_checkpoints/latest")).trigger(**trig).start())


def start_reject_counts(spark: SparkSession, store: TableStore, landing: str, trigger: dict | None = None,
                        max_files: int | None = None) -> StreamingQuery:
    """Running count of rejected messages per reason.

    A micro-batch's rejects are checked against the rejects already recorded for the same arrival
    dates, so landing copies in later batches and replayed batches count once.
    """
    source = _landed(spark, landing, max_files)

    def run(batch_df: DataFrame, batch_id: int) -> None:
        b = batch_id + 1
        d = jobs.stage_decoded(store, batch_df, b)
        store.write_fact("messages", d.select("seq", "received_at", "branch", "reason"), b, "received_at")
        rejects = I.rejected_messages(d)
        store.write_fact("rejects", rejects, b, "received_at")
        counts = rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("rejects"))
        prev = store.read_dim("reject_counts", before=b)
        if prev is not None:
            counts = prev.unionByName(counts).groupBy("reason").agg(F.sum("rejects").cast("long").alias("rejects"))
        store.write_dim("reject_counts", counts, b)
        store.drop_stage(b)

    trig = trigger or {"availableNow": True}
    return (source.writeStream.foreachBatch(run).option("checkpointLocation", store.path("_checkpoints/rejects"))
            .trigger(**trig).start())


def start_alerts(spark: SparkSession, store: TableStore, readings_folder: str, current: Callable[[str], DataFrame],
                 interval_seconds: int = 600, trigger: dict | None = None) -> StreamingQuery:
    """Live alerting: on every tick re-read the rules, latest readings and subscribers; rewrite the outbox.

    A ``rate-micro-batch`` source is the clock: it yields a row on every trigger, so each tick runs
    even when no reading arrived. Readings are read as a stream and folded into a latest-per-sensor
    state table; the tick then evaluates the rules against that state and replaces the outbox.
    Each tick's messages are also queued until ``jobs.send_alerts`` sends them. ``current`` is called at every tick and reads alert_rules, sensor_labels, subscribers and sensors by
    name as they are then, so a changed rule counts from the next tick on. The first tick runs at start, then one
    every ``interval_seconds`` of processing time.
    """
    clock = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
             .select(F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("sensor_id"),
                     F.lit(None).cast("double").alias("value"), F.lit(None).cast("timestamp_ntz").alias("gathered_at"),
                     F.lit(None).cast("timestamp_ntz").alias("created_at"), F.lit(True).alias("_clock")))
    rd = spark.readStream.schema(READINGS).parquet(readings_folder).select(*READINGS.fieldNames(), F.lit(False).alias("_clock"))
    both = rd.unionByName(clock)

    def run(batch_df: DataFrame, batch_id: int) -> None:
        b = batch_id + 1
        new = batch_df.filter(~F.col("_clock")).drop("_clock")
        prev = store.read_dim("alert_state", before=b)
        state = _latest_state_merge(prev, new)
        store.write_dim("alert_state", state, b)
        state = store.read_dim("alert_state")
        tick = utc_now_second()
        rules, labels, subscribers, sensors = map(current, ("alert_rules", "sensor_labels", "subscribers", "sensors"))
        latest = S.latest_per_type_from_sensor_state(state, sensors)
        notes = A.addressed_alerts(A.fired_rules(rules, labels, latest), subscribers)
        jobs.queue_alerts(store, notes.withColumn("tick", ntz_literal(tick)), b)
        store.write_table("outbox", store.read_run("queue", b).select("tick", "rule_id", "code", "message"))

    trig = trigger or {"processingTime": f"{interval_seconds} seconds"}
    return (both.writeStream.foreachBatch(run).option("checkpointLocation", store.path("_checkpoints/alerts"))
            .trigger(**trig).start())

