"""Jobs that write: batch ingest, the alert tick, day rebuilds and the rule report export."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.times import epoch_seconds, ntz_literal, utc_now_second
from gaugeflow.operators import alerts as A
from gaugeflow.operators import catalog as C
from gaugeflow.operators import ingest as I
from gaugeflow.operators import integrity as G
from gaugeflow.operators import rules as R
from gaugeflow.operators import second_format as SF
from gaugeflow.operators import state as S
from gaugeflow.sources.store import ANNOUNCEMENTS, TableStore

INGEST_OUTPUTS = ("readings", "logs", "rejects", "gateways", "sensors")


def stage_decoded(store: TableStore, raw: DataFrame, batch: int) -> DataFrame:
    """Decode a batch once and keep it in the store's staging area, so every output reads it.

    Messages whose seq an earlier batch already handled (landing copies split across batches,
    or a replayed batch) are removed against the message ledger; only the ledger partitions of
    the batch's arrival dates are read.
    """
    decoded = I.decode_messages(raw).withColumn("arrival_date", F.to_date("received_at"))
    if store.exists(store.path("messages")):
        full = store.spark.read.option("basePath", store.path("messages")).parquet(store.path("messages"))
        # Literal dates, so that only these partitions of the ledger are listed and read.
        first, last = raw.agg(F.to_date(F.min("received_at")), F.to_date(F.max("received_at"))).first()
        dates = F.col("arrival_date").between(F.lit(first), F.lit(last))
        prior = full.filter(dates & (F.col("batch") < batch)).select("seq", "arrival_date")
        decoded = decoded.join(prior, ["arrival_date", "seq"], "left_anti")
    return store.stage(decoded, batch)


def ingest_batch(store: TableStore, raw: DataFrame, batch: int) -> dict[str, DataFrame]:
    """Ingest one landed batch: facts appended by arrival date, catalog merged as a new version.

    Re-running a batch id overwrites its own partitions and version, so retries are idempotent. The
    caller drops the batch's stage when it has no more use for the decoded messages.
    """
    d = stage_decoded(store, raw, batch)
    new_readings = I.readings(d)
    announced = I.announced_devices(d)
    sensors_before = store.read_dim("sensors", before=batch)
    gateways_before = store.read_dim("gateways", before=batch)
    sensors = C.merge_sensors(sensors_before, announced, new_readings)
    gateways = C.merge_gateways(gateways_before, C.gateway_candidates(d))
    # The writes are independent Spark jobs over the staged batch; submitting them together lets
    # the scheduler overlap them instead of running small jobs back to back.
    run_concurrently([
        lambda: store.write_fact("messages", d.select("seq", "received_at", "branch", "reason"), batch, "received_at"),
        lambda: store.write_fact("readings", new_readings, batch, "created_at"),
        lambda: store.write_fact("logs", I.gateway_logs(d, with_arrival=True), batch, "arrival"),
        lambda: store.write_fact("rejects", I.rejected_messages(d), batch, "received_at"),
        lambda: store.write_fact("announcements", announced, batch, "arrival"),
        lambda: store.write_dim("sensors", sensors, batch),
        lambda: store.write_dim("gateways", gateways, batch),
    ])
    return {"decoded": d, "sensors_before": sensors_before, "announced": announced}


def run_concurrently(actions) -> None:
    """Run independent Spark actions from parallel threads; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        for f in [pool.submit(a) for a in actions]:
            f.result()


def ingest_counts(store: TableStore) -> DataFrame:
    """Row counts of the five ingest tables as they stand in the store."""
    frames = {
        "readings": store.read_fact("readings"),
        "logs": store.read_fact("logs"),
        "rejects": store.read_fact("rejects"),
        "gateways": store.read_dim("gateways"),
        "sensors": store.read_dim("sensors"),
    }
    out = None
    for name in INGEST_OUTPUTS:
        part = frames[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def bootstrap_store(spark: SparkSession, root: str, store_root: str) -> TableStore:
    """A store whose stored state is the given tables: gateways and sensors as version 0, and the
    readings history attached as a read-only base path."""
    from gaugeflow.sources.tables import read_table, table_path

    store = TableStore(spark, store_root, base={"readings": table_path(root, "readings")})
    store.write_dim("gateways", C.with_provenance(read_table(spark, root, "gateways")), 0)
    store.write_dim("sensors", C.with_provenance(read_table(spark, root, "sensors")), 0)
    return store


def ingested_store(spark: SparkSession, root: str, store_root: str) -> TableStore:
    """A store with the given tables as its state, after ingesting all landed messages as one batch."""
    from gaugeflow.sources.tables import read_table

    store = bootstrap_store(spark, root, store_root)
    ingest_batch(store, read_table(spark, root, "raw_messages"), batch=1)
    store.drop_stage(1)
    return store


def ingest_second_format(store: TableStore, raw: DataFrame, batch: int) -> DataFrame:
    """Add the readings and logs of second-format messages to the store and register their devices; returns them.

    The batch has a number of its own, greater than that of the main ingest of these messages. Running it again
    replaces its rows, and rows that an earlier batch stored are not added again.
    """
    found = store.stage(SF.decode(raw), batch)

    def new(name: str, rows: DataFrame, arrival: str) -> DataFrame:
        dated = rows.withColumn("arrival_date", F.to_date(arrival))
        return dated.join(store.stored_before(name, batch), ["arrival_date", "id"], "left_anti")

    readings = SF.readings(found)
    announced = store.spark.createDataFrame([], ANNOUNCEMENTS)
    sensors = C.merge_sensors(store.read_dim("sensors", before=batch), announced, readings)
    gateways = C.merge_gateways(store.read_dim("gateways", before=batch), SF.gateway_candidates(found))
    run_concurrently([
        lambda: store.write_fact("readings", new("readings", readings, "created_at"), batch, "created_at"),
        lambda: store.write_fact("logs", new("logs", SF.logs(found), "arrival"), batch, "arrival"),
        lambda: store.write_dim("sensors", sensors, batch),
        lambda: store.write_dim("gateways", gateways, batch),
    ])
    return found


def migrate(store: TableStore, tables: dict[str, DataFrame], run: int = 1) -> DataFrame:
    """Move tables into ``store`` under its declared keys; returns the refused rows: table_name, row_id, fk_column.

    A row is refused if one of its keys has no parent that was itself loaded. One write sends each row of a
    table to its loaded or its refused part, and the next tables are compared with what was loaded.
    """
    loaded, refused = {}, None
    for name, keys in G.ENFORCED_KEYS.items():
        judged = G.with_failing_key(tables[name], {key: loaded[parent] for key, parent in keys})
        judged = judged.withColumn("part", F.when(F.col("fk_column").isNull(), F.lit("loaded")).otherwise(F.lit("refused")))
        store.write_run(name, judged, run, "part")
        written = store.read_run(name, run, judged.schema)
        loaded[name] = written.filter("part = 'loaded'").drop("part", "fk_column")
        rows = written.filter("part = 'refused'").select(F.lit(name).alias("table_name"), F.col("id").cast("string").alias("row_id"), "fk_column")
        refused = rows if refused is None else refused.unionByName(rows)
    return refused


def import_devices(store: TableStore, gateways: DataFrame, sensors: DataFrame, namespace: str, version: int) -> DataFrame:
    """Add supplied devices without ids to the stored catalog; returns them with the ids they have there.

    Columns as in ``catalog.supplied_devices``. An import that runs again under its namespace adds nothing twice.
    """
    new = C.supplied_devices(gateways, sensors, namespace, ntz_literal(utc_now_second()))
    for name, rows in zip(("gateways", "sensors"), new):
        stored = store.read_dim(name, before=version)
        added = rows.drop("ref").join(stored.select("id"), "id", "left_anti")
        store.write_dim(name, stored.unionByName(added, allowMissingColumns=True), version)
    report = [rows.select(F.lit(name).alias("table_name"), F.col("ref").alias("source_id"), "id",
                          (F.col("gateway_id") if name == "sensors" else F.lit(None).cast("string")).alias("gateway_id"), "name",
                          (F.col("type_id") if name == "sensors" else F.lit(None)).cast("int").alias("type_id"))
              for name, rows in zip(("gateways", "sensors"), new)]
    return report[0].unionByName(report[1])


def extend_alert_history(store: TableStore, sensors: DataFrame, rules: DataFrame, labels: DataFrame, first_day: str, end_day: str) -> None:
    """Replay the alert timer over the days from ``first_day`` to before ``end_day`` and add them to the history.

    A run stores the latest reading of every sensor and its last tick, from which the next run goes on, so only the
    readings of the new days are read. A run must start where another one ended, or on the day on which an
    earlier run started: it then replaces what that run added.
    """
    run = dt.date.fromisoformat(first_day).toordinal()
    before, marks = store.read_dim("alert_history_state", before=run), store.read_dim("alert_history_marks", before=run)
    done = marks.first() if marks is not None else None
    if done is not None and str(done["end_day"]) != first_day:
        raise ValueError(f"the run before ended with {done['end_day']}, so this one cannot start on {first_day}")
    readings = store.read_fact_days("readings", first_day, end_day)
    if before is not None:
        readings = before.unionByName(readings)
    last = done["last_tick"] if done else None
    states = A.tick_states(readings, sensors, start=None if last is None else last + A.TICK_SECONDS)
    store.write_run("alert_history", A.daily_fires(A.replay_fired(states, rules, labels)), run, "day")
    latest = S.latest_per_sensor(readings).withColumnRenamed("reading_id", "id").select(readings.columns)
    store.write_dim("alert_history_state", latest, run)
    reached = states.agg(F.coalesce(F.max(epoch_seconds(F.col("tick"))), F.lit(last)).cast("long").alias("last_tick"))
    store.write_dim("alert_history_marks", reached.withColumn("end_day", F.lit(end_day).cast("date")), run)


def alert_history(store: TableStore) -> DataFrame:
    """The daily history of alerts; a day that two runs share is summed up."""
    return store.read_table("alert_history").groupBy("day", "rule_id").agg(
        F.sum("ticks_fired").alias("ticks_fired"), F.min("first_tick").alias("first_tick"), F.max("last_tick").alias("last_tick"))


def rule_commands(store: TableStore, creates: DataFrame, deletes: DataFrame, labels: DataFrame, batch: int) -> DataFrame:
    """Apply create and delete requests to the stored rules; later commands and alert ticks read the result.

    The greatest id ever given to a rule is stored beside the rules, so an id is not given again after
    its rule is deleted. A batch that is retried starts from the same version and writes the same rows.
    """
    rules, given = store.read_dim("rules", before=batch), store.read_dim("rule_ids", before=batch)
    greatest = rules.agg(F.max("id")).first()[0] or 0
    if given is not None:
        greatest = max(greatest, given.first()["last_id"])
    accepted = R.validate_rule_requests(creates, labels).filter("status = 'ok'").count()
    store.write_dim("rule_ids", store.spark.range(1).select(F.lit(greatest + accepted).cast("long").alias("last_id")), batch)
    store.write_dim("rules", R.apply_commands(creates, deletes, labels, rules, after=greatest), batch)
    return store.read_dim("rules")


def alert_tick(store: TableStore, rules: DataFrame, labels: DataFrame, subscribers: DataFrame,
               readings: DataFrame, sensors: DataFrame, tick: dt.datetime) -> DataFrame:
    """Evaluate the rules now and replace the outbox with this tick's notifications."""
    latest = S.latest_per_type(readings, sensors)
    notes = A.notifications(A.fired_rules(rules, labels, latest), subscribers)
    out = notes.select(ntz_literal(tick).alias("tick"), "rule_id", "code", "message")
    store.write_table("outbox", out)
    return store.read_table("outbox")


def queue_alerts(store: TableStore, messages: DataFrame, run: int) -> None:
    """Queue messages (tick, rule_id, subscriber_id, code, message) until they are sent; other runs' messages stay."""
    store.write_run("queue", messages.select("tick", "rule_id", "subscriber_id", "code", "message"), run)


def send_alerts(store: TableStore, run: int, until: dt.datetime | None = None) -> DataFrame:
    """Hand over the waiting messages, or those queued up to ``until``; returns them.

    A run's messages are handed over by one commit of its part of the ``sent`` table, which records them too.
    A run that stops before that has sent nothing, and no later run sends again what is recorded.
    """
    waiting = store.read_table("queue").drop("run")
    if until is not None:
        waiting = waiting.filter(F.col("tick") <= ntz_literal(until))
    if store.exists(store.path("sent")):
        sent = store.read_table("sent").filter(F.col("run") != run)
        waiting = waiting.join(sent, ["tick", "rule_id", "subscriber_id"], "left_anti")
    store.write_run("sent", waiting, run)
    return store.read_run("sent", run)


def export_report(pages: DataFrame, path: str) -> None:
    """Write the rule report as one CSV file set per page, with display headers."""
    out = pages.select("page", F.col("id").alias("ID"), F.col("sensor").alias("Sensor"),
                       F.col("condition").alias("Condição"), F.col("value").alias("Valor"))
    out.write.mode("overwrite").partitionBy("page").option("header", True).csv(path)
