"""Queries over landed messages and the ingest job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import catalog as C
from gaugeflow.operators import ingest as I
from gaugeflow.operators import monitoring as M
from gaugeflow.plans import jobs
from gaugeflow.session import fresh_folder, work_root
from gaugeflow.sources.store import TableStore
from gaugeflow.sources.tables import read_table


def decoded(spark: SparkSession, root: str) -> DataFrame:
    return I.decode_messages(read_table(spark, root, "raw_messages"))


def decoded_once(spark: SparkSession, root: str) -> DataFrame:
    """The decoded messages kept in the shared folder, for queries that use them more than once."""
    work_root(spark)
    return decoded(spark, root).checkpoint()


def _stored(spark: SparkSession, name: str, rows: DataFrame, date_col: str) -> DataFrame:
    """Write the rows to a fact table of a fresh store and return what the table then holds."""
    store = TableStore(spark, fresh_folder(spark, name))
    store.write_fact(name, rows, 1, date_col)
    return store.read_fact(name)


def _new_version(spark: SparkSession, name: str, merged: DataFrame) -> DataFrame:
    """Write a merged catalog table as a new version and return that version."""
    store = TableStore(spark, fresh_folder(spark, name))
    store.write_dim(name, merged, 1)
    return store.read_dim(name)


def route_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct landed message with its top-level type and routing branch."""
    return I.route_messages(decoded(spark, root))


def rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Write the messages that cannot be stored, with the first reason that applies, to the rejects table."""
    return _stored(spark, "rejects", I.rejected_messages(decoded(spark, root)), "received_at")


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Append valid publications, normalised, to the readings table."""
    return _stored(spark, "readings", I.readings(decoded(spark, root)), "created_at")


def gateway_logs(spark: SparkSession, root: str) -> DataFrame:
    """Append valid gateway logs with their device time to the logs table."""
    return _stored(spark, "logs", I.gateway_logs(decoded(spark, root), with_arrival=True), "arrival")


def announced_devices(spark: SparkSession, root: str) -> DataFrame:
    """Identification device lists flattened to one row per typed sensor."""
    return I.announced_devices(decoded(spark, root))


def sensor_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The sensor catalog merged with the landed batch."""
    d = decoded_once(spark, root)
    merged = C.merge_sensors(read_table(spark, root, "sensors"), I.announced_devices(d), I.readings(d))
    return C.contract_sensors(_new_version(spark, "sensors", merged))


def gateway_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The gateway catalog with gateways first seen in the batch registered."""
    d = decoded(spark, root)
    return C.contract_gateways(_new_version(spark, "gateways", C.merge_gateways(read_table(spark, root, "gateways"), C.gateway_candidates(d))))


def duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    """Messages landed more than once under the same seq."""
    return M.duplicate_landings(read_table(spark, root, "raw_messages").select("seq", "received_at"))


def catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """What the batch adds or changes in the sensor catalog."""
    d = decoded_once(spark, root)
    before = read_table(spark, root, "sensors")
    ann = I.announced_devices(d)
    return C.catalog_changes(before, ann, C.merge_sensors(before, ann, I.readings(d)))


def readings_typed_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings whose sensor gains a type through the batch's announcements."""
    d = decoded_once(spark, root)
    before = read_table(spark, root, "sensors")
    merged = C.merge_sensors(before, I.announced_devices(d), I.readings(d))
    return C.readings_typed_by_batch(read_table(spark, root, "readings"), before, merged)


def moved_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Sensors announced under more than one gateway, or under another than their catalog one."""
    return C.moved_sensors(I.announced_devices(decoded(spark, root)), read_table(spark, root, "sensors"))


def sensor_announcement_history(spark: SparkSession, root: str) -> DataFrame:
    """Every sensor announcement with the interval during which it held."""
    return M.announcement_history(I.announced_devices(decoded(spark, root)))


def gateway_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogued gateway, its valid messages in the batch and when it was last seen."""
    return C.gateway_last_seen(decoded_once(spark, root), read_table(spark, root, "gateways"))


def reject_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    return M.reject_counts_daily(I.rejected_messages(decoded(spark, root)))


def message_type_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    return M.message_type_counts_daily(decoded(spark, root))


def gateway_traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    return M.gateway_traffic_daily(decoded(spark, root))


def gateway_silences(spark: SparkSession, root: str) -> DataFrame:
    """Periods longer than half an hour in which a gateway sent no valid message."""
    return M.gateway_silences(decoded(spark, root))


def busiest_gateways(spark: SparkSession, root: str) -> DataFrame:
    return M.busiest_gateways(decoded(spark, root))


def resent_publications(spark: SparkSession, root: str) -> DataFrame:
    return M.resent_publications(I.readings(decoded(spark, root)))


def gateway_log_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.gateway_log_summary(I.gateway_logs(decoded(spark, root)))


def orphan_logs(spark: SparkSession, root: str) -> DataFrame:
    """Log rows whose gateway the stored catalog lacks; it must be registered before they can be stored."""
    logs = I.gateway_logs(decoded(spark, root)).select(F.col("id").alias("log_id"), "gateway_id")
    return logs.join(read_table(spark, root, "gateways").select(F.col("id").alias("gateway_id")), "gateway_id", "left_anti").select("log_id", "gateway_id")


def log_fault_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Log messages that differ only in numbers, case or spacing, counted together."""
    return M.log_fault_patterns(I.gateway_logs(decoded(spark, root)))


def out_of_order_landings(spark: SparkSession, root: str) -> DataFrame:
    """Messages that landed after later ones, and by how much, to tell how long ingest should wait."""
    return M.out_of_order_landings(read_table(spark, root, "landings"), read_table(spark, root, "raw_messages"))


def device_driver_census(spark: SparkSession, root: str) -> DataFrame:
    return M.device_driver_census(I.device_elements(decoded(spark, root)))


def ingest_messages(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest job over all landed messages into a fresh store; row counts of its tables."""
    store = jobs.bootstrap_store(spark, root, fresh_folder(spark, "ingest"))
    jobs.ingest_batch(store, read_table(spark, root, "raw_messages"), batch=1)
    store.drop_stage(1)
    return jobs.ingest_counts(store)


def ingest_other_format(spark: SparkSession, root: str) -> DataFrame:
    """Take in the readings and logs of devices that speak the second message format, and register these devices."""
    store = jobs.bootstrap_store(spark, root, fresh_folder(spark, "second-format"))
    return jobs.ingest_second_format(store, read_table(spark, root, "raw_messages"), batch=1)


def reingest_day(spark: SparkSession, root: str, day: str = "2026-02-25") -> DataFrame:
    """Rebuild one arrival day of readings from the landed messages, replacing only that day."""
    store = TableStore(spark, fresh_folder(spark, "reingest"))
    start = F.lit(day).cast("timestamp_ntz")
    landed = read_table(spark, root, "raw_messages").filter((F.col("received_at") >= start) & (F.col("received_at") < start + F.expr("INTERVAL 1 DAY")))
    store.replace_fact_day("readings", I.readings(I.decode_messages(landed)), day, batch=1, date_col="created_at")
    return store.read_fact_days("readings", day, str(dt.date.fromisoformat(day) + dt.timedelta(days=1)))


# Reference SQL (DuckDB) for the queries that plain SQL states without decoding messages.
OUT_OF_ORDER_LANDINGS_SQL = """
WITH a AS (SELECT l.*, m.received_at FROM landings l JOIN (SELECT DISTINCT seq, received_at FROM raw_messages) m USING (seq)),
p AS (SELECT *, max(received_at) OVER (ORDER BY landing_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM a)
SELECT landing_id, file_id, seq, (epoch_us(latest) - epoch_us(received_at)) / 1e6 AS behind_seconds FROM p WHERE latest > received_at
"""

DUPLICATE_LANDINGS_SQL = """
SELECT seq, count(*) AS copies, min(received_at) AS received_at FROM raw_messages GROUP BY seq HAVING count(*) > 1
"""
