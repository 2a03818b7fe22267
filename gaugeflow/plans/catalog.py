"""Queries and maintenance jobs over the stored catalog: integrity, inventories, seeding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.times import utc_now_second
from gaugeflow.operators import catalog as C
from gaugeflow.operators import integrity as G
from gaugeflow.operators import rules as R
from gaugeflow.plans import jobs
from gaugeflow.session import fresh_folder
from gaugeflow.sources.schemas import STORED_TABLES, TABLES
from gaugeflow.sources.store import TableStore
from gaugeflow.sources.tables import read_table, table_path


def _tables(spark, root, *names):
    return {n: read_table(spark, root, n) for n in names}


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return G.orphan_rows(_tables(spark, root, "gateways", "sensors", "readings", "alert_rules", "environments", "sensor_types"))


def cascade_delete(spark: SparkSession, root: str, environment_ids=(1, 2, 3)) -> DataFrame:
    """Delete environments 1-3 and their dependents; each changed table is written without them."""
    res = G.cascade_delete(_tables(spark, root, "environments", "gateways", "sensors", "readings", "alert_rules"),
                           list(environment_ids))
    store = TableStore(spark, fresh_folder(spark, "cascade"))
    for t in ("environments", "gateways", "sensors", "readings", "alert_rules"):
        store.write_dim(t, res[t], 1)
    return G.cascade_report(res)


def decommission_sites(spark: SparkSession, root: str, environment_ids=(1, 2, 3)) -> DataFrame:
    """Delete environments 1-3 after an ingest, with all that depends on them; each table is written without it."""
    store = jobs.ingested_store(spark, root, fresh_folder(spark, "decommission"))
    tables = _tables(spark, root, "environments", "alert_rules") | {
        "gateways": C.contract_gateways(store.read_dim("gateways")), "sensors": C.contract_sensors(store.read_dim("sensors")),
        "readings": store.read_fact("readings"), "logs": store.read_fact("logs")}
    res = G.cascade_delete(tables, list(environment_ids))
    left = TableStore(spark, fresh_folder(spark, "decommissioned"))
    jobs.run_concurrently([lambda t=t: left.write_dim(t, res[t], 1) for t in tables])
    return G.cascade_report(res)


def migrate_store(spark: SparkSession, root: str) -> DataFrame:
    """Move all tables, as an ingest and the bot's requests leave them, into a store with keys; the rows it refuses."""
    store = jobs.ingested_store(spark, root, fresh_folder(spark, "before-migration"))
    given = _tables(spark, root, "environments", "sensor_types", "alert_rules", "sensor_labels", "subscribers",
                    "rule_requests", "delete_requests", "subscriber_requests")
    return jobs.migrate(TableStore(spark, fresh_folder(spark, "migrated")), {
        "environments": given["environments"], "sensor_types": given["sensor_types"],
        "gateways": C.contract_gateways(store.read_dim("gateways")), "sensors": C.contract_sensors(store.read_dim("sensors")),
        "readings": store.read_fact("readings"), "logs": store.read_fact("logs"),
        "rules": R.apply_commands(given["rule_requests"], given["delete_requests"], given["sensor_labels"], given["alert_rules"]),
        "subscribers": R.register_subscribers(given["subscriber_requests"], given["subscribers"])})


def retire_sensor_type(spark: SparkSession, root: str, type_id: int = 6) -> DataFrame:
    """Retire sensor type 6; the changed types, sensors and rules tables are written."""
    res = G.retire_sensor_type(_tables(spark, root, "sensor_types", "sensors", "alert_rules"), type_id)
    store = TableStore(spark, fresh_folder(spark, "retire"))
    for t in ("sensor_types", "sensors", "alert_rules"):
        store.write_dim(t, res[t], 1)
    return res["report"]


def seed_store(store: TableStore, at: dt.datetime) -> None:
    """Create every stored table that is missing (empty, with its schema), then seed empty dimensions."""
    spark = store.spark
    for name in STORED_TABLES:
        if not store.versions(name):
            store.write_dim(name, spark.createDataFrame([], TABLES[name]), 0)
    for name, seed in (("sensor_types", G.seed_sensor_types), ("environments", G.seed_environments)):
        current = store.read_dim(name)
        if current.isEmpty():
            store.write_dim(name, seed(spark, at), store.versions(name)[-1] + 1)


def seed_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Seed a store holding the given sensor types and environments, as far as they exist; rows that are there stay."""
    store = TableStore(spark, fresh_folder(spark, "seed"))
    for name in ("sensor_types", "environments"):
        if store.exists(table_path(root, name)):
            store.write_dim(name, read_table(spark, root, name), 0)
    at = utc_now_second()
    seed_store(store, at)
    seed_store(store, at)
    return store.read_dim("sensor_types").select(F.lit("sensor_types").alias("table_name"), "id", "name").unionByName(
        store.read_dim("environments").select(F.lit("environments").alias("table_name"), "id", "name"))


def placeholder_devices(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "gateways", "sensors")
    return G.placeholder_devices(t["gateways"], t["sensors"])


def sensor_type_census(spark: SparkSession, root: str) -> DataFrame:
    return G.sensor_type_census(read_table(spark, root, "sensors"))


def environment_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "environments", "gateways", "sensors", "readings")
    return G.environment_inventory(t["environments"], t["gateways"], t["sensors"], t["readings"])


def label_name_mismatches(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "sensor_labels", "sensors")
    return G.label_name_mismatches(t["sensor_labels"], t["sensors"])


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), stating the results of the queries above over the tables by name.
# ---------------------------------------------------------------------------------------------

ORPHAN_ROWS_SQL = """
SELECT 'gateways' AS child_table, 'environment_id' AS fk_column, id AS child_id, CAST(environment_id AS VARCHAR) AS missing_value
FROM gateways WHERE environment_id IS NOT NULL AND environment_id NOT IN (SELECT id FROM environments)
UNION ALL SELECT 'sensors', 'gateway_id', id, gateway_id FROM sensors
WHERE gateway_id IS NOT NULL AND gateway_id NOT IN (SELECT id FROM gateways)
UNION ALL SELECT 'sensors', 'type_id', id, CAST(type_id AS VARCHAR) FROM sensors
WHERE type_id IS NOT NULL AND type_id NOT IN (SELECT id FROM sensor_types)
UNION ALL SELECT 'readings', 'sensor_id', CAST(id AS VARCHAR), sensor_id FROM readings
WHERE sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT id FROM sensors)
UNION ALL SELECT 'alert_rules', 'sensor_id', CAST(id AS VARCHAR), sensor_id FROM alert_rules
WHERE sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT id FROM sensors)
UNION ALL SELECT 'alert_rules', 'type_id', CAST(id AS VARCHAR), CAST(type_id AS VARCHAR) FROM alert_rules
WHERE type_id IS NOT NULL AND type_id NOT IN (SELECT id FROM sensor_types)
"""

CASCADE_DELETE_SQL = """
WITH e AS (SELECT id FROM environments WHERE id IN (1, 2, 3)),
g AS (SELECT id FROM gateways WHERE environment_id IN (SELECT id FROM e)),
s AS (SELECT id FROM sensors WHERE gateway_id IN (SELECT id FROM g))
SELECT 'environments' AS table_name, CAST(id AS VARCHAR) AS row_id FROM e
UNION ALL SELECT 'gateways', id FROM g
UNION ALL SELECT 'sensors', id FROM s
UNION ALL SELECT 'readings', CAST(id AS VARCHAR) FROM readings WHERE sensor_id IN (SELECT id FROM s)
UNION ALL SELECT 'alert_rules', CAST(id AS VARCHAR) FROM alert_rules WHERE sensor_id IN (SELECT id FROM s)
"""

RETIRE_SENSOR_TYPE_SQL = """
SELECT 'sensor_types' AS table_name, CAST(id AS VARCHAR) AS row_id, 'deleted' AS action FROM sensor_types WHERE id = 6
UNION ALL SELECT 'sensors', id, 'untyped' FROM sensors WHERE type_id = 6
UNION ALL SELECT 'alert_rules', CAST(id AS VARCHAR), 'deleted' FROM alert_rules WHERE type_id = 6
"""

SEED_DIMENSIONS_SQL = """
SELECT 'sensor_types' AS table_name, id, name FROM sensor_types
UNION ALL SELECT 'environments', id, name FROM environments
"""

PLACEHOLDER_DEVICES_SQL = """
SELECT 'gateways' AS table_name, id, CAST(NULL AS INTEGER) AS type_id, created_at FROM gateways WHERE name = 'temporary_name_' || id
UNION ALL SELECT 'sensors', id, type_id, created_at FROM sensors WHERE name = 'temporary_name_' || id
"""

SENSOR_TYPE_CENSUS_SQL = "SELECT gateway_id, type_id, count(*) AS sensors FROM sensors GROUP BY 1, 2"

ENVIRONMENT_INVENTORY_SQL = """
SELECT e.id AS environment_id, e.name,
       (SELECT count(*) FROM gateways g WHERE g.environment_id = e.id) AS gateways,
       (SELECT count(*) FROM sensors s JOIN gateways g ON g.id = s.gateway_id WHERE g.environment_id = e.id) AS sensors,
       (SELECT count(*) FROM readings r JOIN sensors s ON s.id = r.sensor_id JOIN gateways g ON g.id = s.gateway_id
        WHERE g.environment_id = e.id) AS readings
FROM environments e
"""

LABEL_NAME_MISMATCHES_SQL = """
SELECT l.sensor_id, l.label, s.name AS sensor_name, CASE
    WHEN s.id IS NULL THEN 'missing_sensor' WHEN s.name IS NULL THEN 'no_name' ELSE 'name_differs' END AS problem
FROM sensor_labels l LEFT JOIN sensors s ON s.id = l.sensor_id
WHERE s.id IS NULL OR s.name IS NULL OR upper(s.name) <> l.label
"""
