"""Referential checks, cascading deletes, type retirement, seeding and catalog inventories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.times import ntz_literal
from gaugeflow.operators.ingest import PLACEHOLDER_PREFIX
from gaugeflow.sources.schemas import ENVIRONMENTS, SENSOR_TYPES

# Seed rows for the sensor types: id, driver name, description, unit.
SEED_SENSOR_TYPES = (
    (1, "temperature", "Temperature", "°C"),
    (2, "humidity", "Air Humidity", "%"),
    (3, "conductivity", "Electric Conductivity", "uS/cm"),
    (4, "ph", "Water pH", "ph"),
    (5, "pressure", "Water Level", "m3"),
    (6, "wind", "Wind Velocity", "km/h"),
)

# Seeded environments are reservoirs R1 to R24.
SEED_ENVIRONMENT_COUNT = 24
SEED_ENVIRONMENT_PREFIX = "Reservatório R"


def _id_text(c):
    return c.cast("string")


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent, over the six declared keys."""
    keys = (
        ("gateways", "environment_id", "environments", "id"),
        ("sensors", "gateway_id", "gateways", "id"),
        ("sensors", "type_id", "sensor_types", "id"),
        ("readings", "sensor_id", "sensors", "id"),
        ("alert_rules", "sensor_id", "sensors", "id"),
        ("alert_rules", "type_id", "sensor_types", "id"),
    )
    parts = []
    for child, fk, parent, pk in keys:
        c = tables[child].filter(F.col(fk).isNotNull()).select(F.col("id").alias("_cid"), F.col(fk).alias("_fk"))
        p = tables[parent].select(F.col(pk).alias("_fk")).distinct()
        parts.append(c.join(p, "_fk", "left_anti").select(
            F.lit(child).alias("child_table"), F.lit(fk).alias("fk_column"),
            _id_text(F.col("_cid")).alias("child_id"), _id_text(F.col("_fk")).alias("missing_value"),
        ))
    return reduce(DataFrame.unionByName, parts)


#: Keys that a migrated store enforces, by table in loading order: column and parent table.
ENFORCED_KEYS = {
    "environments": (), "sensor_types": (), "subscribers": (),
    "gateways": (("environment_id", "environments"),),
    "sensors": (("gateway_id", "gateways"), ("type_id", "sensor_types")),
    "readings": (("sensor_id", "sensors"),),
    "logs": (("gateway_id", "gateways"),),
    "rules": (("sensor_id", "sensors"), ("type_id", "sensor_types")),
}


def with_failing_key(rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """The rows with ``fk_column``: the first of their keys that is set but is the id of no parent, else NULL.

    ``parents`` has the parent table of each key column, in the order in which keys are tested.
    """
    columns, failing = rows.columns, [F.lit(None).cast("string")]
    for key, parent in parents.items():
        ids = parent.select(F.col("id").alias(f"{key}_found")).distinct()
        rows = rows.join(ids, F.col(key) == F.col(f"{key}_found"), "left")
        failing.append(F.when(F.col(key).isNotNull() & F.col(f"{key}_found").isNull(), F.lit(key)))
    return rows.select(*columns, F.coalesce(*failing).alias("fk_column"))


def cascade_delete(tables: dict[str, DataFrame], environment_ids: list[int]) -> dict[str, DataFrame]:
    """Delete environments and, level by level, the gateways, sensors, readings and rules under them.

    Logs go with their gateway if ``tables`` has them. Returns, per table, the deleted keys
    (``deleted_<table>``) and the surviving rows (``<table>``).
    """
    env_ids = F.col("id").isin(*environment_ids)
    envs = tables["environments"]
    d_env = envs.filter(env_ids).select("id")
    gws = tables["gateways"]
    d_gw = gws.join(d_env.select(F.col("id").alias("environment_id")), "environment_id", "left_semi").select("id")
    sens = tables["sensors"]
    d_sen = sens.join(d_gw.select(F.col("id").alias("gateway_id")), "gateway_id", "left_semi").select("id")
    by_sensor = d_sen.select(F.col("id").alias("sensor_id"))
    rd = tables["readings"]
    d_rd = rd.join(by_sensor, "sensor_id", "left_semi").select("id")
    ru = tables["alert_rules"]
    d_ru = ru.join(by_sensor, "sensor_id", "left_semi").select("id")
    out = {
        "deleted_environments": d_env, "deleted_gateways": d_gw, "deleted_sensors": d_sen,
        "deleted_readings": d_rd, "deleted_alert_rules": d_ru,
        "environments": envs.filter(~env_ids),
        "gateways": gws.join(d_gw, "id", "left_anti"),
        "sensors": sens.join(d_sen, "id", "left_anti"),
        "readings": rd.join(by_sensor, "sensor_id", "left_anti"),
        "alert_rules": ru.join(by_sensor, "sensor_id", "left_anti"),
    }
    if "logs" in tables:
        by_gateway = d_gw.select(F.col("id").alias("gateway_id"))
        out["deleted_logs"] = tables["logs"].join(by_gateway, "gateway_id", "left_semi").select("id")
        out["logs"] = tables["logs"].join(by_gateway, "gateway_id", "left_anti")
    return out


def cascade_report(result: dict[str, DataFrame]) -> DataFrame:
    parts = [result[f"deleted_{t}"].select(F.lit(t).alias("table_name"), _id_text(F.col("id")).alias("row_id"))
             for t in ("environments", "gateways", "logs", "sensors", "readings", "alert_rules") if t in result]
    return reduce(DataFrame.unionByName, parts)


def retire_sensor_type(tables: dict[str, DataFrame], type_id: int) -> dict[str, DataFrame]:
    """Delete a sensor type: its sensors become untyped and rules carrying it are deleted."""
    st, se, ru = tables["sensor_types"], tables["sensors"], tables["alert_rules"]
    hit_se = F.coalesce(F.col("type_id") == type_id, F.lit(False))
    report = reduce(DataFrame.unionByName, [
        st.filter(F.col("id") == type_id).select(F.lit("sensor_types").alias("table_name"), _id_text(F.col("id")).alias("row_id"), F.lit("deleted").alias("action")),
        se.filter(hit_se).select(F.lit("sensors").alias("table_name"), F.col("id").alias("row_id"), F.lit("untyped").alias("action")),
        ru.filter(hit_se).select(F.lit("alert_rules").alias("table_name"), _id_text(F.col("id")).alias("row_id"), F.lit("deleted").alias("action")),
    ])
    return {
        "report": report,
        "sensor_types": st.filter(F.col("id") != type_id),
        "sensors": se.select(*[F.when(hit_se, F.lit(None).cast("int")).otherwise(F.col("type_id")).alias("type_id") if c == "type_id" else F.col(c) for c in se.columns]),
        "alert_rules": ru.filter(~hit_se),
    }


def seed_sensor_types(spark: SparkSession, at) -> DataFrame:
    rows = [(i, n, d, u, at, at) for i, n, d, u in SEED_SENSOR_TYPES]
    return spark.createDataFrame(rows, SENSOR_TYPES)


def seed_environments(spark: SparkSession, at) -> DataFrame:
    ids = spark.range(1, SEED_ENVIRONMENT_COUNT + 1)
    return ids.select(
        F.col("id").cast("int").alias("id"),
        F.concat(F.lit(SEED_ENVIRONMENT_PREFIX), F.col("id").cast("string")).alias("name"),
        ntz_literal(at).alias("created_at"),
        ntz_literal(at).alias("updated_at"),
    ).select([F.col(f.name).cast(f.dataType) for f in ENVIRONMENTS.fields])


def placeholder_devices(gateways: DataFrame, sensors: DataFrame) -> DataFrame:
    def ph(df):
        return df.filter(F.col("name") == F.concat(F.lit(PLACEHOLDER_PREFIX), F.col("id")))
    return ph(gateways).select(F.lit("gateways").alias("table_name"), "id", F.lit(None).cast("int").alias("type_id"), "created_at").unionByName(
        ph(sensors).select(F.lit("sensors").alias("table_name"), "id", "type_id", "created_at"))


def sensor_type_census(sensors: DataFrame) -> DataFrame:
    return sensors.groupBy("gateway_id", "type_id").agg(F.count(F.lit(1)).alias("sensors"))


def environment_inventory(environments: DataFrame, gateways: DataFrame, sensors: DataFrame,
                          readings: DataFrame) -> DataFrame:
    """Gateways, sensors and readings per environment. Readings are counted per sensor first."""
    gw = gateways.filter(F.col("environment_id").isNotNull()).select(F.col("id").alias("gateway_id"), "environment_id")
    per_sensor = readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("_n"))
    se = sensors.select(F.col("id").alias("sensor_id"), "gateway_id").join(gw, "gateway_id", "inner")
    se_counts = se.join(per_sensor, "sensor_id", "left").groupBy("environment_id").agg(
        F.count(F.lit(1)).alias("sensors"), F.sum(F.coalesce(F.col("_n"), F.lit(0))).alias("readings"))
    gw_counts = gw.groupBy("environment_id").agg(F.count(F.lit(1)).alias("gateways"))
    e = environments.select(F.col("id").alias("environment_id"), "name")
    j = e.join(gw_counts, "environment_id", "left").join(se_counts, "environment_id", "left")
    return j.select("environment_id", "name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("gateways", "sensors", "readings")])


def label_name_mismatches(labels: DataFrame, sensors: DataFrame) -> DataFrame:
    s = sensors.select(F.col("id").alias("_sid"), F.col("name").alias("sensor_name"), F.lit(True).alias("_found"))
    j = labels.join(s, labels.sensor_id == s._sid, "left")
    problem = (
        F.when(F.col("_found").isNull(), F.lit("missing_sensor"))
        .when(F.col("sensor_name").isNull(), F.lit("no_name"))
        .when(F.upper(F.col("sensor_name")) != F.col("label"), F.lit("name_differs"))
    )
    return j.select("sensor_id", "label", "sensor_name", problem.alias("problem")).filter(F.col("problem").isNotNull())
