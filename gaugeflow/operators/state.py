"""Current state of the sensors: typed readings, latest readings, and the conditions snapshot.

"Latest" is by arrival (``created_at``), ties broken by the greater reading id. Latest rows are
found with a grouped ``max`` over ``struct(created_at, id, ...)``: the aggregate combines on the
map side, so a sensor or type holding a large share of the rows never lands whole in one task.
Per-type results first reduce per sensor and only then join the catalog, because the type of a
reading is the type its sensor has now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import shortest_decimal

# Sensor types used by the snapshot and the alerts, in the order they are tried.
ALERT_TYPES = (1, 2, 6)


def typed_sensors(sensors: DataFrame) -> DataFrame:
    return sensors.filter(F.col("type_id").isNotNull()).select(
        F.col("id").alias("sensor_id"), "type_id", F.col("name").alias("sensor_name"), "gateway_id"
    )


def typed_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings of sensors that have a type now, with that type and the sensor's name."""
    ts = typed_sensors(sensors).drop("gateway_id")
    return readings.join(ts, "sensor_id", "inner").select(
        "id", "sensor_id", "type_id", "sensor_name", "value", "gathered_at", "created_at"
    )


def latest_per_sensor(readings: DataFrame) -> DataFrame:
    """The latest reading of every sensor id, and how many readings it has."""
    agg = readings.groupBy("sensor_id").agg(
        F.max(F.struct("created_at", "id", "value", "gathered_at")).alias("_l"),
        F.count(F.lit(1)).alias("readings"),
    )
    return agg.select(
        "sensor_id",
        F.col("_l.id").alias("reading_id"),
        F.col("_l.value").alias("value"),
        F.col("_l.gathered_at").alias("gathered_at"),
        F.col("_l.created_at").alias("created_at"),
        "readings",
    )


def latest_per_type_from_sensor_state(latest_sensor: DataFrame, sensors: DataFrame) -> DataFrame:
    """Latest reading per type from a latest-per-sensor table and the current catalog."""
    typed = latest_sensor.join(typed_sensors(sensors).drop("gateway_id"), "sensor_id", "inner")
    agg = typed.groupBy("type_id").agg(
        F.max(F.struct("created_at", "reading_id", "sensor_id", "sensor_name", "value")).alias("_l")
    )
    return agg.select(
        "type_id",
        F.col("_l.reading_id").alias("reading_id"),
        F.col("_l.sensor_id").alias("sensor_id"),
        F.col("_l.sensor_name").alias("sensor_name"),
        F.col("_l.value").alias("value"),
        F.col("_l.created_at").alias("created_at"),
    )


def latest_per_type(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """For each sensor type present in the typed readings, its latest typed reading."""
    return latest_per_type_from_sensor_state(latest_per_sensor(readings), sensors)


def conditions_snapshot(latest_type: DataFrame) -> DataFrame:
    """Fold the latest temperature, humidity and wind into one record with its display text.

    Always exactly one row; a missing type or a NULL value gives NULL there and a NULL message.
    """
    lt = latest_type.filter(F.col("type_id").isin(*ALERT_TYPES))

    def pick(k: int, c: str):
        return F.max(F.when(F.col("type_id") == k, F.struct(F.lit(1).alias("_"), F.col(c).alias("v"))))["v"]

    one = lt.agg(
        pick(1, "value").alias("temperature"),
        pick(2, "value").alias("humidity"),
        pick(6, "value").alias("wind"),
        pick(1, "created_at").alias("_t1"),
    )
    date = F.date_format(F.col("_t1"), "dd-MM-yyyy")
    time = F.date_format(F.col("_t1"), "HH:mm")
    message = F.concat(
        date, F.lit(" às "), time, F.lit("\n\n"),
        F.lit("Temperatura: "), shortest_decimal(F.col("temperature")), F.lit("°C"), F.lit("\n"),
        F.lit("Umidade: "), shortest_decimal(F.col("humidity")), F.lit("%"), F.lit("\n"),
        F.lit("Vento: "), shortest_decimal(F.col("wind")), F.lit(" km/h"),
    )
    return one.select(
        date.alias("reading_date"), time.alias("reading_time"), "temperature", "humidity", "wind",
        message.alias("message"),
    )


def current_conditions(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    return conditions_snapshot(latest_per_type(readings, sensors))


def latest_per_environment_type(readings: DataFrame, sensors: DataFrame, gateways: DataFrame,
                                environments: DataFrame) -> DataFrame:
    """Latest typed reading per environment and type, through sensor -> gateway -> environment."""
    site = (
        typed_sensors(sensors)
        .join(gateways.select(F.col("id").alias("gateway_id"), "environment_id"), "gateway_id", "inner")
        .join(environments.select(F.col("id").alias("environment_id")), "environment_id", "left_semi")
        .select("sensor_id", "type_id", "environment_id")
    )
    per_sensor = latest_per_sensor(readings).drop("readings", "gathered_at")
    agg = per_sensor.join(site, "sensor_id", "inner").groupBy("environment_id", "type_id").agg(
        F.max(F.struct("created_at", "reading_id", "sensor_id", "value")).alias("_l")
    )
    return agg.select(
        "environment_id", "type_id",
        F.col("_l.reading_id").alias("reading_id"),
        F.col("_l.sensor_id").alias("sensor_id"),
        F.col("_l.value").alias("value"),
        F.col("_l.created_at").alias("created_at"),
    )
