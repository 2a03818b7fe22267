"""The measurement history for analysts: each reading with its type, unit and site, or the reason why it is unusable."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.times import ntz_literal

#: Device clocks before this were reset.
CLOCKS_FROM = dt.datetime(2001, 1, 1)


def sensor_sites(sensors: DataFrame, gateways: DataFrame, sensor_types: DataFrame, environments: DataFrame) -> DataFrame:
    """Per sensor its name, type, unit and environment; NULL where a link is missing."""
    types = sensor_types.select(F.col("id").alias("type_id"), F.col("name").alias("type_name"), "unit", F.lit(True).alias("typed"))
    places = environments.select(F.col("id").alias("environment_id"), F.col("name").alias("environment_name"))
    sites = gateways.select(F.col("id").alias("gateway_id"), "environment_id").join(places, "environment_id", "left")
    named = sensors.select(F.col("id").alias("sensor_id"), F.col("name").alias("sensor_name"), "type_id", "gateway_id")
    return named.join(types, "type_id", "left").join(sites, "gateway_id", "left").select(
        "sensor_id", "sensor_name", "type_name", "unit", "typed", "environment_name")


def measurements(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Every reading once, with its site and ``reason``, which is NULL for usable ones.

    Reasons, the first that applies: resent (the same measurement has a lower id), no_type, no_value, bad_clock.
    First ids are combined before the shuffle and found again by id, so a device that sends one value over and
    over does not land in one task.
    """
    first = readings.groupBy("sensor_id", "gathered_at", "value").agg(F.min("id").alias("id")).select("id", F.lit(True).alias("first"))
    reason = (
        F.when(F.col("first").isNull(), F.lit("resent"))
        .when(F.col("typed").isNull(), F.lit("no_type"))
        .when(F.col("value").isNull(), F.lit("no_value"))
        .when(F.coalesce(F.col("gathered_at") < ntz_literal(CLOCKS_FROM), F.lit(True)), F.lit("bad_clock"))
    )
    return readings.join(first, "id", "left").join(sites, "sensor_id", "left").select(
        "id", "sensor_id", "sensor_name", "type_name", "unit", "environment_name", "value", "gathered_at", "created_at", reason.alias("reason"))
