"""Forecasts from each sensor's level and its type's daily course.

The model is a table of sums by sensor and hour of the day, so new days are added to it without reading old
readings again. A sensor's level is its mean, drawn towards that of its type while readings are few; the
course of a type is by how much its sensors lie above their levels at each hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: As many readings at the type's mean are added to each sensor's, and as many without a course to each hour.
PRIOR = 3.0


def hourly_sums(typed_readings: DataFrame) -> DataFrame:
    """(sensor_id, type_id, hour, readings, total) of the readings with a value, by the hour of their arrival."""
    return typed_readings.filter("value is not null").groupBy("sensor_id", "type_id", F.hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("value").alias("total"))


def merged_sums(a: DataFrame, b: DataFrame) -> DataFrame:
    """The model of all readings of two models that share none."""
    return a.unionByName(b).groupBy("sensor_id", "type_id", "hour").agg(F.sum("readings").alias("readings"), F.sum("total").alias("total"))


def forecast(typed_readings: DataFrame, model: DataFrame) -> DataFrame:
    """The readings with ``predicted``, from their sensor, type and time of arrival alone.

    Sensors that the model lacks have the level of their type; readings of types that it lacks are left out.
    """
    types = model.groupBy("type_id").agg((F.sum("total") / F.sum("readings")).alias("mean"))
    sensors = model.groupBy("sensor_id", "type_id").agg(F.sum("readings").alias("n"), F.sum("total").alias("t")).join(types, "type_id")
    levels = sensors.select("sensor_id", "type_id", ((F.col("t") + PRIOR * F.col("mean")) / (F.col("n") + PRIOR)).alias("level"))
    above = F.sum(F.col("total") - F.col("readings") * F.col("level")) / (F.sum("readings") + PRIOR)
    courses = model.join(levels, ["sensor_id", "type_id"]).groupBy("type_id", "hour").agg(above.alias("course"))
    asked = typed_readings.withColumn("hour", F.hour("created_at")).join(types, "type_id").join(levels, ["sensor_id", "type_id"], "left").join(courses, ["type_id", "hour"], "left")
    return asked.withColumn("predicted", F.coalesce("level", "mean") + F.coalesce("course", F.lit(0.0))).select(*typed_readings.columns, "predicted")
