"""Telling a sensor's type from its values.

Each type has a profile: how the values of its sensors spread over bins that widen with the value. Every sensor
counts the same in it, however much it sends. A sensor is compared with profiles made from all other sensors,
so its own stored type has no part in the answer. It fits the type under which its values are likeliest, or
none if they are likelier when spread evenly over all bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Width of a bin: a tenth of the value, except near zero, where it is a tenth.
BIN = 0.1
#: Bins over which the values of no type in particular are spread.
BINS = 200
#: What a sensor weighs in its type's profile, and what even spreading weighs there.
WEIGHT = 1000


def binned_values(readings: DataFrame) -> DataFrame:
    """(sensor_id, bin, readings, weight): a sensor's values by bin, and that bin's share of ``WEIGHT``, at least 1."""
    counts = readings.filter("value is not null").groupBy("sensor_id", F.round(F.asinh("value") / BIN).alias("bin")).agg(F.count(F.lit(1)).alias("readings"))
    totals = counts.groupBy("sensor_id").agg(F.sum("readings").alias("total"))
    share = F.ceil(F.col("readings") * WEIGHT / F.col("total")).cast("long")
    return counts.join(totals, "sensor_id").select("sensor_id", "bin", "readings", share.alias("weight"))


def infer_types(readings: DataFrame, sensors: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Per sensor with a value: sensor_id, stored_type and predicted_type, NULL if its values fit no type.

    Weights are whole numbers, so taking a sensor out of its type's profile leaves exactly that of the others.
    """
    stored = sensors.select(F.col("id").alias("sensor_id"), F.col("type_id").alias("stored_type"))
    known = sensor_types.select(F.col("id").alias("type_id")).distinct()
    values = binned_values(readings).join(stored, "sensor_id", "left")
    typed = values.join(known, F.col("stored_type") == F.col("type_id"))
    profiles = typed.groupBy("type_id", "bin").agg(F.sum("weight").alias("in_bin"))
    sizes = profiles.groupBy("type_id").agg(F.sum("in_bin").alias("in_type"))
    own = F.col("stored_type").eqNullSafe(F.col("type_id"))
    others = F.col("in_bin") - F.when(own, F.col("weight")).otherwise(0)
    # By how much a type explains the values better than even spreading: a gain per value in the type's bins,
    # less what every value costs because the type expects most values there.
    matched = values.join(profiles, "bin").groupBy("sensor_id", "type_id").agg(F.sum(F.col("readings") * F.log1p(others * BINS / WEIGHT)).alias("gain"))
    sensor = values.groupBy("sensor_id", "stored_type").agg(F.sum("readings").alias("readings"), F.sum("weight").alias("weight"))
    left = F.col("in_type") - F.when(own, F.col("weight")).otherwise(0)
    scored = matched.join(sizes, "type_id").join(sensor, "sensor_id").withColumn("gain", F.col("gain") - F.col("readings") * F.log1p(left / WEIGHT))
    best = scored.filter("gain > 0").groupBy("sensor_id").agg(F.max(F.struct("gain", (-F.col("type_id")).alias("first"), "type_id"))["type_id"].alias("predicted_type"))
    return sensor.select("sensor_id", "stored_type").join(best, "sensor_id", "left")
