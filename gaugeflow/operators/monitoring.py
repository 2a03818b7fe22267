"""Operational statistics over readings, messages and logs.

Grouped statistics reduce on the map side first (per sensor and day where possible) and join the
catalog only after that reduction, so busy sensors never concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.times import epoch_micros, seconds_between, slot_of_day, MICROS
from gaugeflow.operators.sequences import with_next
from gaugeflow.operators.state import typed_sensors

SLOT_SECONDS = 600
SLOTS_PER_DAY = 86400 // SLOT_SECONDS


def _day(c):
    return F.to_date(c)


def untyped_reading_share(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    per = readings.groupBy("sensor_id", _day(F.col("created_at")).alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    typed = typed_sensors(sensors).select("sensor_id", F.lit(True).alias("_typed"))
    j = per.join(typed, "sensor_id", "left")
    g = j.groupBy("day").agg(F.sum("_n").alias("readings"),
                             F.sum(F.when(F.col("_typed").isNull(), F.col("_n")).otherwise(F.lit(0))).alias("untyped"))
    return g.select("day", F.col("readings").cast("long"), F.col("untyped").cast("long"),
                    (F.col("untyped") / F.col("readings")).cast("double").alias("share"))


def distinct_sensors_daily_approx(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    return readings.groupBy(_day(F.col("created_at")).alias("day")).agg(
        F.approx_count_distinct("sensor_id", rsd).cast("double").alias("sensors_estimate"))


def type_value_quantiles_approx(typed: DataFrame, accuracy: int = 100000) -> DataFrame:
    v = typed.filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    g = v.groupBy("type_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("type_id", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))


def arrival_lag_quantiles_approx(readings: DataFrame, sensors: DataFrame, accuracy: int = 100000) -> DataFrame:
    gw = sensors.select(F.col("id").alias("sensor_id"), "gateway_id")
    r = readings.filter(F.col("gathered_at").isNotNull()).select(
        "sensor_id", seconds_between(F.col("created_at"), F.col("gathered_at")).cast("double").alias("lag"))
    j = r.join(gw, "sensor_id", "left")
    q = F.percentile_approx("lag", [0.5, 0.95], accuracy)
    g = j.groupBy("gateway_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return g.select("gateway_id", "readings", F.col("_q")[0].alias("lag_p50"), F.col("_q")[1].alias("lag_p95"))


def reading_anomalies(readings: DataFrame, sensors: DataFrame, reach: float = 3.0, least_readings: int = 20) -> DataFrame:
    """Readings far outside the usual range of their own sensor.

    The usual range is the middle half of the sensor's values, widened on each side by ``reach`` times its
    width (at least 0.1, the smallest step of a stored value, and 2 % of the median, so that a steady
    sensor may drift a little). Sensors with fewer than ``least_readings`` values have no usual range yet.
    """
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], 1000)
    usual = readings.groupBy("sensor_id").agg(F.count("value").alias("_n"), q.alias("_q")).filter(F.col("_n") >= least_readings)
    margin = F.greatest(F.col("_q")[2] - F.col("_q")[0], F.abs(F.col("_q")[1]) * 0.02, F.lit(0.1)) * reach
    usual = usual.select("sensor_id", (F.col("_q")[0] - margin).alias("usual_low"), F.col("_q")[1].alias("median"), (F.col("_q")[2] + margin).alias("usual_high"))
    usual = usual.join(sensors.select(F.col("id").alias("sensor_id"), "type_id"), "sensor_id", "left")
    return readings.join(usual, "sensor_id").filter(~F.col("value").between(F.col("usual_low"), F.col("usual_high"))).select(
        "id", "sensor_id", "type_id", "value", "created_at", "usual_low", "median", "usual_high")


def log_fault_patterns(logs: DataFrame) -> DataFrame:
    """Logs per pattern of their first line: lower case, words with digits as #, single spaces."""
    words = F.filter(F.split(F.lower(F.substring_index("message", "\n", 1)), "[ \t]+"), lambda w: w != "")
    pattern = F.array_join(F.transform(words, lambda w: F.when(w.rlike("[0-9]"), "#").otherwise(w)), " ")
    # Reduced per gateway first, so a pattern that most logs share needs one row per gateway.
    per = logs.filter(F.col("message").isNotNull()).groupBy(pattern.alias("pattern"), "gateway_id").agg(F.count(F.lit(1)).alias("_n"), F.max("id").alias("_last"))
    return per.groupBy("pattern").agg(F.sum("_n").cast("long").alias("logs"), F.count("gateway_id").alias("gateways"), F.max("_last").alias("last_log_id"))


def out_of_order_landings(landings: DataFrame, messages: DataFrame, stretch: int = 100_000) -> DataFrame:
    """Landed rows that some row before them, by landing id, exceeds in arrival time, and by how much.

    The running maximum is taken within stretches of ``stretch`` landing ids; each starts from the
    greatest arrival of the earlier ones, found over one row per stretch.
    """
    arrivals = messages.groupBy("seq").agg(F.max("received_at").alias("_at"))
    landed = landings.join(arrivals, "seq").withColumn("_part", F.floor(F.col("landing_id") / stretch))
    before = Window.unboundedPreceding, -1
    parts = landed.groupBy("_part").agg(F.max("_at").alias("_max"))
    parts = parts.select("_part", F.max("_max").over(Window.partitionBy(F.lit(0)).orderBy("_part").rowsBetween(*before)).alias("_earlier"))
    latest = F.greatest("_earlier", F.max("_at").over(Window.partitionBy("_part").orderBy("landing_id").rowsBetween(*before)))
    behind = (epoch_micros(F.col("_latest")) - epoch_micros(F.col("_at"))) / F.lit(float(MICROS))
    return landed.join(parts, "_part").withColumn("_latest", latest).filter("_latest > _at").select("landing_id", "file_id", "seq", behind.alias("behind_seconds"))


def reservoir_levels_daily(readings: DataFrame, sensors: DataFrame, gateways: DataFrame, level_type: int = 5) -> DataFrame:
    """Per water-level sensor and day: closing level, range, and change since its previous day with data."""
    days = readings.filter(F.col("value").isNotNull()).groupBy("sensor_id", _day(F.col("created_at")).alias("day")).agg(
        F.max(F.struct("created_at", "id", "value"))["value"].alias("closing"), F.min("value").alias("lowest"), F.max("value").alias("highest"))
    level = typed_sensors(sensors).filter(F.col("type_id") == level_type).select("sensor_id", "gateway_id")
    site = level.join(gateways.select(F.col("id").alias("gateway_id"), "environment_id"), "gateway_id", "left").drop("gateway_id")
    previous = F.lag("closing").over(Window.partitionBy("sensor_id").orderBy("day"))
    return days.join(site, "sensor_id").select(
        "sensor_id", "day", "environment_id", "closing", "lowest", "highest", (F.col("closing") - previous).alias("change"))


def sensor_reading_stats(readings: DataFrame) -> DataFrame:
    return readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.avg("value").alias("mean_value"),
        F.min("created_at").alias("first_created_at"), F.max("created_at").alias("last_created_at"),
    )


def daily_type_stats(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    per = readings.groupBy("sensor_id", _day(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.count("value").alias("_nv"), F.sum("value").alias("_sum"),
        F.min("value").alias("_min"), F.max("value").alias("_max"))
    j = per.join(typed_sensors(sensors).select("sensor_id", "type_id"), "sensor_id", "inner")
    g = j.groupBy("type_id", "day").agg(
        F.sum("_n").cast("long").alias("readings"), F.sum("_nv").cast("long").alias("with_value"),
        F.count(F.lit(1)).alias("sensors"), F.min("_min").alias("min_value"), F.max("_max").alias("max_value"),
        (F.sum("_sum") / F.sum("_nv")).alias("mean_value"))
    return g


def stale_sensors(readings: DataFrame, sensors: DataFrame, silence_hours: float = 24.0) -> DataFrame:
    # sensor_id is never NULL in stored readings; saying so keeps both uses of ``last`` identical.
    last = readings.filter(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(
        F.max("created_at").alias("last_created_at"))
    # Reference time: the greatest arrival, a scalar subquery over the per-sensor maxima so the
    # readings are scanned once (the one-row aggregate reads the same summary the join reads).
    ref = last.agg(F.max(F.struct("last_created_at", "sensor_id"))["last_created_at"]).scalar()
    ts = typed_sensors(sensors).select("sensor_id", "gateway_id", "type_id")
    j = ts.join(last, "sensor_id", "left")
    silent_s = (epoch_micros(ref) - epoch_micros(F.col("last_created_at"))) / F.lit(MICROS)
    hours = silent_s / F.lit(3600.0)
    stale = F.col("last_created_at").isNull() | (silent_s > F.lit(silence_hours * 3600.0))
    return j.filter(stale).select("sensor_id", "gateway_id", "type_id", "last_created_at",
                                  F.when(F.col("last_created_at").isNotNull(), hours).cast("double").alias("silent_hours"))


def reporting_gaps(readings: DataFrame, gap_seconds: int = 1200, bucket_seconds: int = 3600) -> DataFrame:
    """Consecutive readings of a sensor (by arrival, then id) more than ``gap_seconds`` apart."""
    r = readings.select("sensor_id", "created_at", "id")
    bucket = F.floor(epoch_micros(F.col("created_at")) / F.lit(bucket_seconds * MICROS))
    n = with_next(r, "sensor_id", ["created_at", "id"], bucket, ["created_at"])
    diff = seconds_between(F.col("next_created_at"), F.col("created_at"))
    return n.filter(F.col("next_created_at").isNotNull() & (diff > F.lit(gap_seconds))).select(
        "sensor_id", F.col("created_at").alias("gap_start"), F.col("next_created_at").alias("gap_end"),
        diff.cast("long").alias("gap_seconds"))


def sensor_uptime_daily(readings: DataFrame) -> DataFrame:
    r = readings.select("sensor_id", _day(F.col("created_at")).alias("day"), slot_of_day(F.col("created_at"), SLOT_SECONDS).alias("slot"))
    per_slot = r.groupBy("sensor_id", "day", "slot").agg(F.count(F.lit(1)).alias("_n"))
    g = per_slot.groupBy("sensor_id", "day").agg(F.count(F.lit(1)).alias("slots"), F.sum("_n").cast("long").alias("readings"))
    return g.select("sensor_id", "day", "slots", "readings", (F.col("slots") / F.lit(float(SLOTS_PER_DAY))).alias("coverage"))


def resent_publications(new_readings: DataFrame) -> DataFrame:
    g = new_readings.groupBy("sensor_id", "gathered_at", "value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    return g.filter(F.col("copies") >= 2)


def late_readings_by_sensor(readings: DataFrame, late_seconds: int = 600) -> DataFrame:
    r = readings.filter(F.col("gathered_at").isNotNull()).select(
        "sensor_id", seconds_between(F.col("created_at"), F.col("gathered_at")).alias("lag"))
    g = r.groupBy("sensor_id").agg(
        F.count_if(F.col("lag") > late_seconds).alias("late"), F.count(F.lit(1)).alias("readings"),
        F.max("lag").cast("long").alias("max_lag_seconds"))
    return g.filter(F.col("late") > 0)


RESET_BEFORE = "2001-01-01 00:00:00"


def suspect_device_clocks(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    r = readings.filter(F.col("gathered_at").isNotNull())
    per = r.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("gathered_at") > F.col("created_at")).alias("_ahead"),
        F.count_if(F.col("gathered_at") < F.lit(RESET_BEFORE).cast("timestamp_ntz")).alias("_reset"))
    j = per.join(sensors.select(F.col("id").alias("sensor_id"), "gateway_id"), "sensor_id", "left")
    g = j.groupBy("gateway_id").agg(F.sum("_n").cast("long").alias("readings"), F.sum("_ahead").cast("long").alias("ahead"),
                                    F.sum("_reset").cast("long").alias("reset"))
    return g.filter((F.col("ahead") + F.col("reset")) > 0)


def reject_counts_daily(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy(_day(F.col("received_at")).alias("day"), "reason").agg(F.count(F.lit(1)).alias("rejects"))


def message_type_counts_daily(decoded: DataFrame) -> DataFrame:
    return decoded.groupBy(_day(F.col("received_at")).alias("day"), "branch").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))


def gateway_traffic_daily(decoded: DataFrame) -> DataFrame:
    v = decoded.filter(F.col("reason").isNull())
    return v.groupBy("gateway_id", _day(F.col("received_at")).alias("day")).agg(
        F.count_if(F.col("branch") == "publication").alias("publications"),
        F.count_if(F.col("branch") == "log").alias("logs"),
        F.count_if(F.col("branch") == "identification").alias("identifications"))


def gateway_silences(decoded: DataFrame, silence_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Consecutive valid messages of a gateway (by arrival, then seq) more than ``silence_seconds`` apart.

    A gateway that samples every 600 s and goes quiet for three periods or more has lost power or
    its uplink. Only messages that would be stored count; rejected ones say nothing about the
    gateway being alive. Busy gateways are split into arrival buckets by the next-row helper, so
    no gateway's traffic lands in one task.
    """
    v = decoded.filter(F.col("reason").isNull() & F.col("gateway_id").isNotNull()).select(
        "gateway_id", "received_at", "seq")
    bucket = F.floor(epoch_micros(F.col("received_at")) / F.lit(bucket_seconds * MICROS))
    n = with_next(v, "gateway_id", ["received_at", "seq"], bucket, ["received_at"])
    quiet = ((epoch_micros(F.col("next_received_at")) - epoch_micros(F.col("received_at"))) / F.lit(MICROS)).cast("double")
    return n.filter(F.col("next_received_at").isNotNull() & (quiet > F.lit(float(silence_seconds)))).select(
        "gateway_id", F.col("received_at").alias("silent_from"), F.col("next_received_at").alias("silent_until"),
        quiet.alias("silent_seconds"))


def busiest_gateways(decoded: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` gateways by valid messages; ties by ascending id. A top-k report, so it limits."""
    v = decoded.filter(F.col("reason").isNull() & F.col("gateway_id").isNotNull())
    counts = v.groupBy("gateway_id").agg(F.count(F.lit(1)).alias("messages"))
    top_rows = counts.orderBy(F.col("messages").desc(), F.col("gateway_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("gateway_id").asc()))
    return top_rows.select(rank.cast("int").alias("rank"), "gateway_id", "messages")


def gateway_log_summary(logs: DataFrame) -> DataFrame:
    return logs.groupBy("gateway_id").agg(
        F.count(F.lit(1)).alias("logs"), F.count_distinct("message").alias("distinct_messages"),
        F.max(F.struct("id", "message", "created_at")).alias("_l")).select(
        "gateway_id", "logs", "distinct_messages", F.col("_l.message").alias("last_message"),
        F.col("_l.created_at").alias("last_created_at"))


def device_driver_census(elements: DataFrame) -> DataFrame:
    registered = F.col("sensor_id").isNotNull() & F.col("type_id").isNotNull()
    return elements.groupBy("driver").agg(F.count(F.lit(1)).alias("elements"), F.count_if(registered).alias("registered"))


def duplicate_landings(raw: DataFrame) -> DataFrame:
    g = raw.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("received_at"))
    return g.filter(F.col("copies") > 1)


def announcement_history(announced: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Validity intervals of sensor announcements: each holds until the sensor's next one."""
    bucket = F.floor(epoch_micros(F.col("arrival")) / F.lit(bucket_seconds * MICROS))
    n = with_next(announced, "sensor_id", ["seq", "pos"], bucket, ["arrival"])
    return n.select("sensor_id", "seq", "pos", "gateway_id", "type_id", "name",
                    F.col("arrival").alias("valid_from"), F.col("next_arrival").alias("valid_to"))


# Largest plausible change between consecutive readings of one sensor, per type (unit of the type).
JUMP_LIMITS = {1: 10.0, 2: 30.0, 3: 2000.0, 4: 2.0, 5: 5.0, 6: 50.0}


def sensor_value_jumps(typed: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Consecutive non-NULL readings of a typed sensor (by arrival, then id) whose values jump too far."""
    v = typed.filter(F.col("value").isNotNull()).select("sensor_id", "type_id", "id", "value", "created_at")
    bucket = F.floor(epoch_micros(F.col("created_at")) / F.lit(bucket_seconds * MICROS))
    n = with_next(v, "sensor_id", ["created_at", "id"], bucket, ["id", "value", "created_at"])
    limit = None
    for k, lim in JUMP_LIMITS.items():
        limit = F.when(F.col("type_id") == k, F.lit(lim)) if limit is None else limit.when(F.col("type_id") == k, F.lit(lim))
    jump = F.abs(F.col("next_value") - F.col("value"))
    return n.filter(F.col("next_id").isNotNull() & (jump > limit)).select(
        "sensor_id", "type_id", "id", F.col("next_id").alias("next_id"), "value", "next_value", jump.alias("jump"),
        "created_at", "next_created_at")


def hourly_type_profile(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per sensor type and hour of day (of arrival): readings, values and their range and mean."""
    per = readings.groupBy("sensor_id", F.hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("_n"), F.count("value").alias("_nv"), F.sum("value").alias("_sum"),
        F.min("value").alias("_min"), F.max("value").alias("_max"))
    j = per.join(typed_sensors(sensors).select("sensor_id", "type_id"), "sensor_id", "inner")
    return j.groupBy("type_id", "hour").agg(
        F.sum("_n").cast("long").alias("readings"), F.sum("_nv").cast("long").alias("with_value"),
        F.min("_min").alias("min_value"), F.max("_max").alias("max_value"),
        (F.sum("_sum") / F.sum("_nv")).alias("mean_value"))
