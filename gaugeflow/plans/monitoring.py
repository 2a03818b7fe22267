"""Operational statistics over the stored readings and the catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.times import ntz_literal
from gaugeflow.operators import catalog as C
from gaugeflow.operators import forecast as FC
from gaugeflow.operators import measurements as ME
from gaugeflow.operators import monitoring as M
from gaugeflow.operators import state as S
from gaugeflow.operators import type_inference as TI
from gaugeflow.plans import jobs
from gaugeflow.session import fresh_folder
from gaugeflow.sources.store import TableStore
from gaugeflow.sources.tables import read_table


def _rs(spark, root):
    return read_table(spark, root, "readings"), read_table(spark, root, "sensors")


def measurement_history(spark: SparkSession, root: str) -> DataFrame:
    """Publish every usable reading after an ingest with its type, unit and site, and set the others aside.

    One write sends each reading to the history or to the quarantine, each a folder of the measurements table.
    """
    store = jobs.ingested_store(spark, root, fresh_folder(spark, "measurements"))
    sites = ME.sensor_sites(C.contract_sensors(store.read_dim("sensors")), C.contract_gateways(store.read_dim("gateways")),
                            read_table(spark, root, "sensor_types"), read_table(spark, root, "environments"))
    found = ME.measurements(store.read_fact("readings"), sites)
    part = F.when(F.col("reason").isNull(), F.lit("history")).otherwise(F.lit("quarantine"))
    store.write_run("measurements", found.withColumn("part", part), 1, "part")
    return store.read_run("measurements", 1).filter("part = 'history'").drop("part", "reason")


def infer_sensor_types(spark: SparkSession, root: str) -> DataFrame:
    """The type that each sensor's values suggest, beside its stored one."""
    return TI.infer_types(*(read_table(spark, root, t) for t in ("readings", "sensors", "sensor_types")))


def reading_forecast(spark: SparkSession, root: str, days: int = 3) -> DataFrame:
    """Predict the alert types' readings of the last ``days`` days from all earlier ones; the model is stored."""
    readings, sensors = _rs(spark, root)
    last = readings.agg(F.max("created_at")).first()[0]
    cut = ntz_literal((last or dt.datetime(1970, 1, 1)) - dt.timedelta(days=days))
    typed = S.typed_readings(readings, sensors).filter(F.col("value").isNotNull() & F.col("type_id").isin(*S.ALERT_TYPES))
    store = TableStore(spark, fresh_folder(spark, "forecast"))
    store.write_dim("forecast_model", FC.hourly_sums(typed.filter(F.col("created_at") < cut)), 1)
    found = FC.forecast(typed.filter(F.col("created_at") >= cut), store.read_dim("forecast_model"))
    return found.select("id", "sensor_id", "type_id", "created_at", "predicted")


def untyped_reading_share(spark: SparkSession, root: str) -> DataFrame:
    return M.untyped_reading_share(*_rs(spark, root))


def distinct_sensors_daily_approx(spark: SparkSession, root: str) -> DataFrame:
    return M.distinct_sensors_daily_approx(read_table(spark, root, "readings"))


def type_value_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return M.type_value_quantiles_approx(S.typed_readings(*_rs(spark, root)))


def arrival_lag_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return M.arrival_lag_quantiles_approx(*_rs(spark, root))


def reading_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return M.reading_anomalies(*_rs(spark, root))


def reservoir_levels_daily(spark: SparkSession, root: str) -> DataFrame:
    return M.reservoir_levels_daily(*_rs(spark, root), read_table(spark, root, "gateways"))


def sensor_reading_stats(spark: SparkSession, root: str) -> DataFrame:
    return M.sensor_reading_stats(read_table(spark, root, "readings"))


def daily_type_stats(spark: SparkSession, root: str) -> DataFrame:
    return M.daily_type_stats(*_rs(spark, root))


def stale_sensors(spark: SparkSession, root: str) -> DataFrame:
    return M.stale_sensors(*_rs(spark, root))


def reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    return M.reporting_gaps(read_table(spark, root, "readings"))


def sensor_uptime_daily(spark: SparkSession, root: str) -> DataFrame:
    return M.sensor_uptime_daily(read_table(spark, root, "readings"))


def late_readings_by_sensor(spark: SparkSession, root: str) -> DataFrame:
    return M.late_readings_by_sensor(read_table(spark, root, "readings"))


def suspect_device_clocks(spark: SparkSession, root: str) -> DataFrame:
    return M.suspect_device_clocks(*_rs(spark, root))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), stating the results of the exact queries above over the tables by name.
# ---------------------------------------------------------------------------------------------

UNTYPED_READING_SHARE_SQL = """
SELECT CAST(r.created_at AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE s.type_id IS NULL) AS untyped,
       count(*) FILTER (WHERE s.type_id IS NULL) / count(*) AS share
FROM readings r LEFT JOIN sensors s ON s.id = r.sensor_id GROUP BY 1
"""

SENSOR_READING_STATS_SQL = """
SELECT sensor_id, count(*) AS readings, count(*) FILTER (WHERE value IS NULL) AS null_values, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM readings GROUP BY sensor_id
"""

DAILY_TYPE_STATS_SQL = """
SELECT s.type_id, CAST(r.created_at AS DATE) AS day, count(*) AS readings, count(r.value) AS with_value,
       count(DISTINCT r.sensor_id) AS sensors, min(r.value) AS min_value, max(r.value) AS max_value, avg(r.value) AS mean_value
FROM readings r JOIN sensors s ON s.id = r.sensor_id WHERE s.type_id IS NOT NULL GROUP BY 1, 2
"""

STALE_SENSORS_SQL = """
WITH ref AS (SELECT max(created_at) AS t FROM readings),
l AS (SELECT sensor_id, max(created_at) AS last_created_at FROM readings GROUP BY 1)
SELECT s.id AS sensor_id, s.gateway_id, s.type_id, l.last_created_at,
       (epoch_us((SELECT t FROM ref)) - epoch_us(l.last_created_at)) / 3600000000.0 AS silent_hours
FROM sensors s LEFT JOIN l ON l.sensor_id = s.id
WHERE s.type_id IS NOT NULL AND (l.last_created_at IS NULL OR l.last_created_at < (SELECT t FROM ref) - INTERVAL 24 HOUR)
"""

REPORTING_GAPS_SQL = """
WITH o AS (SELECT sensor_id, created_at, lead(created_at) OVER (PARTITION BY sensor_id ORDER BY created_at, id) AS nxt
           FROM readings)
SELECT sensor_id, created_at AS gap_start, nxt AS gap_end, CAST(floor((epoch_us(nxt) - epoch_us(created_at)) / 1000000) AS BIGINT) AS gap_seconds
FROM o WHERE nxt IS NOT NULL AND epoch_us(nxt) - epoch_us(created_at) > 1200000000
"""

SENSOR_UPTIME_DAILY_SQL = """
SELECT sensor_id, CAST(created_at AS DATE) AS day,
       count(DISTINCT CAST(floor((epoch_us(created_at) % 86400000000) / 600000000) AS INTEGER)) AS slots,
       count(*) AS readings,
       count(DISTINCT CAST(floor((epoch_us(created_at) % 86400000000) / 600000000) AS INTEGER)) / 144.0 AS coverage
FROM readings GROUP BY 1, 2
"""

LATE_READINGS_BY_SENSOR_SQL = """
WITH r AS (SELECT sensor_id, CAST(floor((epoch_us(created_at) - epoch_us(gathered_at)) / 1000000) AS BIGINT) AS lag
           FROM readings WHERE gathered_at IS NOT NULL)
SELECT sensor_id, count(*) FILTER (WHERE lag > 600) AS late, count(*) AS readings, max(lag) AS max_lag_seconds
FROM r GROUP BY 1 HAVING count(*) FILTER (WHERE lag > 600) > 0
"""

SUSPECT_DEVICE_CLOCKS_SQL = """
SELECT s.gateway_id, count(*) AS readings, count(*) FILTER (WHERE r.gathered_at > r.created_at) AS ahead,
       count(*) FILTER (WHERE r.gathered_at < TIMESTAMP '2001-01-01 00:00:00') AS reset
FROM readings r LEFT JOIN sensors s ON s.id = r.sensor_id WHERE r.gathered_at IS NOT NULL
GROUP BY 1 HAVING count(*) FILTER (WHERE r.gathered_at > r.created_at) + count(*) FILTER (WHERE r.gathered_at < TIMESTAMP '2001-01-01 00:00:00') > 0
"""


def sensor_value_jumps(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive readings of a sensor whose values differ by more than the type's jump limit."""
    return M.sensor_value_jumps(S.typed_readings(*_rs(spark, root)))


def hourly_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings per sensor type and hour of day of arrival."""
    return M.hourly_type_profile(*_rs(spark, root))


SENSOR_VALUE_JUMPS_SQL = """
WITH t AS (SELECT r.id, r.sensor_id, s.type_id, r.value, r.created_at FROM readings r JOIN sensors s ON s.id = r.sensor_id
           WHERE s.type_id IS NOT NULL AND r.value IS NOT NULL),
n AS (SELECT *, lead(id) OVER w AS next_id, lead(value) OVER w AS next_value, lead(created_at) OVER w AS next_created_at
      FROM t WINDOW w AS (PARTITION BY sensor_id ORDER BY created_at, id)),
l AS (SELECT * FROM (VALUES (1, 10.0), (2, 30.0), (3, 2000.0), (4, 2.0), (5, 5.0), (6, 50.0)) v(type_id, lim))
SELECT n.sensor_id, n.type_id, n.id, n.next_id, n.value, n.next_value, abs(n.next_value - n.value) AS jump,
       n.created_at, n.next_created_at
FROM n JOIN l USING (type_id) WHERE n.next_id IS NOT NULL AND abs(n.next_value - n.value) > l.lim
"""

HOURLY_TYPE_PROFILE_SQL = """
SELECT s.type_id, CAST(hour(r.created_at) AS INTEGER) AS hour, count(*) AS readings, count(r.value) AS with_value,
       min(r.value) AS min_value, max(r.value) AS max_value, avg(r.value) AS mean_value
FROM readings r JOIN sensors s ON s.id = r.sensor_id WHERE s.type_id IS NOT NULL GROUP BY 1, 2
"""

RESERVOIR_LEVELS_DAILY_SQL = """
WITH r AS (SELECT r.sensor_id, CAST(r.created_at AS DATE) AS day, g.environment_id, r.value, r.created_at, r.id
           FROM readings r JOIN sensors s ON s.id = r.sensor_id AND s.type_id = 5 LEFT JOIN gateways g ON g.id = s.gateway_id
           WHERE r.value IS NOT NULL),
d AS (SELECT sensor_id, day, any_value(environment_id) AS environment_id, arg_max(value, (created_at, id)) AS closing,
             min(value) AS lowest, max(value) AS highest FROM r GROUP BY sensor_id, day)
SELECT *, closing - lag(closing) OVER (PARTITION BY sensor_id ORDER BY day) AS change FROM d
"""
