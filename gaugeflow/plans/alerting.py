"""Queries over readings, the catalog and the rules: current state, alerts and replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.times import ntz_literal, utc_now_second
from gaugeflow.operators import alerts as A
from gaugeflow.operators import catalog as C
from gaugeflow.operators import history as H
from gaugeflow.operators import rules as R
from gaugeflow.operators import state as S
from gaugeflow.plans import jobs
from gaugeflow.plans.ingest import decoded_once
from gaugeflow.plans.rules import VALIDATE_RULE_REQUESTS_SQL
from gaugeflow.session import fresh_folder
from gaugeflow.sources.store import TableStore
from gaugeflow.sources.tables import read_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def typed_readings(spark: SparkSession, root: str) -> DataFrame:
    rd, se = _t(spark, root, "readings", "sensors")
    return S.typed_readings(rd, se)


def latest_per_type(spark: SparkSession, root: str) -> DataFrame:
    rd, se = _t(spark, root, "readings", "sensors")
    return S.latest_per_type(rd, se)


def latest_per_sensor(spark: SparkSession, root: str) -> DataFrame:
    return S.latest_per_sensor(read_table(spark, root, "readings"))


def current_conditions(spark: SparkSession, root: str) -> DataFrame:
    rd, se = _t(spark, root, "readings", "sensors")
    return S.current_conditions(rd, se)


def latest_per_environment_type(spark: SparkSession, root: str) -> DataFrame:
    rd, se, gw, en = _t(spark, root, "readings", "sensors", "gateways", "environments")
    return S.latest_per_environment_type(rd, se, gw, en)


def active_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return A.active_subscribers(read_table(spark, root, "subscribers"))


def _latest(spark, root):
    rd, se = _t(spark, root, "readings", "sensors")
    return S.latest_per_type(rd, se)


def fired_rules(spark: SparkSession, root: str) -> DataFrame:
    ru, la = _t(spark, root, "alert_rules", "sensor_labels")
    return A.fired_rules(ru, la, _latest(spark, root))


def rule_evaluation_trace(spark: SparkSession, root: str) -> DataFrame:
    ru, la = _t(spark, root, "alert_rules", "sensor_labels")
    return A.rule_evaluation_trace(ru, la, _latest(spark, root))


def dead_rules(spark: SparkSession, root: str) -> DataFrame:
    ru, la = _t(spark, root, "alert_rules", "sensor_labels")
    return A.dead_rules(ru, la)


def alert_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Who must be alerted now and with what text; also written as this tick's outbox."""
    ru, la, su = _t(spark, root, "alert_rules", "sensor_labels", "subscribers")
    notes = A.notifications(A.fired_rules(ru, la, _latest(spark, root)), su)
    store = TableStore(spark, fresh_folder(spark, "alerts"))
    tick = utc_now_second()
    store.write_table("outbox", notes.select(ntz_literal(tick).alias("tick"), "rule_id", "code", "message"))
    return store.read_table("outbox").select("rule_id", "code", "message")


def _states(spark, root):
    rd, se = _t(spark, root, "readings", "sensors")
    return A.tick_states(rd, se)


def alert_replay(spark: SparkSession, root: str) -> DataFrame:
    ru, la = _t(spark, root, "alert_rules", "sensor_labels")
    return A.replay_fired(_states(spark, root), ru, la).drop("threshold")


def rule_fire_summary(spark: SparkSession, root: str) -> DataFrame:
    ru, la = _t(spark, root, "alert_rules", "sensor_labels")
    return A.fire_summary(_states(spark, root), ru, la)


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    return A.episodes(alert_replay(spark, root))


def flapping_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules whose replayed firings come in many short runs."""
    return A.flapping_rules(alert_episodes(spark, root))


def rule_cooldown_replay(spark: SparkSession, root: str) -> DataFrame:
    """Per rule, replayed firings against the alerts a one-hour cool-down would let through."""
    return A.cooldown_summary(alert_replay(spark, root))


def conditions_replay(spark: SparkSession, root: str) -> DataFrame:
    return A.conditions_by_tick(_states(spark, root))


def replay_outbox_volume(spark: SparkSession, root: str) -> DataFrame:
    ru, la, su = _t(spark, root, "alert_rules", "sensor_labels", "subscribers")
    states = _states(spark, root)
    return A.outbox_volume(states, A.fired_per_tick(states, ru, la), su)


def alert_load_per_code(spark: SparkSession, root: str) -> DataFrame:
    """Per active chat code, how many notifications the replayed timer would have sent it."""
    ru, la, su = _t(spark, root, "alert_rules", "sensor_labels", "subscribers")
    return A.alert_load_per_code(A.fired_per_tick(_states(spark, root), ru, la), su)


def preview_rule_requests(spark: SparkSession, root: str) -> DataFrame:
    """How often each requested rule would have alerted over the stored history, to help choose its threshold."""
    rq, la = _t(spark, root, "rule_requests", "sensor_labels")
    return A.preview_requests(_states(spark, root), R.validate_rule_requests(rq, la), la)


def missed_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Rules whose own sensor passed the threshold, with the times when no alert followed."""
    rd, ru, la = _t(spark, root, "readings", "alert_rules", "sensor_labels")
    return A.missed_alerts(rd, _states(spark, root), ru, la)


def live_alert_history(spark: SparkSession, root: str) -> DataFrame:
    """Which alerts went out at each tick while the landed messages came in, with the rules of that time."""
    rd, se, la, ru, su = _t(spark, root, "readings", "sensors", "sensor_labels", "alert_rules", "subscribers")
    creates, deletes, starts = _t(spark, root, "rule_requests", "delete_requests", "subscriber_requests")
    timer = H.timer_over(read_table(spark, root, "raw_messages"), "received_at")
    latest = H.latest_at_ticks(rd, se, decoded_once(spark, root), timer)
    return H.live_alerts(timer, latest, ru, la, creates, deletes, su, starts)


def deliver_alert_backlog(spark: SparkSession, root: str, outage_ticks: int = 144) -> DataFrame:
    """The messages sent after an outage of the last ``outage_ticks`` ticks, by a sender that stops once on the way."""
    ru, la, su = _t(spark, root, "alert_rules", "sensor_labels", "subscribers")
    states = _states(spark, root)
    last = states.agg(F.max("tick")).first()[0]
    store = TableStore(spark, fresh_folder(spark, "backlog"))
    tick = dt.timedelta(seconds=A.TICK_SECONDS)
    outage = states if last is None else states.filter(F.col("tick") > ntz_literal(last - outage_ticks * tick))
    jobs.queue_alerts(store, A.addressed_alerts(A.replay_fired(outage, ru, la), su), 1)
    jobs.send_alerts(store, 1, until=last and last - outage_ticks // 2 * tick)
    jobs.send_alerts(store, 2)
    return store.read_table("sent").drop("run")


def daily_alert_history(spark: SparkSession, root: str, runs: int = 3) -> DataFrame:
    """Alerts per day and rule over stored and landed readings, built in ``runs`` runs over successive days."""
    store = TableStore(spark, fresh_folder(spark, "alert-history"))
    se, gw, rd, la, ru = _t(spark, root, "sensors", "gateways", "readings", "sensor_labels", "alert_rules")
    store.write_dim("sensors", C.with_provenance(se), 0)
    store.write_dim("gateways", C.with_provenance(gw), 0)
    # The stored history goes into the store by arrival date, as batch 0.
    store.write_fact("readings", rd, 0, "created_at")
    jobs.ingest_batch(store, read_table(spark, root, "raw_messages"), batch=1)
    store.drop_stage(1)
    sensors = C.contract_sensors(store.read_dim("sensors"))
    first, last = store.read_fact("readings").agg(F.to_date(F.min("created_at")), F.to_date(F.max("created_at"))).first()
    if first is None:
        first = last = dt.date(1970, 1, 1)
    days = (last - first).days + 1
    cuts = sorted({first + dt.timedelta(days=days * k // runs) for k in range(runs + 1)})
    for start, end in zip(cuts, cuts[1:]):
        jobs.extend_alert_history(store, sensors, ru, la, str(start), str(end))
    return jobs.alert_history(store)


def ingest_then_alert(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed batch, then alert over the updated readings and catalog."""
    store = jobs.bootstrap_store(spark, root, fresh_folder(spark, "ingest-alert"))
    jobs.ingest_batch(store, read_table(spark, root, "raw_messages"), batch=1)
    ru, la, su = _t(spark, root, "alert_rules", "sensor_labels", "subscribers")
    tick = utc_now_second()
    out = jobs.alert_tick(store, ru, la, su, store.read_fact("readings"), C.contract_sensors(store.read_dim("sensors")), tick)
    return out.select("rule_id", "code", "message")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), stating the results of the queries above over the tables by name.
# ---------------------------------------------------------------------------------------------

_NUM = r"""CASE WHEN regexp_full_match(regexp_replace({v}, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'),
             '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(regexp_replace({v}, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS DOUBLE))
        THEN TRY_CAST(regexp_replace({v}, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS DOUBLE) END"""

TYPED_READINGS_SQL = """
SELECT r.id, r.sensor_id, s.type_id, s.name AS sensor_name, r.value, r.gathered_at, r.created_at
FROM readings r JOIN sensors s ON s.id = r.sensor_id WHERE s.type_id IS NOT NULL
"""

LATEST_PER_TYPE_SQL = f"""
SELECT type_id, id AS reading_id, sensor_id, sensor_name, value, created_at FROM ({TYPED_READINGS_SQL}) t
QUALIFY row_number() OVER (PARTITION BY type_id ORDER BY created_at DESC, id DESC) = 1
"""

LATEST_PER_SENSOR_SQL = """
SELECT sensor_id, id AS reading_id, value, gathered_at, created_at,
       count(*) OVER (PARTITION BY sensor_id) AS readings
FROM readings QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY created_at DESC, id DESC) = 1
"""

ACTIVE_SUBSCRIBERS_SQL = "SELECT id, code FROM subscribers WHERE active IS TRUE"

CURRENT_CONDITIONS_SQL = f"""
WITH l AS ({LATEST_PER_TYPE_SQL}),
one AS (SELECT (SELECT value FROM l WHERE type_id = 1) AS temperature,
               (SELECT value FROM l WHERE type_id = 2) AS humidity,
               (SELECT value FROM l WHERE type_id = 6) AS wind,
               (SELECT created_at FROM l WHERE type_id = 1) AS t1)
SELECT strftime(t1, '%d-%m-%Y') AS reading_date, strftime(t1, '%H:%M') AS reading_time, temperature, humidity, wind,
       strftime(t1, '%d-%m-%Y') || ' às ' || strftime(t1, '%H:%M') || chr(10) || chr(10) ||
       'Temperatura: ' || CAST(temperature AS VARCHAR) || '°C' || chr(10) ||
       'Umidade: ' || CAST(humidity AS VARCHAR) || '%' || chr(10) ||
       'Vento: ' || CAST(wind AS VARCHAR) || ' km/h' AS message
FROM one
"""

_EVALUATION_SQL = f"""
WITH l AS ({LATEST_PER_TYPE_SQL}),
c AS (SELECT upper(sensor_name) AS name_key, arg_min(type_id, type_id) AS type_id, arg_min(value, type_id) AS value
      FROM l WHERE type_id IN (1, 2, 6) AND sensor_name IS NOT NULL GROUP BY 1),
r AS (SELECT a.id AS rule_id, a.sensor_id, a.condition, a.value AS threshold, b.label,
             {_NUM.format(v='a.value')} AS thr
      FROM alert_rules a LEFT JOIN sensor_labels b ON b.sensor_id = a.sensor_id),
e AS (SELECT r.*, c.name_key, c.type_id, c.value FROM r LEFT JOIN c ON c.name_key = r.label)
SELECT *, CASE
    WHEN label IS NULL THEN 'no_label'
    WHEN name_key IS NULL THEN 'no_candidate'
    WHEN condition IS NULL OR condition NOT IN ('IGUAL', 'MENOR_QUE', 'MAIOR_QUE') THEN 'bad_condition'
    WHEN thr IS NULL THEN 'bad_threshold'
    WHEN value IS NULL THEN 'null_value'
    WHEN (condition = 'IGUAL' AND value = thr) OR (condition = 'MENOR_QUE' AND value < thr)
         OR (condition = 'MAIOR_QUE' AND value > thr) THEN 'fired'
    ELSE 'not_met' END AS outcome
FROM e
"""

FIRED_RULES_SQL = f"""
SELECT rule_id, sensor_id, label, type_id, condition, threshold, value FROM ({_EVALUATION_SQL}) WHERE outcome = 'fired'
"""

RULE_EVALUATION_TRACE_SQL = f"""
SELECT rule_id, outcome,
       CASE WHEN outcome IN ('no_label', 'no_candidate') THEN NULL ELSE type_id END AS type_id,
       CASE WHEN outcome IN ('no_label', 'no_candidate') THEN NULL ELSE value END AS value
FROM ({_EVALUATION_SQL})
"""

DEAD_RULES_SQL = f"""
SELECT a.id AS rule_id, CASE
    WHEN b.label IS NULL THEN 'no_label'
    WHEN a.condition IS NULL OR a.condition NOT IN ('IGUAL', 'MENOR_QUE', 'MAIOR_QUE') THEN 'bad_condition'
    WHEN ({_NUM.format(v='a.value')}) IS NULL THEN 'bad_threshold' END AS reason
FROM alert_rules a LEFT JOIN sensor_labels b ON b.sensor_id = a.sensor_id
WHERE b.label IS NULL OR a.condition IS NULL OR a.condition NOT IN ('IGUAL', 'MENOR_QUE', 'MAIOR_QUE')
   OR ({_NUM.format(v='a.value')}) IS NULL
"""

ALERT_NOTIFICATIONS_SQL = f"""
WITH f AS ({FIRED_RULES_SQL}),
t AS (SELECT * FROM (VALUES (1, 'Temperatura', '°C'), (2, 'Umidade', '%'), (6, 'Vento', ' km/h')) v(type_id, n, u)),
m AS (SELECT f.rule_id, CASE WHEN f.condition = 'IGUAL'
          THEN 'Alerta acionado!' || chr(10) || chr(10) || t.n || ' está igual a ' || f.threshold || t.u || '.'
          ELSE 'Alerta acionado!' || chr(10) || chr(10) || t.n ||
               CASE WHEN f.condition = 'MENOR_QUE' THEN ' está abaixo dos ' ELSE ' está acima dos ' END ||
               f.threshold || t.u || '.' || chr(10) || t.n || ' no momento é de ' || CAST(f.value AS VARCHAR) || t.u || '.'
          END AS message
      FROM f JOIN t ON t.type_id = f.type_id)
SELECT m.rule_id, s.code, m.message FROM m CROSS JOIN ({ACTIVE_SUBSCRIBERS_SQL}) s
"""

_TICK_STATES_SQL = f"""
WITH tr AS (SELECT * FROM ({TYPED_READINGS_SQL}) x WHERE type_id IN (1, 2, 6)),
b AS (SELECT *, CAST(ceil(epoch_us(created_at) / 600000000.0) AS BIGINT) * 600 AS bucket FROM tr),
per AS (SELECT type_id, bucket, id AS reading_id, sensor_name, value FROM b
        QUALIFY row_number() OVER (PARTITION BY type_id, bucket ORDER BY created_at DESC, id DESC) = 1),
ticks AS (SELECT unnest(generate_series((SELECT min(bucket) FROM b), (SELECT max(bucket) FROM b), 600)) AS tick_s),
grid AS (SELECT tick_s, type_id FROM ticks CROSS JOIN (SELECT DISTINCT type_id FROM per) ty),
st AS (SELECT g.tick_s, g.type_id, p.reading_id, p.sensor_name, p.value
       FROM grid g ASOF JOIN per p ON p.type_id = g.type_id AND g.tick_s >= p.bucket)
SELECT make_timestamp(tick_s * 1000000) AS tick, type_id, reading_id, sensor_name, value FROM st
"""

ALERT_REPLAY_SQL = f"""
WITH st AS ({_TICK_STATES_SQL}),
c AS (SELECT tick, upper(sensor_name) AS name_key, arg_min(type_id, type_id) AS type_id, arg_min(value, type_id) AS value
      FROM st WHERE sensor_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT a.id AS rule_id, a.condition, b.label, {_NUM.format(v='a.value')} AS thr
      FROM alert_rules a JOIN sensor_labels b ON b.sensor_id = a.sensor_id)
SELECT c.tick, r.rule_id, c.type_id, r.condition, c.value FROM c JOIN r ON r.label = c.name_key
WHERE c.value IS NOT NULL AND r.thr IS NOT NULL AND (
      (r.condition = 'IGUAL' AND c.value = r.thr) OR (r.condition = 'MENOR_QUE' AND c.value < r.thr)
   OR (r.condition = 'MAIOR_QUE' AND c.value > r.thr))
"""

RULE_FIRE_SUMMARY_SQL = f"""
SELECT rule_id, count(*) AS ticks_fired, min(tick) AS first_tick, max(tick) AS last_tick
FROM ({ALERT_REPLAY_SQL}) GROUP BY rule_id
"""

PREVIEW_RULE_REQUESTS_SQL = f"""
WITH alert_rules AS (SELECT seq AS id, sensor_id, condition, value FROM ({VALIDATE_RULE_REQUESTS_SQL}) WHERE status = 'ok'),
f AS (SELECT rule_id, count(*) AS ticks_fired, max(tick) AS last_fired FROM ({ALERT_REPLAY_SQL}) GROUP BY rule_id)
SELECT id AS seq, sensor_id, condition, value, coalesce(ticks_fired, 0) AS ticks_fired, last_fired
FROM alert_rules LEFT JOIN f ON rule_id = id
"""

MISSED_ALERTS_SQL = f"""
WITH f AS (SELECT rule_id, tick FROM ({ALERT_REPLAY_SQL})),
r AS (SELECT id AS rule_id, sensor_id, condition, {_NUM.format(v='value')} AS thr FROM alert_rules),
b AS (SELECT r.rule_id, d.created_at, make_timestamp(CAST(ceil(epoch_us(d.created_at) / 600000000.0) AS BIGINT) * 600000000) AS tick
      FROM r JOIN readings d ON d.sensor_id = r.sensor_id
      WHERE (condition = 'IGUAL' AND d.value = thr) OR (condition = 'MENOR_QUE' AND d.value < thr) OR (condition = 'MAIOR_QUE' AND d.value > thr))
SELECT b.rule_id, count(*) AS breaches, count(*) FILTER (WHERE f.tick IS NULL) AS missed, max(created_at) FILTER (WHERE f.tick IS NULL) AS last_missed
FROM b LEFT JOIN f ON f.rule_id = b.rule_id AND f.tick = b.tick GROUP BY b.rule_id
"""

ALERT_EPISODES_SQL = f"""
WITH f AS ({ALERT_REPLAY_SQL}),
g AS (SELECT rule_id, tick, CASE WHEN lag(tick) OVER (PARTITION BY rule_id ORDER BY tick) = tick - INTERVAL 600 SECOND
                          THEN 0 ELSE 1 END AS starts FROM f),
h AS (SELECT *, sum(starts) OVER (PARTITION BY rule_id ORDER BY tick) AS ep FROM g)
SELECT rule_id, min(tick) AS start_tick, max(tick) AS end_tick, count(*) AS ticks FROM h GROUP BY rule_id, ep
"""

FLAPPING_RULES_SQL = f"""
SELECT rule_id, count(*) AS episodes, count(*) FILTER (WHERE ticks <= 3) AS short_episodes, sum(ticks) AS ticks_fired
FROM ({ALERT_EPISODES_SQL}) GROUP BY rule_id HAVING count(*) >= 10 AND count(*) FILTER (WHERE ticks <= 3) * 2 > count(*)
"""

CONDITIONS_REPLAY_SQL = f"""
SELECT tick, max(value) FILTER (WHERE type_id = 1) AS temperature, max(value) FILTER (WHERE type_id = 2) AS humidity,
       max(value) FILTER (WHERE type_id = 6) AS wind
FROM ({_TICK_STATES_SQL}) GROUP BY tick
"""

REPLAY_OUTBOX_VOLUME_SQL = f"""
WITH t AS (SELECT DISTINCT tick FROM ({_TICK_STATES_SQL})),
f AS (SELECT tick, count(*) AS fired FROM ({ALERT_REPLAY_SQL}) GROUP BY tick)
SELECT t.tick, coalesce(f.fired, 0) AS fired,
       coalesce(f.fired, 0) * (SELECT count(*) FROM subscribers WHERE active IS TRUE) AS notifications
FROM t LEFT JOIN f USING (tick)
"""

ALERT_LOAD_PER_CODE_SQL = f"""
WITH f AS (SELECT tick, count(*) AS fired FROM ({ALERT_REPLAY_SQL}) GROUP BY tick),
tot AS (SELECT sum(fired) AS total, count(*) AS ticks, arg_max(tick, fired * 1e12 - epoch(tick)) AS peak_tick,
               max(fired) AS peak FROM f),
c AS (SELECT code, count(*) AS m FROM subscribers WHERE active IS TRUE GROUP BY code)
SELECT c.code, c.m * coalesce(tot.total, 0) AS notifications, tot.ticks AS ticks_alerted, tot.peak_tick,
       c.m * coalesce(tot.peak, 0) AS peak_notifications
FROM c CROSS JOIN tot
"""

LATEST_PER_ENVIRONMENT_TYPE_SQL = f"""
SELECT g.environment_id, t.type_id, t.id AS reading_id, t.sensor_id, t.value, t.created_at
FROM ({TYPED_READINGS_SQL}) t JOIN sensors s ON s.id = t.sensor_id JOIN gateways g ON g.id = s.gateway_id
WHERE g.environment_id IN (SELECT id FROM environments)
QUALIFY row_number() OVER (PARTITION BY g.environment_id, t.type_id ORDER BY t.created_at DESC, t.id DESC) = 1
"""
