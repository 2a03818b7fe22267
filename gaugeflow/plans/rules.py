"""Queries and commands over rules and subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import rules as R
from gaugeflow.plans import jobs
from gaugeflow.session import fresh_folder
from gaugeflow.sources.store import TableStore
from gaugeflow.sources.tables import read_table


def validate_rule_requests(spark: SparkSession, root: str) -> DataFrame:
    rq, la = (read_table(spark, root, n) for n in ("rule_requests", "sensor_labels"))
    return R.validate_rule_requests(rq, la).drop("requested_at")


def create_rules(spark: SparkSession, root: str) -> DataFrame:
    """Append the valid create requests to the rules; written as a new rules version."""
    rq, la, ru = (read_table(spark, root, n) for n in ("rule_requests", "sensor_labels", "alert_rules"))
    store = TableStore(spark, fresh_folder(spark, "rules"))
    store.write_dim("rules", R.create_rules(rq, la, ru), 1)
    return store.read_dim("rules")


def list_rules(spark: SparkSession, root: str) -> DataFrame:
    ru, la = (read_table(spark, root, n) for n in ("alert_rules", "sensor_labels"))
    return R.list_rules(ru, la)


def rule_report_pages(spark: SparkSession, root: str) -> DataFrame:
    """The rule listing in pages of thirty, exported as one CSV file set per page."""
    pages = R.report_pages(list_rules(spark, root))
    folder = fresh_folder(spark, "rule-report")
    store = TableStore(spark, folder)
    store.write_table("pages", pages)
    out = store.read_table("pages")
    jobs.export_report(out, f"{folder}/report")
    return out


def delete_rules(spark: SparkSession, root: str) -> DataFrame:
    """Apply delete requests; the surviving rules are written as a new rules version."""
    dq, ru = (read_table(spark, root, n) for n in ("delete_requests", "alert_rules"))
    outcomes, survivors = R.delete_rules(dq, ru)
    store = TableStore(spark, fresh_folder(spark, "rules"))
    store.write_dim("rules", survivors, 1)
    return outcomes


def register_subscribers(spark: SparkSession, root: str) -> DataFrame:
    sq, su = (read_table(spark, root, n) for n in ("subscriber_requests", "subscribers"))
    store = TableStore(spark, fresh_folder(spark, "subscribers"))
    store.write_dim("subscribers", R.register_subscribers(sq, su), 1)
    return store.read_dim("subscribers")


def rule_command_log(spark: SparkSession, root: str) -> DataFrame:
    rq, dq, la, ru = (read_table(spark, root, n) for n in ("rule_requests", "delete_requests", "sensor_labels", "alert_rules"))
    store = TableStore(spark, fresh_folder(spark, "rules"))
    store.write_dim("rules", R.apply_commands(rq, dq, la, ru), 1)
    return store.read_dim("rules")


def duplicate_rules(spark: SparkSession, root: str) -> DataFrame:
    return R.duplicate_rules(read_table(spark, root, "alert_rules"))


def duplicate_subscriber_codes(spark: SparkSession, root: str) -> DataFrame:
    return R.duplicate_subscriber_codes(read_table(spark, root, "subscribers"))


def rules_per_label(spark: SparkSession, root: str) -> DataFrame:
    return R.rules_per_label(list_rules(spark, root))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), stating the results of the queries above over the tables by name.
# ---------------------------------------------------------------------------------------------

VALIDATE_RULE_REQUESTS_SQL = r"""
WITH j AS (SELECT q.*, l.sensor_id AS sid FROM rule_requests q LEFT JOIN sensor_labels l ON q.sensor = '/' || l.label),
s AS (SELECT *, CASE
        WHEN sid IS NULL THEN 'bad_sensor'
        WHEN condition IS NULL OR condition NOT IN ('/IGUAL', '/MENOR_QUE', '/MAIOR_QUE') THEN 'bad_condition'
        WHEN value IS NULL OR NOT regexp_full_match(value, '/[0-9]+(\.[0-9]+)?') OR length(value) - 1 > 12 THEN 'bad_value'
        ELSE 'ok' END AS status FROM j)
SELECT seq, status, CASE WHEN status = 'ok' THEN sid END AS sensor_id,
       CASE WHEN status = 'ok' THEN substr(condition, 2) END AS condition,
       CASE WHEN status = 'ok' THEN substr(value, 2) END AS value
FROM s
"""

CREATE_RULES_SQL = f"""
WITH v AS ({VALIDATE_RULE_REQUESTS_SQL}),
ok AS (SELECT v.*, q.requested_at, row_number() OVER (ORDER BY v.seq) AS n
       FROM v JOIN rule_requests q USING (seq) WHERE status = 'ok')
SELECT id, sensor_id, type_id, condition, value, created_at, updated_at FROM alert_rules
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM alert_rules) + n, sensor_id, CAST(NULL AS INTEGER), condition, value,
       date_trunc('second', requested_at), date_trunc('second', requested_at) FROM ok
"""

LIST_RULES_SQL = """
SELECT r.id, coalesce(l.label, r.sensor_id) AS sensor, r.condition, r.value
FROM alert_rules r LEFT JOIN sensor_labels l ON l.sensor_id = r.sensor_id
"""

RULE_REPORT_PAGES_SQL = f"""
SELECT CAST(floor((row_number() OVER (ORDER BY id) - 1) / 30) + 1 AS INTEGER) AS page, id, sensor, condition, value
FROM ({LIST_RULES_SQL})
"""

DELETE_RULES_SQL = r"""
WITH p AS (SELECT seq, CASE WHEN regexp_full_match(rule_id, '/[0-9]+') THEN TRY_CAST(substr(rule_id, 2) AS BIGINT) END AS v
           FROM delete_requests),
f AS (SELECT v, min(seq) AS first_seq FROM p WHERE v IS NOT NULL AND v IN (SELECT id FROM alert_rules) GROUP BY v)
SELECT p.seq, p.v AS rule_id_value, CASE WHEN p.v IS NULL THEN 'invalid' WHEN f.first_seq = p.seq THEN 'deleted'
                                       ELSE 'not_found' END AS outcome
FROM p LEFT JOIN f ON f.v = p.v
"""

REGISTER_SUBSCRIBERS_SQL = """
WITH f AS (SELECT code, arg_min(requested_at, seq) AS requested_at, min(seq) AS seq FROM subscriber_requests
           WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM subscribers) GROUP BY code)
SELECT id, code, active, created_at FROM subscribers
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM subscribers) + row_number() OVER (ORDER BY seq), code, true,
       date_trunc('second', requested_at) FROM f
"""

RULE_COMMAND_LOG_SQL = r"""
WITH v AS (SELECT q.seq, q.requested_at, l.sensor_id FROM rule_requests q JOIN sensor_labels l ON q.sensor = '/' || l.label
           WHERE q.condition IN ('/IGUAL', '/MENOR_QUE', '/MAIOR_QUE')
             AND regexp_full_match(q.value, '/[0-9]+(\.[0-9]+)?') AND length(q.value) - 1 <= 12),
c AS (SELECT (SELECT coalesce(max(id), 0) FROM alert_rules) + row_number() OVER (ORDER BY v.seq) AS id,
             v.sensor_id, CAST(NULL AS INTEGER) AS type_id, substr(q.condition, 2) AS condition, substr(q.value, 2) AS value,
             date_trunc('second', q.requested_at) AS created_at, date_trunc('second', q.requested_at) AS updated_at,
             v.seq AS from_seq
      FROM v JOIN rule_requests q USING (seq)),
allr AS (SELECT *, CAST(NULL AS BIGINT) AS from_seq FROM alert_rules UNION ALL SELECT * FROM c),
d AS (SELECT seq, TRY_CAST(substr(rule_id, 2) AS BIGINT) AS v FROM delete_requests WHERE regexp_full_match(rule_id, '/[0-9]+'))
SELECT id, sensor_id, type_id, condition, value, created_at, updated_at FROM allr a
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.v = a.id AND (a.from_seq IS NULL OR d.seq > a.from_seq))
"""

DUPLICATE_RULES_SQL = """
WITH v AS (SELECT id, sensor_id, condition, """ + r"""CASE WHEN regexp_full_match(regexp_replace(value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'),
             '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(regexp_replace(value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS DOUBLE))
        THEN TRY_CAST(regexp_replace(value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS DOUBLE) END AS threshold
    FROM alert_rules WHERE condition IN ('IGUAL', 'MENOR_QUE', 'MAIOR_QUE'))
SELECT sensor_id, condition, threshold, list_sort(list(id)) AS rule_ids, count(*) AS copies
FROM v WHERE threshold IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

DUPLICATE_SUBSCRIBER_CODES_SQL = """
SELECT code, list_sort(list(id)) AS subscriber_ids, count(*) FILTER (WHERE active IS TRUE) AS active_rows
FROM subscribers GROUP BY code HAVING count(*) >= 2
"""

RULES_PER_LABEL_SQL = f"SELECT sensor, condition, count(*) AS rules FROM ({LIST_RULES_SQL}) GROUP BY 1, 2"
