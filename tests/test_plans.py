"""Plan shape: no Python UDFs, no single-partition windows over fact rows, narrow scans."""

import re

import pytest

from gaugeflow.plans import alerting, catalog, ingest, monitoring, rules

READ_ONLY = [
    alerting.typed_readings, alerting.latest_per_type, alerting.latest_per_sensor, alerting.current_conditions,
    alerting.fired_rules, alerting.rule_evaluation_trace, alerting.alert_replay, alerting.conditions_replay,
    alerting.latest_per_environment_type, ingest.route_messages, ingest.rejected_messages, ingest.readings,
    ingest.gateway_logs, ingest.announced_devices, ingest.sensor_catalog, ingest.gateway_catalog,
    ingest.sensor_announcement_history, ingest.catalog_changes, ingest.busiest_gateways, catalog.orphan_rows,
    catalog.environment_inventory, monitoring.reporting_gaps, monitoring.daily_type_stats, monitoring.untyped_reading_share,
    monitoring.type_value_quantiles_approx, monitoring.sensor_uptime_daily, rules.list_rules, rules.duplicate_rules,
    alerting.rule_cooldown_replay, ingest.gateway_silences,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", READ_ONLY, ids=lambda f: f.__name__)
def test_no_python_in_plans(spark, data_dir, fn):
    plan = _plan(fn(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_latest_per_type_uses_no_window(spark, data_dir):
    plan = _plan(alerting.latest_per_type(spark, f"{data_dir}/sf0.001"))
    assert "Window" not in plan
    assert "SinglePartition" not in plan


def test_windows_are_partitioned(spark, data_dir):
    unpartitioned = re.compile(r"Window \[.*\], \[\], \[")
    for fn in (monitoring.reporting_gaps, ingest.sensor_announcement_history, alerting.alert_replay,
               alerting.alert_episodes, rules.delete_rules, alerting.rule_cooldown_replay, ingest.gateway_silences):
        df = fn(spark, f"{data_dir}/sf0.001")
        assert not unpartitioned.search(df._jdf.queryExecution().optimizedPlan().toString()), fn.__name__


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = monitoring.late_readings_by_sensor(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<sensor_id:string,gathered_at:timestamp_ntz,created_at:timestamp_ntz>" in plan
    assert "IsNotNull(gathered_at)" in plan


def _seq(scala_seq):
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def _scans_in(plan, table):
    """File scans of ``table`` in an executed plan, walking adaptive stages and subqueries.

    Reused exchanges and reused subqueries are not descended into: they read no input again.
    """
    kind = plan.getClass().getSimpleName()
    if kind in ("ReusedExchangeExec", "ReusedSubqueryExec"):
        return 0
    count = 0
    if kind == "FileSourceScanExec" and f"/{table}.parquet" in plan.relation().location().toString() + \
            str(_seq(plan.relation().location().rootPaths())):
        count += 1
    if kind == "AdaptiveSparkPlanExec":
        kids = [plan.executedPlan()]
    elif kind.endswith("QueryStageExec"):
        kids = [plan.plan()]
    else:
        kids = _seq(plan.children())
    kids += _seq(plan.subqueries())
    return count + sum(_scans_in(k, table) for k in kids)


def _final_scans(df, table):
    df.collect()
    return _scans_in(df._jdf.queryExecution().executedPlan(), table)


@pytest.mark.parametrize("fn, table", [
    (monitoring.reporting_gaps, "readings"), (monitoring.stale_sensors, "readings"), (alerting.alert_replay, "readings"),
    (alerting.conditions_replay, "readings"), (alerting.alert_load_per_code, "readings"),
], ids=lambda x: getattr(x, "__name__", x))
def test_large_tables_are_read_once(spark, data_dir, fn, table):
    assert _final_scans(fn(spark, f"{data_dir}/sf0.001"), table) == 1


def test_scan_counter_sees_every_read(spark, data_dir):
    path = f"{data_dir}/sf0.001/readings.parquet"
    once = spark.read.parquet(path).select("sensor_id")
    twice = once.unionByName(spark.read.parquet(path).select("sensor_id").filter("sensor_id > 'a'"))
    assert _final_scans(once, "readings") == 1
    assert _final_scans(twice, "readings") == 2


@pytest.mark.parametrize("fn", [ingest.gateway_last_seen, ingest.sensor_catalog, ingest.catalog_changes, ingest.readings_typed_by_batch], ids=lambda f: f.__name__)
def test_messages_are_decoded_once(spark, data_dir, fn, monkeypatch):
    """They are decoded into the shared folder once, and the query's plan does not read them again."""
    calls = []
    decoded = ingest.decoded
    monkeypatch.setattr(ingest, "decoded", lambda *a: calls.append(a) or decoded(*a))
    assert _final_scans(fn(spark, f"{data_dir}/sf0.001"), "raw_messages") == 0
    assert len(calls) == 1
