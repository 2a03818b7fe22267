"""Approximate statistics stay within their stated error of the exact values."""

import math
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from gaugeflow.plans import monitoring


def exact_quantile(vals, q):
    """Smallest v such that at least q * n of the n values are at most v."""
    v = np.sort(np.array(vals, dtype=float))
    k = max(math.ceil(q * len(v)), 1)
    return v[k - 1]


def rel(a, b):
    return abs(a - b) / abs(b) if b else abs(a)


class Tables:
    def __init__(self, root):
        self.root = root
        self.db = duckdb.connect()
        for t in ("readings", "sensors"):
            self.db.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")

    def execute(self, sql):
        return self.db.execute(sql)


@pytest.fixture()
def con(data_dir, request):
    return Tables(f"{data_dir}/{request.param}")


@pytest.mark.parametrize("con", ["odd", "sf0.01"], indirect=True)
def test_type_quantiles(spark, con):
    for r in monitoring.type_value_quantiles_approx(spark, con.root).collect():
        vals = [x[0] for x in con.execute(
            f"SELECT r.value FROM readings r JOIN sensors s ON s.id = r.sensor_id WHERE s.type_id = {r.type_id} AND r.value IS NOT NULL").fetchall()]
        assert r.n == len(vals)
        for q, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert rel(got, exact_quantile(vals, q)) <= 0.01


@pytest.mark.parametrize("con", ["odd", "sf0.01"], indirect=True)
def test_lag_quantiles(spark, con):
    groups = defaultdict(list)
    for gw, lag in con.execute(
            "SELECT s.gateway_id, (epoch_us(r.created_at) - epoch_us(r.gathered_at)) // 1000000 FROM readings r "
            "LEFT JOIN sensors s ON s.id = r.sensor_id WHERE r.gathered_at IS NOT NULL").fetchall():
        groups[gw].append(lag)
    got = monitoring.arrival_lag_quantiles_approx(spark, con.root).collect()
    assert {r.gateway_id for r in got} == set(groups)
    for r in got:
        assert r.readings == len(groups[r.gateway_id])
        for q, v in ((0.5, r.lag_p50), (0.95, r.lag_p95)):
            assert rel(v, exact_quantile(groups[r.gateway_id], q)) <= 0.01


@pytest.mark.parametrize("con", ["odd", "sf0.01"], indirect=True)
def test_distinct_sensors(spark, con):
    exact = dict(con.execute("SELECT CAST(created_at AS DATE), count(DISTINCT sensor_id) FROM readings GROUP BY 1").fetchall())
    got = monitoring.distinct_sensors_daily_approx(spark, con.root).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        assert rel(r.sensors_estimate, exact[r.day]) <= 0.05
