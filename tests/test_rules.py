"""Rule and subscriber commands on small invented request tables."""

import datetime as dt

from gaugeflow.operators import rules as R
from gaugeflow.sources.schemas import DELETE_REQUESTS, RULE_REQUESTS, RULES, SENSOR_LABELS, SUBSCRIBERS, SUBSCRIBER_REQUESTS

T0 = dt.datetime(2026, 2, 1, 8, 0, 0, 500000)


def labels(spark):
    return spark.createDataFrame([("s-0", "TEMPERATURA"), ("s-5", "VENTO")], SENSOR_LABELS)


def rules(spark, ids):
    return spark.createDataFrame([(i, "s-0", None, "MAIOR_QUE", "30", T0, T0) for i in ids], RULES)


def test_value_tokens(spark):
    vals = ["/23", "/23.5", "/23abc", "/-5", "23", "/1e2", "/23.", "//5", "/1234567890123", "/123456789012", None]
    rq = spark.createDataFrame([(i, T0, "/TEMPERATURA", "/IGUAL", v) for i, v in enumerate(vals)], RULE_REQUESTS)
    got = {r.seq: r.status for r in R.validate_rule_requests(rq, labels(spark)).collect()}
    assert [got[i] for i in range(len(vals))] == ["ok", "ok", "bad_value", "bad_value", "bad_value", "bad_value",
                                                   "bad_value", "bad_value", "bad_value", "ok", "bad_value"]


def test_sensor_and_condition_tokens(spark):
    rq = spark.createDataFrame([
        (1, T0, "/temperatura", "/IGUAL", "/1"), (2, T0, "/VENTO ", "/IGUAL", "/1"), (3, T0, "/VENTO", "/igual", "/1"),
        (4, T0, "/VENTO", "/MENOR_QUE", "/1"), (5, T0, None, "/IGUAL", "/1")], RULE_REQUESTS)
    got = {r.seq: (r.status, r.sensor_id, r.condition, r.value) for r in R.validate_rule_requests(rq, labels(spark)).collect()}
    assert got == {1: ("bad_sensor", None, None, None), 2: ("bad_sensor", None, None, None),
                   3: ("bad_condition", None, None, None), 4: ("ok", "s-5", "MENOR_QUE", "1"),
                   5: ("bad_sensor", None, None, None)}


def test_delete_highest_then_create_does_not_reuse_id(spark):
    ru = rules(spark, [1, 2, 7])
    dq = spark.createDataFrame([(1, "/7"), (2, "/7"), (3, "/007"), (4, "/x"), (5, "/99"), (6, "/99999999999999999999")], DELETE_REQUESTS)
    outcomes, survivors = R.delete_rules(dq, ru)
    got = {r.seq: (r.rule_id_value, r.outcome) for r in outcomes.collect()}
    assert got == {1: (7, "deleted"), 2: (7, "not_found"), 3: (7, "not_found"), 4: (None, "invalid"),
                   5: (99, "not_found"), 6: (None, "invalid")}
    rq = spark.createDataFrame([(10, T0, "/VENTO", "/IGUAL", "/3")], RULE_REQUESTS)
    after = R.create_rules(rq, labels(spark), ru)
    new = after.filter("id > 2").collect()
    assert [r.id for r in new] == [7, 8]


def test_command_log_orders_creates_and_deletes(spark):
    ru = rules(spark, [1, 2])
    rq = spark.createDataFrame([(5, T0, "/VENTO", "/IGUAL", "/3"), (8, T0, "/VENTO", "/IGUAL", "/4")], RULE_REQUESTS)
    # Delete of id 4 comes before the request that creates it; delete of 3 after it; delete of 1 twice.
    dq = spark.createDataFrame([(4, "/4"), (6, "/3"), (7, "/1"), (9, "/1")], DELETE_REQUESTS)
    final = sorted(r.id for r in R.apply_commands(rq, dq, labels(spark), ru).collect())
    assert final == [2, 4]


def test_pages_of_thirty(spark):
    listing = R.list_rules(rules(spark, range(100, 161)), labels(spark))
    pages = [r.page for r in R.report_pages(listing).orderBy("id").collect()]
    assert pages.count(1) == 30 and pages.count(2) == 30 and pages.count(3) == 1
    assert pages == sorted(pages)


def test_register_subscribers_once_per_code(spark):
    # Chat codes below are made up for the test.
    su = spark.createDataFrame([(1, "100", False, T0), (2, "200", True, T0)], SUBSCRIBERS)
    sq = spark.createDataFrame([(5, T0, "300"), (3, T0, "400"), (4, T0, "300"), (6, T0, "100"), (7, T0, None)], SUBSCRIBER_REQUESTS)
    got = sorted(tuple(r) for r in R.register_subscribers(sq, su).collect())
    assert got == [(1, "100", False, T0), (2, "200", True, T0), (3, "400", True, T0.replace(microsecond=0)),
                   (4, "300", True, T0.replace(microsecond=0))]
