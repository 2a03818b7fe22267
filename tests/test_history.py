import datetime as dt
import random

import pytest
from alert_model import live_alerts
from compare import diff, rows_of_spark
from pyspark.sql import functions as F

from gaugeflow.operators import alerts as A
from gaugeflow.plans import alerting, jobs
from gaugeflow.sources.schemas import RULES
from gaugeflow.sources.store import TableStore
from gaugeflow.sources.tables import read_table

TABLES = ("raw_messages", "readings", "sensors", "sensor_labels", "alert_rules", "subscribers", "rule_requests", "delete_requests", "subscriber_requests")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_live_alerts_as_lived_tick_by_tick(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    expected = list(live_alerts({t: read_table(spark, root, t).collect() for t in TABLES}))
    found = rows_of_spark(alerting.live_alert_history(spark, root))
    assert len(found) == len(expected) > 0 and diff(found, expected) == ([], [])


def test_history_in_parts_as_one_replay(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    one, more = (rows_of_spark(alerting.daily_alert_history(spark, root, runs=n)) for n in (1, 3))
    assert one and diff(one, more) == ([], [])
    # Stored readings only: as the replay of the whole history, also after the last days ran again.
    rd, se, la, ru = (read_table(spark, root, t) for t in ("readings", "sensors", "sensor_labels", "alert_rules"))
    store = TableStore(spark, str(tmp_path))
    store.write_fact("readings", rd, 0, "created_at")
    for first, end in (("2026-01-30", "2026-02-07"), ("2026-02-07", "2026-02-15"), ("2026-02-15", "2026-03-01"), ("2026-02-15", "2026-03-01")):
        jobs.extend_alert_history(store, se, ru, la, first, end)
    whole = A.daily_fires(A.replay_fired(A.tick_states(rd, se), ru, la))
    assert diff(rows_of_spark(jobs.alert_history(store)), rows_of_spark(whole)) == ([], [])
    plan = store.read_fact_days("readings", "2026-02-15", "2026-03-01")._jdf.queryExecution().executedPlan().toString()
    assert "arrival_date" in plan.split("PartitionFilters: ")[1].split("]")[0]
    with pytest.raises(ValueError):
        jobs.extend_alert_history(store, se, ru, la, "2026-03-05", "2026-03-06")


def test_places_among_thresholds_as_pairs(spark):
    """Many equal values and thresholds; one label has no rule and one no reading."""
    rng = random.Random(6)
    start, names = dt.datetime(2026, 2, 1), ["Temperatura", "Umidade", "Vento"]
    states = [(start + dt.timedelta(minutes=10 * k), (1, 2, 6)[j], k, names[j], rng.choice([None, -0.0, 1.0, 2.0, 2.5, 3.0])) for k in range(300) for j in range(3)]
    rules = [(k, rng.choice("thx"), None, rng.choice(["IGUAL", "MENOR_QUE", "MAIOR_QUE", "ACIMA", None]), rng.choice(["0", "-0", "1", "2", "2.5", "9", "x", None]), start, start) for k in range(400)]
    st = spark.createDataFrame(states, "tick timestamp_ntz, type_id int, reading_id long, sensor_name string, value double")
    ru, la = spark.createDataFrame(rules, RULES), spark.createDataFrame([("t", "TEMPERATURA"), ("h", "UMIDADE"), ("x", "OUTRO")], "sensor_id string, label string")
    pairs = A.replay_fired(st, ru, la)
    per_rule = pairs.groupBy("rule_id").agg(F.count("tick"), F.min("tick"), F.max("tick"))
    assert diff(rows_of_spark(A.fire_summary(st, ru, la)), rows_of_spark(per_rule)) == ([], [])
    assert diff(rows_of_spark(A.fired_per_tick(st, ru, la)), rows_of_spark(pairs.groupBy("tick").count())) == ([], [])
