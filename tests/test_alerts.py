"""Rule evaluation cases on invented readings, sensors, rules and subscribers."""

import datetime as dt

from gaugeflow.operators import alerts as A
from gaugeflow.operators import state as S
from gaugeflow.sources.schemas import READINGS, RULES, SENSOR_LABELS, SENSORS, SUBSCRIBERS

T0 = dt.datetime(2026, 2, 1, 9, 5, 0)


def _setup(spark, readings, sensors, rules_rows):
    rd = spark.createDataFrame(readings, READINGS)
    se = spark.createDataFrame(sensors, SENSORS)
    ru = spark.createDataFrame([(i, sid, None, c, v, T0, T0) for i, sid, c, v in rules_rows], RULES)
    la = spark.createDataFrame([("s-t", "TEMPERATURA"), ("s-h", "UMIDADE"), ("s-w", "VENTO"), ("s-x", "OUTRO")], SENSOR_LABELS)
    return rd, se, ru, la


SENSORS_ROWS = [("s-t", "g", 1, "Temperatura", None, T0, T0), ("s-h", "g", 2, "Umidade", None, T0, T0),
                ("s-t2", "g", 1, "Temp. Ar", None, T0, T0), ("s-w", "g", 6, "Vento", None, T0, T0)]


def test_only_equal_fires_on_equal_value(spark):
    rd, se, ru, la = _setup(spark, [(1, "s-t", 23.0, T0, T0)], SENSORS_ROWS,
                            [(1, "s-t", "IGUAL", "23"), (2, "s-t", "MENOR_QUE", "23"), (3, "s-t", "MAIOR_QUE", "23"),
                             (4, "s-t", "IGUAL", " 23.0 "), (5, "s-t", "IGUAL", "23,0")])
    fired = sorted(r.rule_id for r in A.fired_rules(ru, la, S.latest_per_type(rd, se)).collect())
    assert fired == [1, 4]


def test_other_named_sensor_reporting_last_silences_rule(spark):
    rows = [(1, "s-t", 40.0, T0, T0), (2, "s-t2", 10.0, T0, T0 + dt.timedelta(seconds=1))]
    rd, se, ru, la = _setup(spark, rows, SENSORS_ROWS, [(1, "s-t", "MAIOR_QUE", "30")])
    trace = A.rule_evaluation_trace(ru, la, S.latest_per_type(rd, se)).first()
    assert trace.outcome == "no_candidate"


def test_null_latest_missing_type_and_unlabelled(spark):
    rows = [(1, "s-t", 40.0, T0, T0), (2, "s-t", None, T0, T0 + dt.timedelta(seconds=5)), (3, "s-h", 50.0, T0, T0)]
    rd, se, ru, la = _setup(spark, rows, SENSORS_ROWS,
                            [(1, "s-t", "MAIOR_QUE", "30"), (2, "s-w", "MAIOR_QUE", "1"), (3, "s-q", "IGUAL", "1"),
                             (4, "s-h", "MAIOR_QUE", "30"), (5, "s-h", "ACIMA", "30"), (6, "s-h", "MAIOR_QUE", "abc")])
    got = {r.rule_id: r.outcome for r in A.rule_evaluation_trace(ru, la, S.latest_per_type(rd, se)).collect()}
    assert got == {1: "null_value", 2: "no_candidate", 3: "no_label", 4: "fired", 5: "bad_condition", 6: "bad_threshold"}


def test_ties_and_late_arrivals(spark):
    rows = [(5, "s-t", 20.0, T0, T0), (6, "s-t", 30.0, T0, T0), (7, "s-t", 10.0, T0 - dt.timedelta(days=3), T0 - dt.timedelta(seconds=1))]
    rd, se, _, _ = _setup(spark, rows, SENSORS_ROWS, [])
    lt = {r.type_id: r.reading_id for r in S.latest_per_type(rd, se).collect()}
    assert lt[1] == 6


def test_notification_texts_and_fan_out(spark):
    rd, se, ru, la = _setup(spark, [(1, "s-t", 31.0, T0, T0), (2, "s-w", 7.25, T0, T0)], SENSORS_ROWS,
                            [(1, "s-t", "MAIOR_QUE", "30"), (2, "s-w", "IGUAL", "7.25"), (3, "s-w", "MENOR_QUE", "8")])
    # Invented chat codes; one code appears on two active rows, one subscriber is inactive.
    su = spark.createDataFrame([(1, "111", True, T0), (2, "222", False, T0), (3, "111", True, T0), (4, "333", None, T0)], SUBSCRIBERS)
    notes = A.notifications(A.fired_rules(ru, la, S.latest_per_type(rd, se)), su).collect()
    assert len(notes) == 6
    msgs = {r.rule_id: r.message for r in notes}
    assert msgs[1] == "Alerta acionado!\n\nTemperatura está acima dos 30°C.\nTemperatura no momento é de 31.0°C."
    assert msgs[2] == "Alerta acionado!\n\nVento está igual a 7.25 km/h."
    assert msgs[3] == "Alerta acionado!\n\nVento está abaixo dos 8 km/h.\nVento no momento é de 7.25 km/h."


def test_conditions_snapshot_always_one_row(spark):
    rd, se, _, _ = _setup(spark, [(1, "s-h", 55.5, T0, T0)], SENSORS_ROWS, [])
    r = S.current_conditions(rd, se).collect()
    assert len(r) == 1 and r[0].humidity == 55.5 and r[0].temperature is None and r[0].message is None
    rd2, se2, _, _ = _setup(spark, [(1, "s-h", 55.5, T0, T0), (2, "s-t", 23.0, T0, T0), (3, "s-w", 0.5, T0, T0)], SENSORS_ROWS, [])
    r2 = S.current_conditions(rd2, se2).first()
    assert r2.message == "01-02-2026 às 09:05\n\nTemperatura: 23.0°C\nUmidade: 55.5%\nVento: 0.5 km/h"


def test_replay_reading_on_tick_counts_and_values_carry(spark):
    t = dt.datetime(2026, 2, 1, 10, 0, 0)
    rows = [(1, "s-t", 40.0, t, t), (2, "s-t", 10.0, t, t + dt.timedelta(minutes=25))]
    rd, se, ru, la = _setup(spark, rows, SENSORS_ROWS, [(1, "s-t", "MAIOR_QUE", "30")])
    states = A.tick_states(rd, se)
    ticks = sorted((r.tick, r.value) for r in states.collect())
    assert ticks == [(t, 40.0), (t + dt.timedelta(minutes=10), 40.0), (t + dt.timedelta(minutes=20), 40.0),
                     (t + dt.timedelta(minutes=30), 10.0)]
    fired = sorted(r.tick for r in A.replay_fired(states, ru, la).collect())
    assert fired == [t, t + dt.timedelta(minutes=10), t + dt.timedelta(minutes=20)]
    ep = A.episodes(A.replay_fired(states, ru, la)).collect()
    assert [(r.start_tick, r.end_tick, r.ticks) for r in ep] == [(t, t + dt.timedelta(minutes=20), 3)]


def _greedy_cooldown(fired, cooldown_ticks):
    """Plain-Python cool-down: walk each rule's fired ticks in order, alerting when allowed."""
    per = {}
    for rule_id, tick in fired:
        per.setdefault(rule_id, []).append(tick)
    out = {}
    for rule_id, ticks in per.items():
        last, sent = None, 0
        for t in sorted(ticks):
            if last is None or (t - last) / dt.timedelta(seconds=600) >= cooldown_ticks:
                last, sent = t, sent + 1
        out[rule_id] = (len(ticks), sent)
    return out


def test_cooldown_on_built_ticks(spark):
    t0 = dt.datetime(2026, 3, 1)

    def tick(i):
        return t0 + dt.timedelta(seconds=600 * i)

    fired = (
        [(1, tick(i)) for i in range(0, 14)]                                 # one long run
        + [(2, tick(i)) for i in (0, 2, 4, 6, 8, 10)]                        # flapping every other tick
        + [(3, tick(i)) for i in (0, 1, 7, 8, 9, 10, 11, 12, 13)]            # gap of exactly k ticks
        + [(4, tick(i)) for i in (0, 1, 2, 3, 4, 5, 6, 11)]                  # gap of k - 1 ticks after the run
        + [(5, tick(3))]                                                     # a single tick
    )
    df = spark.createDataFrame(fired, "rule_id long, tick timestamp_ntz")
    got = {r.rule_id: (r.ticks_fired, r.alerts_sent) for r in A.cooldown_summary(df, 3600).collect()}
    assert got == _greedy_cooldown(fired, 6)
    assert got[1] == (14, 3) and got[2] == (6, 2) and got[3] == (9, 3)


def test_cooldown_matches_greedy_on_replayed_history(spark, data_dir):
    from gaugeflow.plans import alerting

    for folder in ("odd", "sf0.001"):
        root = f"{data_dir}/{folder}"
        fired = [(r.rule_id, r.tick) for r in alerting.alert_replay(spark, root).select("rule_id", "tick").collect()]
        got = {r.rule_id: (r.ticks_fired, r.alerts_sent) for r in alerting.rule_cooldown_replay(spark, root).collect()}
        assert got == _greedy_cooldown(fired, 6)
        # A cool-down of one tick lets every firing through.
        one = {r.rule_id: (r.ticks_fired, r.alerts_sent) for r in A.cooldown_summary(
            alerting.alert_replay(spark, root), 600).collect()}
        assert all(t == s for t, s in one.values())
