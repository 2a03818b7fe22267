"""Threshold rules against the latest readings: evaluation, explanation, fan-out and replay.

A rule's label is the label of its sensor id. Its candidate is the first of the alert types
(temperature 1, humidity 2, wind 6) whose latest reading comes from a sensor whose name,
upper-cased, equals the label; only that type is tested. ``IGUAL`` fires on equality,
``MENOR_QUE`` below and ``MAIOR_QUE`` above the threshold, the rule's value text read as a number.

The candidate side has at most one row per alert type, so it is broadcast explicitly; rules,
labels and subscribers are configuration tables whose join strategy adaptive execution picks from
their measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import number_from_text, shortest_decimal
from gaugeflow.functions.times import epoch_micros, from_epoch_seconds, tick_at_or_after, MICROS
from gaugeflow.operators.state import ALERT_TYPES, typed_sensors

CONDITIONS = ("IGUAL", "MENOR_QUE", "MAIOR_QUE")

# Display name and unit per alert type, as used in alert texts.
TYPE_TEXT = {1: ("Temperatura", "°C"), 2: ("Umidade", "%"), 6: ("Vento", " km/h")}

ALERT_HEADER = "Alerta acionado!"

TICK_SECONDS = 600


def active_subscribers(subscribers: DataFrame) -> DataFrame:
    """Subscribers that receive alerts; NULL ``active`` counts as inactive."""
    return subscribers.filter(F.coalesce(F.col("active"), F.lit(False))).select("id", "code")


def labelled_rules(rules: DataFrame, labels: DataFrame) -> DataFrame:
    lab = labels.select(F.col("sensor_id").alias("_lsid"), "label")
    r = rules.select(F.col("id").alias("rule_id"), "sensor_id", "condition", F.col("value").alias("threshold"))
    return r.join(lab, r.sensor_id == lab._lsid, "left").drop("_lsid")


def candidates(latest_type: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per upper-cased sensor name (and ``keys``), the first alert type whose latest reading has it."""
    lt = latest_type.filter(F.col("type_id").isin(*ALERT_TYPES) & F.col("sensor_name").isNotNull())
    agg = lt.groupBy(*keys, F.upper(F.col("sensor_name")).alias("name_key")).agg(
        F.min(F.struct("type_id", "value")).alias("_c")
    )
    return agg.select(*keys, "name_key", F.col("_c.type_id").alias("type_id"), F.col("_c.value").alias("value"))


def met(condition: Column, value: Column, threshold: Column) -> Column:
    return (
        F.when(condition == "IGUAL", value == threshold)
        .when(condition == "MENOR_QUE", value < threshold)
        .when(condition == "MAIOR_QUE", value > threshold)
        .otherwise(F.lit(False))
    )


def _outcome(has_label: Column, has_candidate: Column, condition: Column, threshold_num: Column,
             value: Column) -> Column:
    return (
        F.when(~has_label, F.lit("no_label"))
        .when(~has_candidate, F.lit("no_candidate"))
        .when(~F.coalesce(condition.isin(*CONDITIONS), F.lit(False)), F.lit("bad_condition"))
        .when(threshold_num.isNull(), F.lit("bad_threshold"))
        .when(value.isNull(), F.lit("null_value"))
        .when(~met(condition, value, threshold_num), F.lit("not_met"))
        .otherwise(F.lit("fired"))
    )


def evaluate(rules: DataFrame, labels: DataFrame, latest_type: DataFrame) -> DataFrame:
    """Every rule with its label, candidate type and value, and the first outcome that applies."""
    cand = candidates(latest_type)
    lr = labelled_rules(rules, labels)
    j = lr.join(F.broadcast(cand), lr.label == cand.name_key, "left")
    thr = number_from_text(F.col("threshold"))
    outcome = _outcome(F.col("label").isNotNull(), F.col("name_key").isNotNull(), F.col("condition"), thr,
                       F.col("value"))
    return j.select("rule_id", "sensor_id", "label", "type_id", "condition", "threshold", "value",
                    outcome.alias("outcome"))


def rule_evaluation_trace(rules: DataFrame, labels: DataFrame, latest_type: DataFrame) -> DataFrame:
    ev = evaluate(rules, labels, latest_type)
    hidden = F.col("outcome").isin("no_label", "no_candidate")
    return ev.select(
        "rule_id", "outcome",
        F.when(~hidden, F.col("type_id")).alias("type_id"),
        F.when(~hidden, F.col("value")).alias("value"),
    )


def fired_rules(rules: DataFrame, labels: DataFrame, latest_type: DataFrame) -> DataFrame:
    return evaluate(rules, labels, latest_type).filter(F.col("outcome") == "fired").select(
        "rule_id", "sensor_id", "label", "type_id", "condition", "threshold", "value"
    )


def dead_rules(rules: DataFrame, labels: DataFrame) -> DataFrame:
    """Rules that can never fire: no label, an unknown condition, or an unreadable threshold."""
    lr = labelled_rules(rules, labels)
    reason = (
        F.when(F.col("label").isNull(), F.lit("no_label"))
        .when(~F.coalesce(F.col("condition").isin(*CONDITIONS), F.lit(False)), F.lit("bad_condition"))
        .when(number_from_text(F.col("threshold")).isNull(), F.lit("bad_threshold"))
    )
    return lr.select("rule_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def _type_text(type_id: Column, idx: int) -> Column:
    expr = None
    for k, parts in TYPE_TEXT.items():
        expr = (F.when(type_id == k, F.lit(parts[idx])) if expr is None else expr.when(type_id == k, F.lit(parts[idx])))
    return expr


def alert_message(type_id: Column, condition: Column, threshold: Column, value: Column) -> Column:
    """The alert text for a fired rule."""
    name = _type_text(type_id, 0)
    unit = _type_text(type_id, 1)
    head = F.concat(F.lit(ALERT_HEADER), F.lit("\n\n"))
    equal = F.concat(head, name, F.lit(" está igual a "), threshold, unit, F.lit("."))
    phrase = F.when(condition == "MENOR_QUE", F.lit(" está abaixo dos ")).otherwise(F.lit(" está acima dos "))
    bound = F.concat(head, name, phrase, threshold, unit, F.lit("."), F.lit("\n"),
                     name, F.lit(" no momento é de "), shortest_decimal(value), unit, F.lit("."))
    return F.when(condition == "IGUAL", equal).otherwise(bound)


def notifications(fired: DataFrame, subscribers: DataFrame) -> DataFrame:
    """(rule_id, code, message) of every fired rule for every active subscriber row."""
    return addressed_alerts(fired, subscribers).select("rule_id", "code", "message")


def addressed_alerts(fired: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Every fired rule addressed to every active subscriber row, with its text, and its tick if it has one.

    The result is by definition the product of the two sets (each alert goes to each
    subscriber). No side is forced into a broadcast: the planner ships whichever side its measured
    size allows (normally the fired side, at most one row per rule) to the other's partitions, and
    falls back to a partitioned cartesian product when neither is small.
    """
    ticks = ["tick"] if "tick" in fired.columns else []
    msgs = fired.select(*ticks, "rule_id", alert_message(F.col("type_id"), F.col("condition"), F.col("threshold"),
                                                 F.col("value")).alias("message"))
    subs = active_subscribers(subscribers).select(F.col("id").alias("subscriber_id"), "code")
    return subs.crossJoin(msgs).select(*ticks, "rule_id", "subscriber_id", "code", "message")


# ---------------------------------------------------------------------------------------------
# Replay of the alert timer over history
# ---------------------------------------------------------------------------------------------

def tick_states(readings: DataFrame, sensors: DataFrame, interval: int = TICK_SECONDS, start: int | None = None) -> DataFrame:
    """For every tick of the history and alert type with a reading by then, that type's latest reading.

    Ticks are whole multiples of ``interval`` seconds since the epoch, from the first at or after
    the least typed arrival to the first at or after the greatest. Readings are first reduced to
    one latest row per (sensor, tick bucket), where a bucket is the first tick at or after the
    arrival; these rows join the catalog and are reduced per (type, bucket). Each bucket's row then holds for its tick and every tick before the type's next
    bucket. The window that finds the next bucket runs on these reduced rows, whose number is
    bounded by the ticks in the history, never on raw readings. With ``start`` (seconds since the epoch)
    ticks before it are left out, so a replay can go on from the latest readings of an earlier one.

    Columns: tick, type_id, reading_id, sensor_name, value.
    """
    step = interval * MICROS
    bucket = (F.ceil(epoch_micros(F.col("created_at")) / F.lit(step)) * F.lit(interval)).cast("long")
    own = readings.groupBy("sensor_id", bucket.alias("bucket")).agg(F.max(F.struct("created_at", "id", "value")).alias("_o"))
    types = typed_sensors(sensors).filter(F.col("type_id").isin(*ALERT_TYPES)).select("sensor_id", "type_id", "sensor_name")
    per = own.join(types, "sensor_id").groupBy("type_id", "bucket").agg(
        F.max(F.struct("_o.created_at", "_o.id", "_o.value", "sensor_name")).alias("_l")
    )
    # The last tick overall, as a scalar subquery over the same summary. It reads every column of
    # the summary, so its plan matches the main branch's and the shuffle is shared rather than the
    # readings being scanned twice.
    last = per.agg(F.max(F.struct("bucket", "type_id", "_l"))["bucket"]).scalar()
    nxt = F.lead("bucket").over(Window.partitionBy("type_id").orderBy("bucket"))
    until = F.coalesce(nxt - F.lit(interval), last)
    spans = per.select("type_id", "bucket", until.alias("until"), "_l")
    if start is not None:
        spans = spans.filter(F.col("until") >= start).withColumn("bucket", F.greatest(F.col("bucket"), F.lit(start)))
    return spans.select(
        F.explode(F.sequence(F.col("bucket"), F.col("until"), F.lit(interval).cast("long"))).alias("_tick_s"),
        "type_id",
        F.col("_l.id").alias("reading_id"),
        F.col("_l.sensor_name").alias("sensor_name"),
        F.col("_l.value").alias("value"),
    ).select(from_epoch_seconds(F.col("_tick_s")).alias("tick"), "type_id", "reading_id", "sensor_name", "value")


def replay_fired(states: DataFrame, rules: DataFrame, labels: DataFrame) -> DataFrame:
    """Rules that fire at each tick, judged as now with today's catalog, labels and rules."""
    cand = candidates(states, keys=("tick",))
    lr = labelled_rules(rules, labels).filter(F.col("label").isNotNull())
    thr = number_from_text(F.col("threshold"))
    j = cand.join(lr, cand.name_key == lr.label, "inner")
    fired = j.filter(F.col("value").isNotNull() & F.coalesce(met(F.col("condition"), F.col("value"), thr),
                                                              F.lit(False)))
    return fired.select("tick", "rule_id", "type_id", "condition", "value", "threshold")


def conditions_by_tick(states: DataFrame) -> DataFrame:
    def pick(k: int):
        return F.max(F.when(F.col("type_id") == k, F.struct(F.lit(1).alias("_"), F.col("value").alias("v"))))["v"]

    return states.groupBy("tick").agg(pick(1).alias("temperature"), pick(2).alias("humidity"), pick(6).alias("wind"))


def _comparable_rules(rules: DataFrame, labels: DataFrame) -> DataFrame:
    """(label, value, rule_id, condition) of the rules that can fire; ``value`` is the threshold."""
    threshold = number_from_text(F.col("threshold")) + F.lit(0.0)  # no negative zero
    found = labelled_rules(rules, labels).select("label", threshold.alias("value"), "rule_id", "condition")
    return found.filter(F.col("label").isNotNull() & F.col("value").isNotNull() & F.col("condition").isin(*CONDITIONS))


def _beside(of_a_side: Column) -> tuple[Window, Window, Window]:
    """Windows over a label's rows: those with a smaller, an equal and a greater value.

    Rows ``of_a_side`` come before others with their value, so the others are not yet in their windows.
    """
    side = Window.partitionBy("label")
    before = (Window.unboundedPreceding, Window.currentRow)
    return (side.orderBy("value", of_a_side.desc()).rowsBetween(*before), Window.partitionBy("label", "value"),
            side.orderBy(F.desc("value"), of_a_side.desc()).rowsBetween(*before))


def fire_summary(states: DataFrame, rules: DataFrame, labels: DataFrame) -> DataFrame:
    """Per rule that ever fires: ticks_fired, first_tick, last_tick.

    Ticks are summed up by the value tested. Values and thresholds are then put in one order per label, so
    what lies below or above a threshold follows from its place, and no tick is paired with a rule.
    """
    seen = candidates(states, keys=("tick",)).filter("value is not null").groupBy(F.col("name_key").alias("label"), "value").agg(
        F.count(F.lit(1)).alias("ticks"), F.min("tick").alias("first"), F.max("tick").alias("last"))
    both = _comparable_rules(rules, labels).unionByName(seen, allowMissingColumns=True)
    below, equal, above = (F.struct(F.sum("ticks").over(w).alias("ticks"), F.min("first").over(w).alias("first"), F.max("last").over(w).alias("last"))
                           for w in _beside(F.col("rule_id").isNotNull()))
    met = F.when(F.col("condition") == "MENOR_QUE", below).when(F.col("condition") == "MAIOR_QUE", above).otherwise(equal)
    return both.select("rule_id", met.alias("met")).filter("rule_id is not null and met.ticks > 0").select(
        "rule_id", F.col("met.ticks").alias("ticks_fired"), F.col("met.first").alias("first_tick"), F.col("met.last").alias("last_tick"))


def fired_per_tick(states: DataFrame, rules: DataFrame, labels: DataFrame) -> DataFrame:
    """(tick, fired): how many rules fire at each tick at which one does, from the places of values among thresholds."""
    cand = candidates(states, keys=("tick",)).filter("value is not null").select("tick", F.col("name_key").alias("label"), "value")
    counted = _comparable_rules(rules, labels).groupBy("label", "value").agg(*[F.count_if(F.col("condition") == c).alias(c) for c in CONDITIONS])
    both = cand.select("label", "value", F.lit(True).alias("tested")).distinct().unionByName(counted, allowMissingColumns=True)
    below, equal, above = _beside(F.col("tested").isNotNull())
    # A value fires the rules above a smaller threshold, below a greater one, or equal to it.
    met = sum(F.coalesce(F.sum(c).over(w), F.lit(0)) for c, w in (("MAIOR_QUE", below), ("IGUAL", equal), ("MENOR_QUE", above)))
    fired = both.withColumn("fired", met).filter("tested and fired > 0").select("label", "value", "fired")
    return cand.join(fired, ["label", "value"]).groupBy("tick").agg(F.sum("fired").alias("fired"))


def outbox_volume(states: DataFrame, per_tick: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Alerts and notifications the timer would send at every tick, zero ticks included, from ``fired_per_tick``."""
    ticks = states.select("tick").distinct()
    active = active_subscribers(subscribers).select(F.count(F.lit(1))).scalar()
    return ticks.join(per_tick, "tick", "left").select(
        "tick",
        F.coalesce(F.col("fired"), F.lit(0)).cast("long").alias("fired"),
        (F.coalesce(F.col("fired"), F.lit(0)) * active).cast("long").alias("notifications"),
    )


def daily_fires(fired: DataFrame) -> DataFrame:
    """Per day and rule that fires on it; a tick at midnight belongs to the day that begins."""
    return fired.groupBy(F.to_date("tick").alias("day"), "rule_id").agg(
        F.count(F.lit(1)).alias("ticks_fired"), F.min("tick").alias("first_tick"), F.max("tick").alias("last_tick"))


def episodes(fired: DataFrame, interval: int = TICK_SECONDS) -> DataFrame:
    """Maximal runs of consecutive ticks per rule (gaps and islands over the rule's ticks)."""
    t = F.floor(epoch_micros(F.col("tick")) / F.lit(interval * MICROS))
    rn = F.row_number().over(Window.partitionBy("rule_id").orderBy("tick"))
    runs = fired.select("rule_id", "tick", (t - rn).alias("_island"))
    return runs.groupBy("rule_id", "_island").agg(
        F.min("tick").alias("start_tick"), F.max("tick").alias("end_tick"), F.count(F.lit(1)).alias("ticks")
    ).drop("_island")


def flapping_rules(runs: DataFrame, short_ticks: int = 3, least_episodes: int = 10) -> DataFrame:
    """Rules with many episodes, more than half of them short: their threshold lies in the sensor's noise."""
    per = runs.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("episodes"), F.count_if(F.col("ticks") <= short_ticks).alias("short_episodes"),
        F.sum("ticks").cast("long").alias("ticks_fired"))
    return per.filter((F.col("episodes") >= least_episodes) & (F.col("short_episodes") * 2 > F.col("episodes")))


def cooldown_summary(fired: DataFrame, cooldown_seconds: int = 3600, interval: int = TICK_SECONDS) -> DataFrame:
    """Per rule, the ticks it fired at and the alerts it would send with a minimum quiet period.

    With a cool-down, a rule that fires at a tick alerts only if its previous alert was at least
    ``cooldown_seconds`` earlier. Inside a run of consecutive ticks the alerts fall every ``k``
    ticks from the run's first allowed tick (``k`` = cool-down in ticks), so each run is settled
    in closed form from the tick of the alert before it. Only runs that start less than ``k``
    ticks after the previous run ends depend on it; the rule's runs are cut into independent
    chains wherever that gap is ``k`` or more, and each chain folds its runs in order. A chain
    holds at most one entry per run, so its length is bounded by the ticks in the history.

    Columns: rule_id, ticks_fired, alerts_sent.
    """
    k = max(1, -(-cooldown_seconds // interval))
    runs = episodes(fired, interval).select(
        "rule_id", "ticks",
        F.floor(epoch_micros(F.col("start_tick")) / F.lit(interval * MICROS)).alias("s"),
        F.floor(epoch_micros(F.col("end_tick")) / F.lit(interval * MICROS)).alias("e"))
    w = Window.partitionBy("rule_id").orderBy("s")
    fresh = F.coalesce(F.col("s") - F.lag("e").over(w) >= F.lit(k), F.lit(True))
    chained = runs.withColumn("_fresh", fresh.cast("int")).withColumn(
        "_chain", F.sum("_fresh").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    chains = chained.groupBy("rule_id", "_chain").agg(
        F.sum("ticks").alias("ticks"), F.sort_array(F.collect_list(F.struct("s", "e"))).alias("_runs"))

    def fold(acc, run):
        first = F.when(acc["last"].isNull(), run["s"]).otherwise(F.greatest(run["s"], acc["last"] + F.lit(k)))
        count = (F.floor((run["e"] - first) / F.lit(k)) + F.lit(1)).cast("long")
        sent = F.struct((first + (count - F.lit(1)) * F.lit(k)).cast("long").alias("last"),
                        (acc["sent"] + count).alias("sent"))
        return F.when(first <= run["e"], sent).otherwise(acc)

    start = F.struct(F.lit(None).cast("long").alias("last"), F.lit(0).cast("long").alias("sent"))
    per_chain = chains.select("rule_id", "ticks", F.aggregate("_runs", start, fold)["sent"].alias("sent"))
    return per_chain.groupBy("rule_id").agg(
        F.sum("ticks").cast("long").alias("ticks_fired"), F.sum("sent").cast("long").alias("alerts_sent"))


def alert_load_per_code(per_tick: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per active chat code, the notifications the replayed timer would have sent it, from ``fired_per_tick``.

    A code on ``m`` active rows receives every alert ``m`` times, so its load is ``m`` times the
    replayed alert volume; the product with subscribers is never materialised.
    """
    # One row of totals, used as a scalar subquery by every code row.
    totals = per_tick.select(F.struct(
        F.sum("fired").alias("total"), F.count(F.lit(1)).alias("ticks"),
        F.max(F.struct(F.col("fired"), (-epoch_micros(F.col("tick"))).alias("_neg"), F.col("tick"))).alias("peak"))
    ).scalar()
    codes = active_subscribers(subscribers).groupBy("code").agg(F.count(F.lit(1)).alias("_m"))
    return codes.select(
        "code",
        (F.col("_m") * F.coalesce(totals["total"], F.lit(0))).cast("long").alias("notifications"),
        totals["ticks"].cast("long").alias("ticks_alerted"),
        totals["peak"]["tick"].alias("peak_tick"),
        (F.col("_m") * F.coalesce(totals["peak"]["fired"], F.lit(0))).cast("long").alias("peak_notifications"))


def preview_requests(states: DataFrame, validated: DataFrame, labels: DataFrame) -> DataFrame:
    """How often each valid rule request would have fired, had it been a rule all along: ticks_fired and last_fired."""
    asked = validated.filter("status = 'ok'").select("seq", "sensor_id", "condition", "value")
    fired = fire_summary(states, asked.withColumnRenamed("seq", "id"), labels).select(F.col("rule_id").alias("seq"), "ticks_fired", F.col("last_tick").alias("last_fired"))
    return asked.join(fired, "seq", "left").select("seq", "sensor_id", "condition", "value", F.coalesce("ticks_fired", F.lit(0)).cast("long").alias("ticks_fired"), "last_fired")


def missed_alerts(readings: DataFrame, states: DataFrame, rules: DataFrame, labels: DataFrame) -> DataFrame:
    """Per rule whose own sensor passed the threshold: breaches, missed (no alert at the next tick) and last_missed.

    At a tick the timer tests one value per label, so whether a breach is missed follows from the threshold,
    the reading's value and the tested one. Readings are summed up by these two values before they meet the
    thresholds: how many rows a sensor has there depends on the range of its values, not on its history.
    """
    thresholds = rules.select(F.col("id").alias("rule_id"), "sensor_id", "condition", (number_from_text(F.col("value")) + F.lit(0.0)).alias("threshold"))
    thresholds = thresholds.filter(F.col("threshold").isNotNull() & F.col("condition").isin(*CONDITIONS))
    watched = readings.filter("value is not null").join(thresholds.select("sensor_id").distinct(), "sensor_id", "left_semi")
    tick = tick_at_or_after(F.col("created_at"), TICK_SECONDS)
    by_tick = watched.groupBy("sensor_id", tick.alias("tick"), "value").agg(F.count(F.lit(1)).alias("readings"), F.max("created_at").alias("last"))
    tested = candidates(states, keys=("tick",)).select("tick", F.col("name_key").alias("label"), F.col("value").alias("tested"))
    judged = by_tick.join(labels.select("sensor_id", "label"), "sensor_id", "left").join(tested, ["tick", "label"], "left")
    pairs = judged.groupBy("sensor_id", "value", "tested").agg(F.sum("readings").alias("readings"), F.max("last").alias("last"))
    key = ["sensor_id", "condition", "threshold"]
    alerted = F.coalesce(met(F.col("condition"), F.col("tested"), F.col("threshold")), F.lit(False))
    found = pairs.join(thresholds.select(*key).distinct(), "sensor_id").filter(met(F.col("condition"), F.col("value"), F.col("threshold"))).groupBy(*key).agg(
        F.sum("readings").alias("breaches"), F.sum(F.when(alerted, 0).otherwise(F.col("readings"))).alias("missed"), F.max(F.when(~alerted, F.col("last"))).alias("last_missed"))
    return thresholds.join(found, key).select("rule_id", "breaches", "missed", "last_missed")
