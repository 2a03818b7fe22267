"""The alert timer as it ran: tables as they stood at each tick, from validity intervals.

Ticks are counted from 0. What a batch of messages or requests changes holds from the first tick at or
after its arrival. A sensor's latest reading counts for the type and name that the sensor has at the tick,
so each (reading, type, name) holds from one tick to another. Intervals that start and end alike are reduced
to their latest reading. To find the latest reading of a type at every tick, each interval is cut into blocks
of 1, 2, 4, ... ticks, at most two of each size. A tick then lies in one block of each size, so no interval
is written out tick by tick, however long the history is.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import number_from_text
from gaugeflow.functions.times import MICROS, epoch_micros, from_epoch_seconds, to_second
from gaugeflow.operators import alerts as A
from gaugeflow.operators import ingest as I
from gaugeflow.operators import rules as R
from gaugeflow.operators.state import ALERT_TYPES


class Timer(NamedTuple):
    """Ticks every ``interval`` seconds: ``count`` of them, the first at ``start`` (seconds since 1970)."""

    start: int
    count: int
    interval: int

    def first_after(self, time: Column) -> Column:
        """The number of the first tick at or after a time; 0 for times before the first tick."""
        seconds = F.ceil(epoch_micros(time) / F.lit(self.interval * MICROS)) * self.interval
        return F.greatest(F.lit(0), ((seconds - self.start) / self.interval).cast("int"))

    def time(self, tick: Column) -> Column:
        return from_epoch_seconds(tick.cast("long") * self.interval + self.start)

    def ticks(self, spark: SparkSession) -> DataFrame:
        return spark.range(self.count).select(F.col("id").cast("int").alias("tick"))


def timer_over(rows: DataFrame, time: str, interval: int = A.TICK_SECONDS) -> Timer:
    """The ticks from the first at or after the least time to the first at or after the greatest; none without rows."""
    tick = F.ceil(epoch_micros(F.col(time)) / F.lit(interval * MICROS)).cast("long")
    first, last = rows.agg(F.min(tick), F.max(tick)).first()
    return Timer(0, 0, interval) if first is None else Timer(first * interval, last - first + 1, interval)


def _blocks(start: Column, end: Column, levels: int) -> Column:
    """The ticks from start to end (exclusive) as blocks (level, place) of 2^level ticks."""

    def at(level: Column) -> Column:
        size = F.pow(F.lit(2.0), level)
        low, high = F.ceil(start / size).cast("int"), F.floor(end / size).cast("int")
        odd = [F.when((low < high) & (edge % 2 == 1), F.struct(level.alias("level"), place.alias("place"))) for edge, place in ((low, low), (high, high - 1))]
        return F.array_compact(F.array(*odd))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), at))


def latest_at_ticks(stored_readings: DataFrame, sensors: DataFrame, decoded: DataFrame, timer: Timer) -> DataFrame:
    """(tick, type_id, sensor_name, value): the latest reading of each alert type at each tick.

    Stored readings and sensors are there from the first tick on, decoded messages from the first tick at or
    after their arrival.
    """
    # The full arrival time decides from which tick a message counts; its second is what is stored.
    timed = decoded.withColumn("arrival", F.col("received_at"))
    read = F.struct(to_second(F.col("created_at")).alias("created_at"), "id", "value")
    new = I.readings(timed).select("sensor_id", timer.first_after(F.col("created_at")).alias("tick"), read.alias("reading"))
    read_events = stored_readings.select("sensor_id", F.lit(0).alias("tick"), read.alias("reading")).unionByName(new)
    known = F.struct(F.lit(-1).cast("long").alias("seq"), F.lit(0).alias("pos"), "type_id", "name")
    named = sensors.select(F.col("id").alias("sensor_id"), F.lit(0).alias("tick"), known.alias("known"))
    announced = I.announced_devices(timed).select("sensor_id", timer.first_after(F.col("arrival")).alias("tick"), F.struct("seq", "pos", "type_id", "name").alias("known"))

    # One row per sensor and tick at which something changes: at most as many as there are ticks.
    events = (
        read_events.groupBy("sensor_id", "tick").agg(F.max("reading").alias("reading"))
        .unionByName(named.unionByName(announced).groupBy("sensor_id", "tick").agg(F.max("known").alias("known")), allowMissingColumns=True)
        .groupBy("sensor_id", "tick").agg(F.max("reading").alias("reading"), F.max("known").alias("known"))
    )
    by_tick = Window.partitionBy("sensor_id").orderBy("tick")
    so_far = by_tick.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = events.select("sensor_id", "tick", F.max("reading").over(so_far).alias("reading"), F.max("known").over(so_far).alias("known"))
    identity = F.struct("known.type_id", "known.name")
    changed = states.withColumn("changed", ~identity.eqNullSafe(F.lag(identity).over(by_tick)))
    # A later reading of the same sensor outranks an earlier one, so only a new type or name ends an interval.
    until = F.min(F.when(F.col("changed"), F.col("tick"))).over(by_tick.rowsBetween(1, Window.unboundedFollowing))
    intervals = changed.withColumn("until", F.coalesce(until, F.lit(timer.count))).where(F.col("known.type_id").isin(*ALERT_TYPES) & F.col("reading").isNotNull())
    latest = F.max(F.struct("reading.created_at", "reading.id", "reading.value", "known.name")).alias("latest")
    whole = intervals.groupBy(F.col("known.type_id").alias("type_id"), "tick", "until").agg(latest)

    levels = timer.count.bit_length()
    blocks = whole.select("type_id", "latest", F.explode(_blocks(F.col("tick"), F.col("until"), levels)).alias("b")).groupBy("type_id", "b").agg(F.max("latest").alias("latest"))
    place = F.transform(F.sequence(F.lit(0), F.lit(levels)), lambda level: F.struct(level.alias("level"), F.floor(F.col("tick") / F.pow(F.lit(2.0), level)).cast("int").alias("place")))
    found = timer.ticks(decoded.sparkSession).select("tick", F.explode(place).alias("b")).join(blocks, "b").groupBy("tick", "type_id").agg(F.max("latest").alias("latest"))
    return found.select("tick", "type_id", F.col("latest.name").alias("sensor_name"), F.col("latest.value").alias("value"))


def _running(timer: Timer, changes: DataFrame, value: Column) -> DataFrame:
    """``value``, an aggregate over all changes up to each tick, with one row per tick.

    ``changes`` has at most one row per tick, so the ordered pass over the ticks is short.
    """
    so_far = Window.partitionBy(F.lit(0)).orderBy("tick").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return timer.ticks(changes.sparkSession).join(changes, "tick", "left").select("tick", value.over(so_far).alias("value"))


def rules_over_time(rules: DataFrame, creates: DataFrame, deletes: DataFrame, labels: DataFrame) -> DataFrame:
    """Every stored or requested rule with the commands between which it exists: from_seq (inclusive), until_seq.

    Stored rules have no from_seq, and rules that are never deleted no until_seq.
    """
    created = R.new_rules(R.validate_rule_requests(creates, labels), rules)
    every = rules.select(*R.RULE_COLUMNS, F.lit(None).cast("long").alias("from_seq")).unionByName(created.select(*R.RULE_COLUMNS, F.col("_request_seq").alias("from_seq")))
    gone = R.parse_delete_requests(deletes).where("rule_id_value is not null").select(F.col("rule_id_value").alias("id"), "seq")
    later = every.select("id", "from_seq").join(gone, "id").where("from_seq is null or seq > from_seq").groupBy("id").agg(F.min("seq").alias("until_seq"))
    return every.join(later, "id", "left")


def live_alerts(timer: Timer, latest: DataFrame, rules: DataFrame, labels: DataFrame, creates: DataFrame, deletes: DataFrame,
                subscribers: DataFrame, starts: DataFrame) -> DataFrame:
    """(tick, rule_id, type_id, value, recipients): the rules that fire at each tick, as they stood then.

    The commands applied by a tick are those up to the last rule request made by then.
    """
    seen = creates.groupBy(timer.first_after(F.col("requested_at")).alias("tick")).agg(F.max("seq").alias("seq"))
    applied = _running(timer, seen, F.max("seq")).withColumnRenamed("value", "applied")
    new_codes = starts.where("code is not null").join(subscribers.select("code"), "code", "left_anti").groupBy("code").agg(F.min("requested_at").alias("at"))
    joined = new_codes.groupBy(timer.first_after(F.col("at")).alias("tick")).agg(F.count(F.lit(1)).alias("codes"))
    before = A.active_subscribers(subscribers).select(F.count(F.lit(1))).scalar()
    recipients = _running(timer, joined, F.sum("codes")).select("tick", (F.coalesce("value", F.lit(0)) + before).cast("long").alias("recipients"))

    every = rules_over_time(rules, creates, deletes, labels)
    labelled = A.labelled_rules(every, labels).join(every.select(F.col("id").alias("rule_id"), "from_seq", "until_seq"), "rule_id").where("label is not null")
    asked = A.candidates(latest, keys=("tick",)).join(applied, "tick")
    there = (F.col("from_seq").isNull() | (F.col("from_seq") <= F.col("applied"))) & (F.col("until_seq").isNull() | F.col("applied").isNull() | (F.col("until_seq") > F.col("applied")))
    fires = F.coalesce(A.met(F.col("condition"), F.col("value"), number_from_text(F.col("threshold"))), F.lit(False))
    fired = asked.join(labelled, asked.name_key == labelled.label).where(F.coalesce(there, F.lit(False)) & fires)
    return fired.join(recipients, "tick").select(timer.time(F.col("tick")).alias("tick"), "rule_id", "type_id", "value", "recipients")
