"""Bot commands applied continuously to the stored rules and subscribers.

Requests to create a rule, to delete one and to subscribe arrive as three streams. Each has its commands by
ascending ``seq``, which orders them across the streams too. Since a stream may lag behind, a command waits
until every stream has got past it; then all commands up to that point are applied in order. Rule ids are
given in that order, so the tables do not depend on how the streams were cut or which came first.

The commands that wait, how far each stream has got and how far commands are applied are stored with the
tables, in one version per micro-batch. A micro-batch that is repeated after a crash starts from the version
before its own, and a command that comes again is known by its ``seq``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.operators import rules as R
from gaugeflow.plans import jobs
from gaugeflow.sources.schemas import TABLES
from gaugeflow.sources.store import TableStore

REQUESTS = ("rule_requests", "delete_requests", "subscriber_requests")
#: Besides a stream's name, the greatest seq that is applied.
APPLIED = "applied"


def _apply(store: TableStore, new: DataFrame | None, labels: DataFrame, version: int) -> None:
    """Apply the commands that all streams have got past, or without new ones all that wait, and store ``version``."""
    marks = store.read_dim("command_marks", before=version)
    reached = {r["stream"]: r["seq"] for r in marks.collect()} if marks else {}
    waiting = store.read_dim("waiting_commands", before=version)
    if new is None:
        commands, limit = waiting, max(reached.values(), default=None)
    else:
        fresh = new.where(F.col("seq") > reached[APPLIED]) if APPLIED in reached else new
        fresh = fresh.dropDuplicates(["stream", "seq"])
        if waiting is not None:
            # Commands that wait stay; those that come again are left out.
            fresh = waiting.unionByName(fresh.join(waiting.select("stream", "seq"), ["stream", "seq"], "left_anti"))
        commands = store.stage(fresh, version)
        for r in commands.groupBy("stream").agg(F.max("seq").alias("seq")).collect():
            reached[r["stream"]] = max(reached.get(r["stream"], r["seq"]), r["seq"])
        limit = min(reached[name] for name in REQUESTS) if all(name in reached for name in REQUESTS) else None

    ready = commands.where(F.lit(False) if limit is None else F.col("seq") <= limit)
    creates, deletes, starts = (ready.where(F.col("stream") == name).select(*TABLES[name].fieldNames()) for name in REQUESTS)
    jobs.rule_commands(store, creates, deletes, labels, version)
    store.write_dim("subscribers", R.register_subscribers(starts, store.read_dim("subscribers", before=version)), version)
    store.write_dim("waiting_commands", commands.where(F.lit(True) if limit is None else F.col("seq") > limit), version)
    if limit is not None:
        reached[APPLIED] = max(limit, reached.get(APPLIED, limit))
    # Last, because it marks the version as complete.
    store.write_dim("command_marks", store.spark.createDataFrame(list(reached.items()), "stream string, seq long"), version)
    if new is not None:
        store.drop_stage(version)


def start_commands(spark: SparkSession, store: TableStore, landings: dict[str, str], labels: Callable[[], DataFrame],
                   trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Apply landed commands to the ``rules`` and ``subscribers`` of the store, which must have both.

    ``landings`` has the folder of each of REQUESTS; ``labels`` is called at every micro-batch and returns the
    sensor labels as they are then. A stream without commands holds back the others until ``settle``.
    """
    def stream(name: str) -> DataFrame:
        reader = spark.readStream.schema(TABLES[name])
        return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(landings[name]).withColumn("stream", F.lit(name))

    commands = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(stream, REQUESTS))
    return (commands.writeStream.foreachBatch(lambda rows, batch: _apply(store, rows, labels(), 2 * batch + 2))
            .option("checkpointLocation", store.path("_checkpoints/commands")).trigger(**(trigger or {"availableNow": True})).start())


def settle(store: TableStore, labels: DataFrame) -> None:
    """Apply the commands that still wait, once everything sent before them has arrived. Not while the stream runs."""
    versions = store.versions("command_marks")
    if versions:
        # Micro-batches have even versions, so this one lies before the next micro-batch's.
        _apply(store, None, labels, versions[-1] // 2 * 2 + 1)
