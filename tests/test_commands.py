import random

import pytest
from compare import diff, rows_of_spark
from pyspark.sql import functions as F

from gaugeflow.plans import rules, streams
from gaugeflow.sources.store import KEPT_VERSIONS, TableStore
from gaugeflow.sources.tables import read_table
from gaugeflow.streaming.commands import REQUESTS, settle, start_commands


def expected(spark, root):
    final = rules.rule_command_log(spark, root), rules.register_subscribers(spark, root)
    return [rows_of_spark(t) for t in final]


def test_streamed_commands_as_one_log(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = rows_of_spark(streams.stream_bot_commands(spark, root))
    log, subscribers = expected(spark, root)
    assert diff(found, [("rules", r[0], r[1], r[3], r[4], None, None) for r in log] + [("subscribers", s[0], None, None, None, s[1], s[2]) for s in subscribers]) == ([], [])


@pytest.mark.parametrize("seed", [1])
def test_lagging_streams_restarts_and_a_crash(spark, data_dir, tmp_path, seed):
    """Files land in random portions, the job stops after each, one micro-batch fails halfway, one file lands twice."""
    root, rng = f"{data_dir}/sf0.1", random.Random(seed)
    store = TableStore(spark, str(tmp_path / "store"))
    store.write_dim("rules", read_table(spark, root, "alert_rules"), 0)
    store.write_dim("subscribers", read_table(spark, root, "subscribers"), 0)
    labels = read_table(spark, root, "sensor_labels")
    portions = []
    for name in REQUESTS:
        rows = read_table(spark, root, name)
        seqs = sorted(r["seq"] for r in rows.select("seq").collect())
        cuts = [seqs[0], *sorted(rng.sample(seqs[1:], 2)), seqs[-1] + 1]
        portions.append([(name, rows.where((F.col("seq") >= a) & (F.col("seq") < b))) for a, b in zip(cuts, cuts[1:])])
        rows.limit(0).write.parquet(str(tmp_path / name))
    write, calls = store.write_dim, []

    def failing(name, rows, version):
        calls.append(name)
        if len(calls) == 7:
            raise OSError("made up for the test")
        write(name, rows, version)

    store.write_dim = failing
    landings, landed = {name: str(tmp_path / name) for name in REQUESTS}, None
    while any(portions):
        for _ in range(2):
            if waiting := [p for p in portions if p]:
                landed = rng.choice(waiting).pop(0)
                landed[1].coalesce(1).write.mode("append").parquet(landings[landed[0]])
        for attempt in range(2):
            try:
                start_commands(spark, store, landings, lambda: labels).awaitTermination()
                break
            except Exception:
                assert attempt == 0 and len(calls) == 7
    landed[1].coalesce(1).write.mode("append").parquet(landings[landed[0]])
    start_commands(spark, store, landings, lambda: labels).awaitTermination()
    settle(store, labels)
    settle(store, labels)
    for name, rows in zip(("rules", "subscribers"), expected(spark, root)):
        assert diff(rows_of_spark(store.read_dim(name)), rows) == ([], []), name
        assert len(store.versions(name)) <= KEPT_VERSIONS
