"""Catalog merges: precedence rules, and the same catalog however the message log is cut."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators import catalog as C
from gaugeflow.operators import ingest as I
from gaugeflow.sources.schemas import GATEWAYS, RAW_MESSAGES, SENSORS
from test_ingest import IDENT, LOG, PUB, raw_frame

T0 = dt.datetime(2026, 1, 1)


def merge_batches(spark, raw, stored_sensors, stored_gateways, cuts):
    sensors, gateways = stored_sensors, stored_gateways
    for part in cuts:
        d = I.decode_messages(raw.filter(F.col("seq").isin(*part)))
        sensors = C.merge_sensors(sensors, I.announced_devices(d), I.readings(d))
        gateways = C.merge_gateways(gateways, C.gateway_candidates(d))
    return sorted(C.contract_sensors(sensors).collect()), sorted(C.contract_gateways(gateways).collect())


def test_precedence(spark):
    stored = spark.createDataFrame([("s-1", "g-0", 4, "Old", "kept text", T0, T0), ("s-9", None, None, "x", None, T0, T0)], SENSORS)
    gws = spark.createDataFrame([("g-0", 3, "Base", T0, T0)], GATEWAYS)
    # Invented messages: publication of an unknown sensor, then a log and an identification.
    raw = raw_frame(spark, [{**PUB, "uuid": "s-5"}, {**LOG, "gateway": {"uuid": "g-2"}}, IDENT,
                            {**IDENT, "gateway": {"uuid": "g-2", "name": "Later"}}, {**PUB, "uuid": "s-9"}])
    d = I.decode_messages(raw)
    sensors = {r.id: r for r in C.merge_sensors(stored, I.announced_devices(d), I.readings(d)).collect()}
    assert sensors["s-1"].type_id == 1 and sensors["s-1"].description == "kept text" and sensors["s-1"].gateway_id == "g-2"
    assert sensors["s-5"].name == "temporary_name_s-5" and sensors["s-5"].type_id is None
    assert sensors["s-9"].name == "x"
    gateways = {r.id: r for r in C.merge_gateways(gws, C.gateway_candidates(d)).collect()}
    assert gateways["g-0"].name == "Base"
    assert gateways["g-2"].name == "temporary_name_g-2"
    assert gateways["g-1"].name == "North"


def test_later_duplicate_in_one_device_list_wins(spark):
    ident = {**IDENT, "devices": [{"uuid": "s-1", "name": "A", "driver": "ph"}, {"uuid": "s-1", "name": "B", "driver": "wind"}]}
    d = I.decode_messages(raw_frame(spark, [ident]))
    empty = spark.createDataFrame([], SENSORS)
    r = C.merge_sensors(empty, I.announced_devices(d), I.readings(d)).first()
    assert (r.name, r.type_id) == ("B", 6)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_any_cut_and_order_gives_the_same_catalog(spark, data_dir, seed):
    raw = spark.read.schema(RAW_MESSAGES).parquet(f"{data_dir}/sf0.001/raw_messages.parquet")
    seqs = sorted({r.seq for r in raw.select("seq").collect()})
    stored_s = spark.read.schema(SENSORS).parquet(f"{data_dir}/sf0.001/sensors.parquet")
    stored_g = spark.read.schema(GATEWAYS).parquet(f"{data_dir}/sf0.001/gateways.parquet")
    whole = merge_batches(spark, raw, stored_s, stored_g, [seqs])
    rnd = random.Random(seed)
    cut_points = sorted(rnd.sample(range(1, len(seqs)), 3))
    parts = [seqs[a:b] for a, b in zip([0, *cut_points], [*cut_points, len(seqs)])]
    rnd.shuffle(parts)
    assert merge_batches(spark, raw, stored_s, stored_g, parts) == whole
