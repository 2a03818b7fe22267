"""Message decoding, routing and rejects, against a message-by-message model and hand-written cases."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

import message_model as M
from gaugeflow.operators import ingest as I
from gaugeflow.sources.schemas import RAW_MESSAGES

T0 = dt.datetime(2026, 2, 22, 10, 0, 0, 123456)


def raw_frame(spark, payloads, start=1):
    rows = []
    for i, p in enumerate(payloads):
        b = p if isinstance(p, bytes) else (json.dumps(p) if not isinstance(p, str) else p).encode()
        rows.append((start + i, T0 + dt.timedelta(seconds=i), b))
    return spark.createDataFrame(rows, RAW_MESSAGES)


def _outputs(spark, raw):
    d = I.decode_messages(raw)
    return {
        "route": I.route_messages(d), "rejects": I.rejected_messages(d), "readings": I.readings(d),
        "logs": I.gateway_logs(d), "devices": I.announced_devices(d),
    }


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.1"])
def test_matches_model_on_tables(spark, data_dir, folder):
    path = f"{data_dir}/{folder}/raw_messages.parquet"
    rows = [(r["seq"], r["received_at"], r["payload"]) for r in pq.read_table(path).to_pylist()]
    want = M.model(rows)
    got = _outputs(spark, spark.read.schema(RAW_MESSAGES).parquet(path))
    for k, df in got.items():
        assert sorted(tuple(r) for r in df.collect()) == sorted(want[k]), k


# Invented device messages for the cases below; ids and texts are made up for the test.
PUB = {"type": "publication", "uuid": "s-1", "data": "21.37", "gathered_at": "2026-2-22T9:59:58.6Z",
       "gateway": {"uuid": "g-1"}, "tries": 1}
LOG = {"type": "log", "data": "battery low", "gathered_at": "2026-2-22T9:0:0.0Z", "gateway": {"uuid": "g-1"}}
IDENT = {"type": "identification", "gathered_at": "2026-2-22T9:0:0.0Z", "gateway": {"uuid": "g-1", "name": "North"},
         "devices": [{"uuid": "s-1", "name": "Temperatura", "driver": "temperature", "status": True},
                     {"uuid": "x-1", "name": "Aux", "driver": "update"},
                     {"name": "no id", "driver": "wind"},
                     {"uuid": "s-2", "name": None, "driver": "Wind"},
                     {"uuid": "s-3", "driver": "wind", "status": False}]}


def test_reasons_in_order(spark):
    cases = [
        (b"[1, 2]", "malformed_json"),
        ("{'type': 'log'}", "malformed_json"),
        ('{"type": "log"} trailing', "malformed_json"),
        (b"", "malformed_json"),
        ({**PUB, "type": "collect"}, "unknown_type"),
        ({**PUB, "type": "Publication"}, "unknown_type"),
        ({k: v for k, v in PUB.items() if k != "uuid"}, "missing_id"),
        ({**PUB, "uuid": 5}, "missing_id"),
        ({k: v for k, v in LOG.items() if k != "gateway"}, "missing_id"),
        ({**LOG, "gateway": "g-1"}, "missing_id"),
        ({**PUB, "data": ""}, "bad_value"),
        ({**PUB, "data": "nan"}, "bad_value"),
        ({**PUB, "data": "1d"}, "bad_value"),
        ({**PUB, "data": True}, "bad_value"),
        ({**PUB, "data": [21.5]}, "bad_value"),
        ({**PUB, "data": "1e400"}, "bad_value"),
        ({**PUB, "data": "n/a", "gathered_at": "bad"}, "bad_value"),
        ({k: v for k, v in PUB.items() if k != "gathered_at"}, "bad_timestamp"),
        ({**PUB, "gathered_at": "2026-2-22 9:0:0"}, "bad_timestamp"),
        ({**IDENT, "gathered_at": "2026-13-1T0:0:0.0Z"}, "bad_timestamp"),
        ({**PUB, "gathered_at": 1772000000}, "bad_timestamp"),
    ]
    got = {r.seq: r.reason for r in I.rejected_messages(I.decode_messages(raw_frame(spark, [c for c, _ in cases]))).collect()}
    assert [got.get(i + 1) for i in range(len(cases))] == [w for _, w in cases]


def test_values_times_and_kept_rows(spark):
    payloads = [
        {**PUB, "data": "0.15"}, {**PUB, "data": 0.25}, {**PUB, "data": " 6.55 "}, {**PUB, "data": 21.1875},
        {**PUB, "data": None}, {k: v for k, v in PUB.items() if k != "data"},
        {**PUB, "gathered_at": "2024-1-2T3:4:5.5-03:00"},
        b'{"type": "publication", "uuid": "s-\xff9", "data": "1", "gathered_at": "2026-2-22T0:0:0.0Z"}',
        {**PUB, "data": "-0.04"},
    ]
    rows = {r.id: r for r in I.readings(I.decode_messages(raw_frame(spark, payloads))).collect()}
    assert [rows[i].value for i in (1, 2, 3, 4, 5, 6)] == [0.1, 0.2, 6.5, 21.2, None, None]
    assert rows[7].gathered_at == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert rows[8].sensor_id == "s-9"
    assert str(rows[9].value) == "0.0"
    assert rows[1].created_at == T0.replace(microsecond=0)


def test_landing_copies_count_once_and_resends_twice(spark):
    raw = raw_frame(spark, [PUB, PUB])
    doubled = raw.unionByName(raw.filter("seq = 1"))
    out = I.readings(I.decode_messages(doubled)).collect()
    assert sorted(r.id for r in out) == [1, 2]


def test_devices_and_logs(spark):
    d = I.decode_messages(raw_frame(spark, [IDENT, LOG, {**LOG, "data": 5}]))
    dev = [(r.pos, r.sensor_id, r.name, r.type_id) for r in I.announced_devices(d).orderBy("pos").collect()]
    assert dev == [(0, "s-1", "Temperatura", 1), (4, "s-3", None, 6)]
    logs = {r.id: r.message for r in I.gateway_logs(d).collect()}
    assert logs == {2: "battery low", 3: None}


def test_whitespace_duplicate_keys_and_bom(spark):
    # Made-up payloads probing the edges of strict JSON.
    body = '"type":"log","gateway":{"uuid":"g-1"},"data":"x","gathered_at":"2026-1-1T0:0:0"'
    cases = [
        ("\n{" + body + "}\r\n", None),
        ("\ufeff{" + body + "}", "malformed_json"),
        ("{" + body + "}\u0000", "malformed_json"),
        ('{"type":"log","gateway":{"uuid":"g-1","uuid":5},"data":"x","gathered_at":"2026-1-1T0:0:0"}', "missing_id"),
        ('{"type":"x","type":"log","gateway":{"uuid":"g-1"},"data":"x","gathered_at":"2026-1-1T0:0:0"}', None),
    ]
    raw = raw_frame(spark, [c.encode() for c, _ in cases])
    got = {r.seq: r.reason for r in I.decode_messages(raw).collect()}
    assert [got[i + 1] for i in range(len(cases))] == [w for _, w in cases]
    rows = [(r.seq, r.received_at, r.payload) for r in raw.collect()]
    model = {seq: reason for seq, _, reason in M.model(rows)["rejects"]}
    assert [model.get(i + 1) for i in range(len(cases))] == [w for _, w in cases]


def test_odd_payloads_do_not_stop_the_batch(spark):
    """Payloads made up for the test; each sits beside a good one that is still stored."""
    import datetime as dt

    from gaugeflow.operators.ingest import decode_messages

    def publication(data='"1"', at="2026-2-3T4:5:6Z"[:-1], end=""):
        return ('{"type":"publication","uuid":"s","data":%s,"gathered_at":"%s"}%s' % (data, at, end)).encode()

    payloads = [
        (publication(), None), (publication('"23\u0085"'), "bad_value"), (publication('"23 "'), "bad_value"), (publication(at="2026-2-3T4:5:6.1 "), None),
        (publication(at="2026-2-3T4:5:6\\n"), "bad_timestamp"), (publication(at="2026-2-3T4:5:6 "), "bad_timestamp"), (publication(end=" \r\n"), None),
        (publication(end="{}"), "malformed_json"), (publication(end=" trailing }"), "malformed_json"), (publication(end=",{}"), "malformed_json"), (publication(end="]"), "malformed_json"),
        (b"[" + publication() + b"]", "malformed_json"), (b'"text"', "malformed_json"), (b"", "malformed_json"),
    ]
    at = dt.datetime(2026, 2, 3)
    raw = spark.createDataFrame([(k, at, bytearray(p)) for k, (p, _) in enumerate(payloads)], "seq long, received_at timestamp_ntz, payload binary")
    found = {r["seq"]: r["reason"] for r in decode_messages(raw).select("seq", "reason").collect()}
    assert found == {k: reason for k, (_, reason) in enumerate(payloads)}


def test_only_invalid_bytes_are_dropped(spark):
    from gaugeflow.functions.json import decode_utf8
    from pyspark.sql import functions as F

    cases = [b"a\xff\xef\xbf\xbdb", b"\xc3(", b"\xe2\x82", "é€😀".encode() + b"\x80z\n", b"\xed\xa0\x80x", b"\xf5ok\xc0\xaf"]
    rows = spark.createDataFrame([(k, bytearray(c)) for k, c in enumerate(cases)], "k int, payload binary")
    found = dict(rows.select("k", decode_utf8(F.col("payload"))).collect())
    assert found == {k: c.decode("utf-8", "ignore") for k, c in enumerate(cases)}


def test_tokens_end_where_the_text_ends(spark):
    from pyspark.sql import functions as F

    from gaugeflow.operators.rules import ID_TOKEN, VALUE_TOKEN

    rows = spark.createDataFrame([("/7",), ("/7\n",), ("/7 ",)], "t string").select(F.col("t").rlike(ID_TOKEN), F.col("t").rlike(VALUE_TOKEN)).collect()
    assert [tuple(r) for r in rows] == [(True, True), (False, False), (False, False)]
