import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import number_from_text, round_tenth, shortest_decimal
from gaugeflow.functions.times import device_time, tick_at_or_after, to_second
from gaugeflow.functions.json import decode_utf8


def _one(spark, col_expr, values, typ):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(col_expr(F.col("x"))).collect()]


def test_round_tenth_known_cases(spark):
    got = _one(spark, round_tenth, [0.15, 0.25, 0.35, 6.55, 21.1875, -0.04, 1e15 + 0.5, None], "double")
    assert got[:5] == [0.1, 0.2, 0.3, 6.5, 21.2]
    assert str(got[5]) == "0.0"  # -0.0 becomes 0.0
    assert got[6] == 1e15 + 0.5  # large magnitudes pass through
    assert got[7] is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=200))
def test_round_tenth_matches_python(spark, xs):
    got = _one(spark, round_tenth, xs, "double")
    assert got == [round(x, 1) + 0.0 for x in xs]


def test_round_tenth_on_a_grid_of_halves(spark):
    xs = [k / 100 + 0.05 for k in range(-20000, 20000, 7)]
    got = _one(spark, round_tenth, xs, "double")
    assert got == [round(x, 1) + 0.0 for x in xs]


def test_number_from_text(spark):
    vals = ["23", " 23.5 ", "+1", "-3", ".5", "5.", "1e2", "023", "1e400", "", "nan", "1d", "0x1p3", "12,5",
            "abc", "Infinity", "true", "--", None]
    got = _one(spark, number_from_text, vals, "string")
    assert got == [23.0, 23.5, 1.0, -3.0, 0.5, 5.0, 100.0, 23.0] + [None] * 11


def test_shortest_decimal_matches_python_repr_in_plain_form(spark):
    vals = [23.0, 21.2, 0.5, 31.0, 129248.0, 12345678.9, 1e7, 0.0001, 0.00012, -4.5, 0.1 + 0.2]
    got = _one(spark, shortest_decimal, vals, "double")
    assert got == ["23.0", "21.2", "0.5", "31.0", "129248.0", "12345678.9", "10000000.0", "0.0001", "0.00012",
                   "-4.5", "0.30000000000000004"]


def test_device_time(spark):
    vals = ["2024-1-2T3:4:5.9Z", "2024-1-2T3:4:5.5-03:00", "2024-01-02T03:04:05", "2024-1-2T3:4:5Z", "2024-1-2 3:4:5",
            "2024-13-2T3:4:5.0Z", "2026-2-30T8:0:0.0Z", "T::", "", "1772000000", "2024-1-2T24:0:0.0Z", None]
    got = _one(spark, device_time, vals, "string")
    want = dt.datetime(2024, 1, 2, 3, 4, 5)
    assert got[:3] == [want, want, want]
    assert got[3:] == [None] * 9


def test_to_second_and_ticks_are_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 2, 3, 4, 5, 6, 789000),)], "t timestamp_ntz")
        r = df.select(to_second(F.col("t")), tick_at_or_after(F.col("t"), 600)).first()
        assert r[0] == dt.datetime(2026, 2, 3, 4, 5, 6)
        assert r[1] == dt.datetime(2026, 2, 3, 4, 10, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_decode_drops_invalid_bytes(spark):
    df = spark.createDataFrame([(b'{"a": "x\xffy"}',), (b'{"a": "\xc3\xa1"}',)], "p binary")
    got = [r[0] for r in df.select(decode_utf8(F.col("p"))).collect()]
    assert got == ['{"a": "xy"}', '{"a": "á"}']
