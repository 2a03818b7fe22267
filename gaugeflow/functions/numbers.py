"""Reading numbers from text and rounding readings to one decimal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional point (digits on at least one side), optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# White space trimmed around a number: space, tab, line feed, carriage return, VT, FF.
_EDGE_SPACE = " \t\n\r\x0b\x0c"

_INF = float("inf")


def strip_space(s: Column) -> Column:
    return F.btrim(s, F.lit(_EDGE_SPACE))


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(_INF))


def number_from_text(s: Column) -> Column:
    """The finite double written in ``s`` (white space trimmed), else NULL.

    The pattern is checked before casting, because a plain cast would also take ``1d``, ``0x1p3``,
    ``nan`` or ``Infinity``.
    """
    t = strip_space(s)
    x = F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))
    return F.when(is_finite(x), x)


def round_tenth(v: Column) -> Column:
    """Round a double to one decimal by its exact binary value, exact halves to the even tenth.

    ``10 * v`` is formed as ``8v + 2v``; both terms are exact, so ``err = 2v - (s - 8v)`` is the
    exact rounding error of the sum ``s`` (Fast2Sum). When ``s`` lies exactly on a half but the
    true product does not, the error decides the direction; otherwise ``rint`` (half-even) applies.
    Magnitudes of 1e14 or more pass through; ``+ 0.0`` turns -0.0 into 0.0.
    """
    a = v * F.lit(8.0)
    b = v * F.lit(2.0)
    s = a + b
    err = b - (s - a)
    frac = s - F.floor(s)
    n = F.when((frac == F.lit(0.5)) & (err != F.lit(0.0)), s + F.lit(0.5) * F.signum(err)).otherwise(F.rint(s))
    rounded = n / F.lit(10.0) + F.lit(0.0)
    return F.when(v.isNull(), F.lit(None).cast("double")).when(F.abs(v) >= F.lit(1e14), v + F.lit(0.0)).otherwise(rounded)


def shortest_decimal(x: Column) -> Column:
    """A double in its shortest round-tripping decimal form, never in exponent notation.

    Spark writes doubles like Java (``23.0``, ``0.001``, ``1.0E7``, ``1.5E-7``); the exponent
    forms are expanded so values always read ``digits.digits`` with at least one digit after the
    point (``10000000.0``, ``0.00000015``).
    """
    s = x.cast("string")
    neg = s.startswith("-")
    body = F.when(neg, F.substring(s, 2, 1000)).otherwise(s)
    mant = F.substring_index(body, "E", 1)
    exp = F.substring_index(body, "E", -1).cast("int")
    int_part = F.substring_index(mant, ".", 1)
    frac_raw = F.substring_index(mant, ".", -1)
    frac = F.regexp_replace(frac_raw, "0+$", "")
    digits = F.concat(int_part, frac)
    n = F.length(digits)
    point = F.length(int_part) + exp
    big = F.when(
        n <= point, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0"))
    ).otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, n)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    expanded = F.when(point > 0, big).otherwise(small)
    signed = F.when(neg, F.concat(F.lit("-"), expanded)).otherwise(expanded)
    return F.when(x.isNull(), F.lit(None).cast("string")).when(~s.contains("E"), s).otherwise(signed)
