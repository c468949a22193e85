"""Column helpers against exact Python arithmetic, on generated inputs."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.functions.numeric import cents, mean_cents, percent, round_ratio
from marketlake.functions.timeutil import calendar_days, elapsed_days

BIG = 10**15


def _exact_round(n: int, d: int, digits: int) -> float:
    q = Decimal(Fraction(n, d).numerator) / Decimal(Fraction(n, d).denominator)
    return float(q.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def _half_away(n: int, d: int, digits: int) -> float:
    scale = 10**digits
    q = (2 * abs(n) * scale + d) // (2 * d)
    return (q if n >= 0 else -q) / scale


pairs = st.lists(
    st.tuples(st.integers(-BIG, BIG), st.integers(1, 10**9), st.integers(0, 3)), min_size=1, max_size=40
)


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_round_ratio_is_exact_half_away_from_zero(spark, rows):
    df = spark.createDataFrame(rows, "n long, d long, k int")
    for digits in (0, 1, 2, 3):
        got = [r[0] for r in df.select(round_ratio("n", "d", digits)).collect()]
        assert got == [_half_away(n, d, digits) for n, d, _ in rows]
        assert got == [_exact_round(n, d, digits) for n, d, _ in rows]


def test_round_ratio_ties_and_guards(spark):
    rows = [
        (1, 2, 0),
        (-1, 2, 0),
        (5, 1000, 2),
        (-5, 1000, 2),
        (1005, 100000, 2),
        (0, 7, 2),
        (3, 0, 2),
        (None, 3, 2),
    ]
    df = spark.createDataFrame(rows, "n long, d long, k int")
    got = [r[0] for r in df.select(round_ratio("n", "d", 2)).collect()]
    assert got[:6] == [_exact_round(n, d, 2) for n, d, _ in rows[:6]]
    assert got[:2] == [0.5, -0.5] and got[2:5] == [0.01, -0.01, 0.01]
    assert got[6] is None and got[7] is None
    zero = df.select(round_ratio("n", "d", 0)).collect()
    assert [r[0] for r in zero[:2]] == [1.0, -1.0]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 10**7), min_size=1, max_size=30))
def test_money_in_cents(spark, values):
    money = [v / 100 for v in values]
    df = spark.createDataFrame([(m,) for m in money], "v double")
    assert [r[0] for r in df.select(cents("v")).collect()] == values
    total = sum(values)
    agg = df.agg(mean_cents("sum(CAST(round(v * 100) AS BIGINT))", "count(v)")).collect()[0][0]
    assert agg == _half_away(total, len(values) * 100, 2)
    share = spark.createDataFrame([(3, 7)], "a long, b long").select(percent("a", "b")).collect()[0][0]
    assert share == 42.86


stamps = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(stamps, stamps), min_size=1, max_size=30))
def test_calendar_and_elapsed_days(spark, rows):
    rows = [(a.replace(microsecond=0), b.replace(microsecond=0)) for a, b in rows]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = df.select(calendar_days("a", "b"), elapsed_days("a", "b")).collect()
    for (a, b), (cal, ela) in zip(rows, got):
        assert cal == (b.date() - a.date()).days
        seconds = (b - a).total_seconds()
        assert ela == int(seconds / 86400)
