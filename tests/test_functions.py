"""Scalar functions agree with plain-Python statements of the same rules on generated values."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockflow.functions.casts import flag_to_boolean, round_to_long
from dockflow.functions.clock import day_of, floor_hour, hour_of_day

SETTINGS = settings(max_examples=5, deadline=None)


def _half_up(x: float | None) -> int | None:
    if x is None:
        return None
    return int(Decimal(x).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def _flag(text: str | None) -> bool | None:
    if text is None:
        return None
    t = text.strip(" ").lower()
    if t == "true":
        return True
    if t == "false":
        return False
    body = t[1:] if t[:1] in "+-" else t
    if body.isascii() and body.isdigit() and body:
        return int(t) != 0
    return None


counts = st.one_of(
    st.none(),
    st.integers(-1000, 1000).map(float),
    st.integers(-2000, 2000).map(lambda n: n / 2),
    st.floats(-1e12, 1e12, allow_nan=False, allow_infinity=False),
)
flags = st.one_of(
    st.none(),
    st.sampled_from(["1", "0", "true", "false", "TRUE", " False", "2", "-3", "yes", "", "1.0", " 1 ", "007", "1000000000000000000", "-" + "0" * 19, "9" * 40]),
    st.text(alphabet="01tfrue -+x", max_size=6),
)


@SETTINGS
@given(st.lists(counts, min_size=1, max_size=200))
def test_round_half_away_from_zero(spark, values):
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(round_to_long("v")).collect()]
    assert got == [_half_up(v) for v in values]


@SETTINGS
@given(st.lists(flags, min_size=1, max_size=200))
def test_flag_text(spark, values):
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(flag_to_boolean("v")).collect()]
    assert got == [_flag(v) for v in values]


@SETTINGS
@given(st.lists(st.integers(0, 4_000_000_000), min_size=1, max_size=200))
def test_utc_buckets(spark, seconds):
    df = spark.createDataFrame([(s,) for s in seconds], "s long").select(
        F.unix_seconds(floor_hour(F.timestamp_seconds("s"))).alias("h"),
        day_of(F.timestamp_seconds("s")).alias("d"),
        hour_of_day(F.timestamp_seconds("s")).alias("hod"),
    )
    for s, r in zip(seconds, df.collect()):
        t = dt.datetime.fromtimestamp(s, dt.timezone.utc)
        assert r.h == s - s % 3600 and r.d == t.date() and r.hod == t.hour
