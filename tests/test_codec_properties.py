"""Property: any bar survives encoding to a message and decoding back, value for value."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barlake.operators.messages import decode
from barlake.operators.publish import bar_messages

prices = st.one_of(st.none(), st.just(float("nan")), st.floats(allow_nan=False, allow_infinity=False, width=64))
volumes = st.one_of(st.none(), st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1))
days = st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 12, 31))
symbols = st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZ", min_size=3, max_size=4)
bars = st.lists(st.tuples(symbols, days, prices, prices, prices, prices, volumes), min_size=1, max_size=30)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=bars)
def test_encode_then_decode_is_identity(spark, rows):
    # Made-up bars; NaN and NULL prices and extreme volumes on purpose.
    data = [(s, dt.datetime(d.year, d.month, d.day), o, h, lo, c, v) for s, d, o, h, lo, c, v in rows]
    df = spark.createDataFrame(
        data, "symbol string, time timestamp, open double, high double, low double, close double, volume bigint")
    back = decode(bar_messages(df), keep=()).collect()
    assert len(back) == len(data)
    expected = sorted(data, key=repr)
    got = sorted(((r["symbol"], r["time"], r["open"], r["high"], r["low"], r["close"], r["volume"]) for r in back),
                 key=repr)
    for e, g in zip(expected, got):
        assert all(_same(x, y) for x, y in zip(e, g)), (e, g)
    assert all(r["id"] == r["time"].strftime("%Y%m%d") for r in back)
