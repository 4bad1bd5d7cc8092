"""Alerts during the day and price indexes against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barlake.operators.performance import price_index
from barlake.plans import current, trades as plans
from barlake.plans.common import table
from barlake.session import run_folder, use_utc
from barlake.streaming.alerts import IntradayAlerts, stream_intraday_surge_alerts

TRADE = "trade_id long, symbol string, ts timestamp, price double, qty long"


def expected_alerts(rows):
    """(symbol, id) -> (time, volume, baseline), going through the trades one by one."""
    days = defaultdict(list)
    for trade_id, symbol, ts, price, qty in set(rows):
        if price is not None:
            days[symbol, ts.strftime("%Y%m%d")].append((ts, trade_id, qty))
    volumes = {key: sum(known) if (known := [q for _, _, q in day if q is not None]) else None for key, day in days.items()}
    out = {}
    for symbol, id_ in days:
        before = [volumes[s, d] for s, d in sorted(days) if s == symbol and d < id_][-5:]
        known = [v for v in before if v is not None]
        if len(before) < 5 or not known:
            continue
        baseline, volume = sum(known) / len(known), None
        for ts, _, qty in sorted(days[symbol, id_], key=lambda t: t[:2]):
            volume = volume if qty is None else (volume or 0) + qty
            if volume is not None and volume >= 5 * baseline:
                out[symbol, id_] = (ts, volume, baseline)
                break
    return out


def found_alerts(frame):
    rows = frame.select("symbol", "id", F.date_format("alerted_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("at"), "volume_so_far", "baseline").collect()
    return {(r.symbol, r.id): (dt.datetime.fromisoformat(r.at), r.volume_so_far, r.baseline) for r in rows}


def test_late_trades_add_move_and_withdraw_alerts(spark):
    use_utc(spark)
    rng, start = random.Random(144), dt.datetime(2024, 3, 1, 2, tzinfo=dt.timezone.utc)
    # Made-up trades: ties in time, missing prices and quantities, corrections below 0, and days of large volume.
    rows = [(k, rng.choice("AB"), start + dt.timedelta(days=rng.randrange(12), seconds=rng.randrange(200)), rng.choice([1.0, 1.0, 1.0, None]),
             rng.choice([None, -50, 100, 100, 200] * 5 + [6000])) for k in range(260)]
    plain = lambda part: [(a, b, c.replace(tzinfo=None), d, e) for a, b, c, d, e in part]
    order = rows + rng.sample(rows, 30)  # some are delivered twice
    rng.shuffle(order)
    alerts, seen = IntradayAlerts(run_folder(spark, "alerts_test")), []
    for number, cut in enumerate(range(0, len(order), 100)):
        part = order[cut : cut + 100]
        for _ in range(1 + (number == 1)):  # a batch that runs again changes nothing
            alerts.upsert(spark.createDataFrame(part, TRADE), number)
        seen.append(expected_alerts(plain(order[: cut + 100])))
        assert found_alerts(alerts.read(spark)) == seen[-1]
    assert set(seen[1]) - set(seen[2]) or set(seen[0]) - set(seen[2])
    alerts.upsert(spark.createDataFrame([], TRADE), 9)
    assert found_alerts(alerts.read(spark)) == seen[-1] != {}


def test_alerts_name_the_days_of_surges(spark, sf01):
    found = stream_intraday_surge_alerts(spark, sf01)
    surges = plans.trades_bars_surge(spark, sf01).where("surge")
    same = found.select("symbol", "id", "baseline").exceptAll(surges.select("symbol", "id", "baseline"))
    assert found.count() == surges.count() > 0 and same.count() == 0


def expected_index(bars):
    """(group, id) -> (members, level) from (symbol, id, close, group)."""
    last, days = {}, defaultdict(list)
    for symbol, id_, close, group in sorted(bars, key=lambda b: b[1]):
        if close is not None and 0 < close < math.inf:
            days[group, id_].append(close / last[symbol] - 1 if symbol in last else None)
            last[symbol] = close
    out, level = {}, {}
    for group, id_ in sorted(days, key=lambda k: k[1]):
        moves = [m for m in days[group, id_] if m is not None]
        level[group] = level.get(group, 100.0) * (1 + (sum(moves) / len(moves) if moves else 0))
        out[group, id_] = (len(days[group, id_]), level[group])
    return out


def check_index(found, want):
    got = {(r[0], r[1]): (r[2], r[3]) for r in found.collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1], rel=1e-9) for k in want)


def test_sector_index(spark, sf01, odd):
    for folder in (sf01, odd):
        sectors = {r.symbol: r.sector for r in table(spark, folder, "symbols").collect()}
        bars = [(r.symbol, r.id, r.close, sectors.get(r.symbol)) for r in current.merge_history_with_stream(spark, folder).collect()]
        check_index(current.sector_price_index(spark, folder), expected_index(bars))


def test_symbols_join_and_leave_an_index_without_a_jump(spark):
    bars = [("a", "1", 10.0, "x"), ("a", "2", 11.0, "x"), ("b", "2", 900.0, "x"), ("a", "3", math.nan, "x"), ("b", "3", 900.0, "x"),
            ("a", "4", 11.0, "x"), ("c", "4", 1.0, None), ("c", "5", 0.0, None)]
    found = price_index(spark.createDataFrame(bars, "symbol string, id string, close double, sector string"), "sector")
    check_index(found, expected_index(bars))
    assert {r.id: round(r.index_level, 6) for r in found.where("sector = 'x'").collect()} == {"1": 100.0, "2": 110.0, "3": 110.0, "4": 110.0}
    assert price_index(found.selectExpr("sector as symbol", "id", "index_level as close", "sector").where("false"), "sector").count() == 0
