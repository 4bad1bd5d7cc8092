"""Batch jobs over intraday trades: bars, deduplication, sketches and publishing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import approx, order_flow, resample, sequence
from barlake.operators.publish import bar_messages
from barlake.plans.common import table
from barlake.session import run_folder
from barlake.sinks.outputs import land_messages
from barlake.sinks.tables import overwrite_table

# DuckDB statement of the daily trade bars, used by the tests as an independent check.
RESAMPLE_TRADES_DAILY_SQL = """
WITH u AS (SELECT DISTINCT ON (trade_id) * FROM trades ORDER BY trade_id, received_at),
p AS (SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS day, ts, trade_id, price, qty
      FROM u WHERE price IS NOT NULL)
SELECT symbol, strftime(day, '%Y%m%d') AS id, CAST(day AS TIMESTAMP) AT TIME ZONE 'UTC' AS time,
       arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id)) AS close, CAST(sum(qty) AS BIGINT) AS volume,
       count(*) AS trade_count
FROM p GROUP BY symbol, day
"""

# DuckDB statement of the one-minute trade bars.
RESAMPLE_TRADES_INTRADAY_SQL = """
WITH u AS (SELECT DISTINCT ON (trade_id) * FROM trades ORDER BY trade_id, received_at),
p AS (SELECT symbol, time_bucket(INTERVAL 1 MINUTE, timezone('UTC', ts), TIMESTAMP '1970-01-01') AS b,
             ts, trade_id, price, qty FROM u WHERE price IS NOT NULL)
SELECT symbol, b AT TIME ZONE 'UTC' AS bar_start, (b + INTERVAL 1 MINUTE) AT TIME ZONE 'UTC' AS bar_end,
       arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id)) AS close, CAST(sum(qty) AS BIGINT) AS volume,
       count(*) AS trade_count
FROM p GROUP BY symbol, b
"""

# DuckDB statement of the deduplicated trades.
DEDUP_TRADES_SQL = """
SELECT DISTINCT ON (trade_id) trade_id, symbol, venue, ts, price, qty, side, condition, received_at
FROM trades ORDER BY trade_id, received_at
"""

# DuckDB statement of the daily trade bars with the previous-five-bars volume baseline.
TRADES_BARS_SURGE_SQL = f"""
WITH bars AS ({RESAMPLE_TRADES_DAILY_SQL}),
w AS (SELECT symbol, id, volume,
             count(*) OVER prior AS n_prior, avg(volume) OVER prior AS avg_prior
      FROM bars WINDOW prior AS (PARTITION BY symbol ORDER BY time, id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT symbol, id, volume, CASE WHEN n_prior = 5 THEN avg_prior END AS baseline,
       coalesce(volume >= 5 * CASE WHEN n_prior = 5 THEN avg_prior END, false) AS surge
FROM w
"""


# DuckDB statement of the daily volume-weighted average price.
DAILY_VWAP_SQL = """
WITH u AS (SELECT DISTINCT trade_id, symbol, ts, price, qty FROM trades WHERE price IS NOT NULL AND qty IS NOT NULL)
SELECT symbol, strftime(CAST(timezone('UTC', ts) AS DATE), '%Y%m%d') AS id,
       sum(price * qty) / sum(qty) AS vwap, CAST(sum(qty) AS BIGINT) AS volume, count(*) AS trade_count
FROM u GROUP BY symbol, CAST(timezone('UTC', ts) AS DATE)
"""


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted average price per symbol and trading day, from unique trades."""
    return resample.trades_to_daily_vwap(table(spark, data_dir, "trades"))


def resample_trades_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV bars per symbol from unique priced trades."""
    return resample.trades_to_daily_bars(table(spark, data_dir, "trades"))


def resample_trades_intraday(spark: SparkSession, data_dir: str, interval: str = "1 minute") -> DataFrame:
    """Fixed-interval OHLCV bars per symbol (one minute by default) from unique priced trades."""
    return resample.trades_to_interval_bars(table(spark, data_dir, "trades"), interval)


def trades_bars_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trade bars flagged when volume reaches five times the previous five bars' mean."""
    bars = resample.trades_to_daily_bars(table(spark, data_dir, "trades"))
    flagged = sequence.with_volume_baseline(bars.select("symbol", "id", "time", "volume"))
    return flagged.select("symbol", "id", "volume", "baseline", "surge")


def daily_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's daily volume split into buyer- and seller-initiated."""
    return order_flow.daily_order_flow(table(spark, data_dir, "trades"))


def dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per exchange trade number; re-deliveries removed."""
    return resample.unique_trades(table(spark, data_dir, "trades"))


def approx_symbols_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct symbols traded per day, with the exact trade count."""
    return approx.symbols_per_day(table(spark, data_dir, "trades"))


def approx_qty_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile trade size per symbol."""
    return approx.qty_quantiles(table(spark, data_dir, "trades"))


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols carrying at least one percent of all trade rows, with their share."""
    return approx.heavy_symbols(table(spark, data_dir, "trades"))


def publish_resampled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trade bars as keyed JSON messages for the bar topic."""
    bars = resample.trades_to_daily_bars(table(spark, data_dir, "trades"))
    return bar_messages(bars)


def correct_late_trade_bars(spark: SparkSession, data_dir: str, send: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Daily bars that late trades have changed. Each is sent to the bar topic as a keyed JSON message, where it
    replaces the first version; ``send`` writes the messages (by default to a landed copy of the topic)."""
    folder = run_folder(spark, "late_trade_bars")
    overwrite_table(resample.late_trade_corrections(table(spark, data_dir, "trades")), f"{folder}/bars")
    corrected = spark.read.parquet(f"{folder}/bars")
    (send or (lambda messages: land_messages(messages, f"{folder}/topic")))(bar_messages(corrected))
    return corrected
