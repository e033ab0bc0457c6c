"""Trade ticks: redelivery removal, validation and OHLCV resampling.

About one report in a hundred is delivered twice as an exact copy, so bars
are built from one report per ``trade_id``.  De-duplication shuffles on
``trade_id`` (evenly spread even when one symbol dominates the feed); the
bar aggregate that follows is partially aggregated on the map side, so the
second shuffle carries at most one row per bar and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.operators.dimensions import checked_broadcast
from factorlake.timeutil import local_date, utc_date, utc_minute

TICK_COLUMNS = ["trade_id", "symbol", "ts", "seq", "price", "qty", "venue", "received_at"]


def tick_dedupe(ticks: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per trade_id.

    Redelivered reports are exact copies, so a ``distinct`` over the wanted
    columns removes them.  It plans as a hash aggregate keyed by those
    columns (partially aggregated before its shuffle), which is cheaper than
    keeping the first value of each column per trade_id (a sort-based
    aggregate over every tick).
    """
    return ticks.select(*(columns or TICK_COLUMNS)).distinct()


def usable(ticks: DataFrame) -> DataFrame:
    """Reports with a price and a positive quantity."""
    return ticks.where(F.col("price").isNotNull() & F.col("qty").isNotNull() & (F.col("qty") > 0))


def resample(ticks: DataFrame, bucket: Column, name: str) -> DataFrame:
    """OHLCV bars per (symbol, bucket) from usable, de-duplicated ticks.

    Open and close are the prices of the first and last tick by
    (ts, seq, trade_id).
    """
    trades = tick_dedupe(usable(ticks), ["trade_id", "symbol", "ts", "seq", "price", "qty"])
    return (
        trades.groupBy("symbol", bucket.alias(name))
        .agg(*ohlcv())
        .select("symbol", name, "open", "high", "low", "close", "volume", "trades")
    )


def ohlcv() -> list[Column]:
    """Bar aggregates: open and close by (ts, seq, trade_id), high, low, volume, trades."""
    order = F.struct("ts", "seq", "trade_id")
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("qty").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    ]


def resample_daily(ticks: DataFrame) -> DataFrame:
    """Daily bars dated by the UTC date of the trade time."""
    return resample(ticks, utc_date(F.col("ts")), "trade_date")


def resample_minute(ticks: DataFrame) -> DataFrame:
    """One-minute bars (UTC minute), only minutes with trades."""
    return resample(ticks, utc_minute(F.col("ts")), "minute")


# Resolutions the vendor offers: minutes, then day, week (Monday) and month, all in UTC.
RESOLUTIONS = ("1", "5", "15", "30", "60", "D", "W", "M")


def bar_start(ts: Column, resolution: str) -> Column:
    """Start (UTC) of the ``resolution`` bar holding instant ``ts``."""
    if resolution not in RESOLUTIONS:
        raise ValueError(f"resolution must be one of {RESOLUTIONS}")
    micros = F.unix_micros(ts)
    day = F.lit(86_400_000_000)
    if resolution.isdigit():
        width = F.lit(int(resolution) * 60_000_000)
        return F.timestamp_micros(F.floor(micros / width) * width)
    days = F.floor(micros / day)
    if resolution == "W":
        days = days - F.pmod(days + 3, F.lit(7))
    elif resolution == "M":
        days = F.unix_date(F.trunc(F.date_from_unix_date(days.cast("int")), "month"))
    return F.timestamp_micros(days * day)


def resample_bars(ticks: DataFrame, resolution: str = "D") -> DataFrame:
    """OHLCV bars per symbol at a vendor resolution, keyed by the bar's UTC start."""
    bars = resample(ticks, bar_start(F.col("ts"), resolution), "bar_start")
    return bars.select("symbol", F.lit(resolution).alias("resolution"), *[c for c in bars.columns if c != "symbol"])


def local_session_bars(ticks: DataFrame, symbols: DataFrame, venues: DataFrame) -> DataFrame:
    """Daily bars dated by the listing venue's local calendar date.

    Ticks of symbols missing from the universe are dropped.  The
    symbol-to-zone map is a broadcast dimension, so the hot symbol never
    meets a shuffle join.
    """
    zones = checked_broadcast(
        symbols.select("symbol", "venue").join(venues.select("venue", "tz"), "venue").select("symbol", "tz")
    )
    trades = tick_dedupe(usable(ticks).join(zones, "symbol"), ["trade_id", "symbol", "ts", "seq", "price", "qty", "tz"])
    return trades.groupBy("symbol", local_date(F.col("ts"), F.col("tz")).alias("trade_date")).agg(*ohlcv())


def tick_validation(ticks: DataFrame, symbols: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Each trade with the first failing check (or NULL) and whether it is usable.

    Late reports (received more than ``late_after_seconds`` after the trade)
    are flagged but stay usable.
    """
    known = checked_broadcast(symbols.select("symbol", F.lit(True).alias("_known")).distinct())
    trades = tick_dedupe(ticks, ["trade_id", "symbol", "ts", "price", "qty", "received_at"]).join(known, "symbol", "left")
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > F.lit(late_after_seconds * 1_000_000)
    reason = (
        F.when(F.col("price").isNull(), "null_price")
        .when(F.col("qty").isNull(), "null_qty")
        .when(F.col("qty") <= 0, "bad_qty")
        .when((F.col("price") <= 0) | F.isnan("price"), "bad_price")
        .when(F.col("_known").isNull(), "unknown_symbol")
        .when(late, "late")
    )
    return trades.select(
        "trade_id", "symbol", reason.alias("reason")
    ).withColumn("valid", F.col("reason").isNull() | (F.col("reason") == "late"))


def approx_trades_daily(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trades and symbols per UTC day (HyperLogLog++).

    Redeliveries do not need removing: a distinct count ignores copies.
    Sketches merge across tasks, so no shuffle carries raw trade ids.
    """
    return ticks.groupBy(utc_date(F.col("ts")).alias("trade_date")).agg(
        F.approx_count_distinct("trade_id", rsd).alias("trades"),
        F.approx_count_distinct("symbol", rsd).alias("symbols"),
    )


# DuckDB reference SQL.
USABLE_TRADES_CTE_SQL = """
trades AS (
  SELECT DISTINCT ON (trade_id) trade_id, symbol, ts, seq, price, qty, venue, received_at
  FROM ticks WHERE price IS NOT NULL AND qty IS NOT NULL AND qty > 0
)"""


def _resample_sql(bucket: str, name: str) -> str:
    return f"""WITH{USABLE_TRADES_CTE_SQL}
SELECT symbol, {bucket} AS {name},
       arg_min(price, (ts, seq, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, seq, trade_id)) AS close, sum(qty) AS volume, count(*) AS trades
FROM trades GROUP BY 1, 2"""


def resample_bars_sql(minutes: int) -> str:
    """Reference SQL for :func:`resample_bars` at a resolution in minutes."""
    width = minutes * 60_000_000
    return _resample_sql(f"make_timestamptz(CAST(floor(epoch_us(ts) / {width}) AS BIGINT) * {width})", "bar_start").replace(
        "SELECT symbol,", f"SELECT symbol, '{minutes}' AS resolution,", 1
    ).replace("GROUP BY 1, 2", "GROUP BY 1, 2, 3")


RESAMPLE_TICKS_DAILY_SQL = _resample_sql("CAST(timezone('UTC', ts) AS DATE)", "trade_date")
RESAMPLE_TICKS_MINUTE_SQL = _resample_sql("timezone('UTC', date_trunc('minute', timezone('UTC', ts)))", "minute")

TICK_DEDUPE_SQL = """
SELECT DISTINCT ON (trade_id) trade_id, symbol, ts, seq, price, qty, venue, received_at FROM ticks"""

LOCAL_SESSION_BARS_SQL = f"""WITH{USABLE_TRADES_CTE_SQL},
zoned AS (
  SELECT t.*, v.tz FROM trades t JOIN symbols s ON t.symbol = s.symbol JOIN venues v ON s.venue = v.venue
)
SELECT symbol, CAST(timezone(tz, ts) AS DATE) AS trade_date,
       arg_min(price, (ts, seq, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, seq, trade_id)) AS close, sum(qty) AS volume, count(*) AS trades
FROM zoned GROUP BY 1, 2"""

TICK_VALIDATION_SQL = """
WITH trades AS (SELECT DISTINCT ON (trade_id) * FROM ticks)
SELECT trade_id, symbol, reason, (reason IS NULL OR reason = 'late') AS valid FROM (
  SELECT t.trade_id, t.symbol,
         CASE WHEN price IS NULL THEN 'null_price'
              WHEN qty IS NULL THEN 'null_qty'
              WHEN qty <= 0 THEN 'bad_qty'
              WHEN price <= 0 OR isnan(price) THEN 'bad_price'
              WHEN t.symbol NOT IN (SELECT symbol FROM symbols WHERE symbol IS NOT NULL) THEN 'unknown_symbol'
              WHEN epoch_us(received_at) - epoch_us(ts) > 3600000000 THEN 'late'
         END AS reason
  FROM trades t
)"""
