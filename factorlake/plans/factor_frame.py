"""The wide factor frame and the three bar factor tables.

All window factors are computed in one plan over de-duplicated bars:
``lag`` and the 5/7/20/30-row frames share one ``Window.partitionBy(symbol)
.orderBy(trade_date)``, and the factors that need the return (jump count,
volatility) form a second window step over the same ordering.  The physical
plan therefore has a single exchange on ``symbol`` and reuses its sort.
The tables are projections of this frame, so computing several of them from
one cached frame costs one pass.

Daily bars are few per symbol (one per trading day), so a symbol partition
stays small however many snapshots or ticks the symbol has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.functions import factors as fx
from factorlake.functions.windows import by_symbol, sql_trailing_rows, trailing_rows
from factorlake.numeric import rnd, rnd_sql

PRICE_COLUMNS = ["symbol", "trade_date", "close", "prev_close", "price_change_pct", "ma_5", "ma_20"]
VOLUME_COLUMNS = ["symbol", "trade_date", "volume", "avg_volume_7d", "volume_spike_ratio"]
IMPACT_COLUMNS = [
    "symbol",
    "trade_date",
    "high",
    "low",
    "price_impact_factor",
    "jump_risk_index",
    "abnormal_volume_index",
]


def factor_frame(bars: DataFrame, prev_close: str = "lag", lengths: dict | None = None) -> DataFrame:
    """Every bar factor, one row per bar.

    ``prev_close="lag"`` compares each bar with the symbol's preceding bar;
    ``"quote"`` compares it with the quoted previous close of the snapshot
    the bar was kept from (column ``quote_pc``).  ``lengths`` overrides the
    frame lengths (keys ma_short, ma_long, volume, zscore).
    """
    n = {"ma_short": 5, "ma_long": 20, "volume": 7, "zscore": 30}
    n.update(lengths or {})
    w = by_symbol()
    base = F.lag("close").over(w) if prev_close == "lag" else F.col("quote_pc")
    avg_vol = rnd(F.avg("volume").over(trailing_rows(n["volume"])), 2)
    step1 = bars.select(
        *bars.columns,
        base.alias("prev_close"),
        rnd(F.avg("close").over(trailing_rows(n["ma_short"])), 2).alias("ma_5"),
        rnd(F.avg("close").over(trailing_rows(n["ma_long"])), 2).alias("ma_20"),
        avg_vol.alias("avg_volume_7d"),
        fx.volume_z_score(
            F.col("volume"),
            F.avg("volume").over(trailing_rows(n["zscore"])),
            F.stddev_samp("volume").over(trailing_rows(n["zscore"])),
        ).alias("abnormal_volume_index"),
    )
    ret = fx.simple_return(F.col("close"), F.col("prev_close"))
    step2 = step1.select(
        *step1.columns,
        ret.alias("ret"),
        F.abs(ret).alias("abs_return"),
        fx.jump_risk_flag(F.abs(ret)).alias("jump_risk_flag"),
    )
    return step2.select(
        *step2.columns,
        fx.price_change_pct(F.col("close"), F.col("prev_close")).alias("price_change_pct"),
        fx.volume_spike_ratio(F.col("volume"), F.col("avg_volume_7d")).alias("volume_spike_ratio"),
        fx.price_impact_factor(F.col("high"), F.col("low"), F.col("volume")).alias("price_impact_factor"),
        F.sum("jump_risk_flag").over(trailing_rows(n["volume"])).cast("bigint").alias("jump_risk_index"),
        rnd(F.stddev_samp("ret").over(trailing_rows(n["volume"])), 6).alias("price_volatility_7d"),
    )


def price_factors(frame: DataFrame) -> DataFrame:
    """PriceFactors: close, previous close, change and moving averages."""
    return frame.select(*PRICE_COLUMNS)


def volume_factors(frame: DataFrame) -> DataFrame:
    """VolumeFactors: volume, seven-bar mean and spike ratio."""
    return frame.select(*VOLUME_COLUMNS)


def impact_factors(frame: DataFrame) -> DataFrame:
    """ImpactFactors: range, price impact, jump count and abnormal volume."""
    return frame.select(*IMPACT_COLUMNS)


# DuckDB reference SQL: the wide factor frame over the ``bars`` CTE.
FACTOR_FRAME_SQL = f""",
lagged_bars AS (
  SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close FROM bars
),
returns AS (
  SELECT *, (close - prev_close) / nullif(prev_close, 0) AS ret FROM lagged_bars
),
factor_base AS (
  SELECT symbol, trade_date, open, high, low, close, volume, fetched_at, quote_pc, prev_close, ret,
         abs(ret) AS abs_return,
         CASE WHEN abs(ret) > 0.05 THEN 1 ELSE 0 END AS jump_risk_flag,
         {rnd_sql("ret * 100", 2)} AS price_change_pct,
         {rnd_sql("avg(close) OVER " + sql_trailing_rows(5), 2)} AS ma_5,
         {rnd_sql("avg(close) OVER " + sql_trailing_rows(20), 2)} AS ma_20,
         {rnd_sql("avg(volume) OVER " + sql_trailing_rows(7), 2)} AS avg_volume_7d,
         {rnd_sql("(high - low) / nullif(volume + 1, 0)", 6)} AS price_impact_factor,
         CAST(sum(CASE WHEN abs(ret) > 0.05 THEN 1 ELSE 0 END) OVER {sql_trailing_rows(7)} AS BIGINT)
           AS jump_risk_index,
         {rnd_sql("(volume - avg(volume) OVER " + sql_trailing_rows(30) + ") / nullif(stddev_samp(volume) OVER "
                  + sql_trailing_rows(30) + " + 1, 0)", 4)} AS abnormal_volume_index,
         {rnd_sql("stddev_samp(ret) OVER " + sql_trailing_rows(7), 6)} AS price_volatility_7d
  FROM returns
),
factors AS (
  SELECT *, {rnd_sql("volume / nullif(avg_volume_7d, 0)", 2)} AS volume_spike_ratio FROM factor_base
)"""
