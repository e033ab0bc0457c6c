"""Cross-sectional and joined factors: turnover, liquidity, enriched rows.

``composite_liquidity_score`` ranks bars against the other symbols of the
same date, so its window is partitioned by ``trade_date`` (one partition per
day holds one row per symbol: bounded by the universe size, not by history).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions import factors as fx
from factorlake.numeric import rnd, rnd_sql
from factorlake.operators.bars import as_of_where_sql, dedupe_elements, dated_elements, snapshots_as_of
from factorlake.operators.candles import scope_sql
from factorlake.operators.fundamentals import FUNDAMENTALS_CTE_SQL, fundamentals, fundamentals_asof
from factorlake.operators.news import DAILY_SENTIMENT_CTE_SQL, daily_sentiment
from factorlake.operators.bars import DEDUPED_BARS_SQL
from factorlake.plans.factor_frame import FACTOR_FRAME_SQL, factor_frame

ENRICHED_COLUMNS = [
    "symbol",
    "trade_date",
    "close",
    "prev_close",
    "price_change_pct",
    "ma_5",
    "ma_20",
    "volume",
    "avg_volume_7d",
    "volume_spike_ratio",
    "high",
    "low",
    "price_impact_factor",
    "jump_risk_index",
    "abnormal_volume_index",
    "price_volatility_7d",
    "turnover_ratio",
    "liquidity_score",
    "pe_ratio",
    "eps",
    "market_cap",
    "news_sentiment_score",
]


def with_turnover(bars_with_fundamentals: DataFrame) -> DataFrame:
    """Adds ``turnover_ratio`` = volume / as-of market cap (six places)."""
    return bars_with_fundamentals.withColumn(
        "turnover_ratio", fx.turnover_ratio(F.col("volume"), F.col("market_cap"))
    )


def with_liquidity_score(df: DataFrame) -> DataFrame:
    """Adds ``liquidity_score``: mean of three per-date percent ranks.

    Spread ``(high - low) / close`` ranks descending (tighter is more
    liquid), volume and turnover ascending.  Bars with a missing input or a
    zero close are left out of the ranking and score NULL.
    """
    complete = (
        F.col("high").isNotNull()
        & F.col("low").isNotNull()
        & F.col("volume").isNotNull()
        & F.col("turnover_ratio").isNotNull()
        & F.col("close").isNotNull()
        & (F.col("close") != 0)
    )
    spread = F.try_divide(F.col("high") - F.col("low"), F.col("close"))
    staged = df.withColumn("_complete", complete).withColumn("_spread", spread)
    by_day = Window.partitionBy("trade_date", "_complete")
    mean_rank = (
        F.percent_rank().over(by_day.orderBy(F.col("_spread").desc()))
        + F.percent_rank().over(by_day.orderBy(F.col("volume").asc()))
        + F.percent_rank().over(by_day.orderBy(F.col("turnover_ratio").asc()))
    ) / 3
    return staged.withColumn("liquidity_score", F.when(F.col("_complete"), rnd(mean_rank, 4))).drop(
        "_complete", "_spread"
    )


def factor_bars_with_fundamentals(snapshots: DataFrame) -> DataFrame:
    """Factor frame of the de-duplicated bars, with as-of fundamentals and turnover.

    The as-of join runs first, on the narrow bars: its exchange on symbol is
    then reused by the factor windows, so the wide frame is never shuffled
    for the join.
    """
    bars = fundamentals_asof(dedupe_elements(dated_elements(snapshots)), fundamentals(snapshots))
    return with_turnover(factor_frame(bars))


def turnover_ratio(snapshots: DataFrame) -> DataFrame:
    bars = dedupe_elements(dated_elements(snapshots)).select("symbol", "trade_date", "volume")
    return with_turnover(fundamentals_asof(bars, fundamentals(snapshots))).select(
        "symbol", "trade_date", "volume", "market_cap", "turnover_ratio"
    )


def composite_liquidity_score(snapshots: DataFrame) -> DataFrame:
    bars = dedupe_elements(dated_elements(snapshots)).select("symbol", "trade_date", "high", "low", "close", "volume")
    joined = with_turnover(fundamentals_asof(bars, fundamentals(snapshots)))
    return with_liquidity_score(joined).select("symbol", "trade_date", "liquidity_score")


def enriched_factors(snapshots: DataFrame, news: DataFrame | None) -> DataFrame:
    """One wide row per bar: every factor, as-of fundamentals and news sentiment."""
    wide = with_liquidity_score(factor_bars_with_fundamentals(snapshots))
    if news is None:
        wide = wide.withColumn("news_sentiment_score", F.lit(None).cast("double"))
    else:
        sentiment = daily_sentiment(news).select("symbol", "trade_date", "news_sentiment_score")
        wide = wide.join(sentiment, ["symbol", "trade_date"], "left")
    return wide.select(*ENRICHED_COLUMNS)


ENRICHED_AS_OF_COLUMNS = [
    "symbol",
    "trade_date",
    "close",
    "price_change_pct",
    "ma_20",
    "abnormal_volume_index",
    "turnover_ratio",
]


def enriched_as_of(snapshots: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Point-in-time factors computed only from snapshots fetched up to ``as_of``."""
    return factor_bars_with_fundamentals(snapshots_as_of(snapshots, as_of)).select(*ENRICHED_AS_OF_COLUMNS)


# DuckDB reference SQL: factors joined to as-of fundamentals, turnover and liquidity.
def enriched_ctes_sql(where: str | None = None) -> str:
    return (
        "WITH"
        + scope_sql(where)
        + DEDUPED_BARS_SQL
        + FACTOR_FRAME_SQL
        + FUNDAMENTALS_CTE_SQL
        + f""",
with_fundamentals AS (
  SELECT f.*, r.report_date, r.pe_ratio, r.eps, r.revenue_per_share, r.market_cap,
         {rnd_sql("f.volume / nullif(r.market_cap, 0)", 6)} AS turnover_ratio
  FROM factors f ASOF LEFT JOIN fundamentals r ON f.symbol = r.symbol AND f.trade_date >= r.report_date
),
ranked AS (
  SELECT *,
         (high IS NOT NULL AND low IS NOT NULL AND volume IS NOT NULL AND turnover_ratio IS NOT NULL
          AND close IS NOT NULL AND close <> 0) AS complete
  FROM with_fundamentals
),
liquidity AS (
  SELECT *,
         CASE WHEN complete THEN {rnd_sql(
             "(percent_rank() OVER (PARTITION BY trade_date, complete ORDER BY (high - low) / close DESC)"
             " + percent_rank() OVER (PARTITION BY trade_date, complete ORDER BY volume)"
             " + percent_rank() OVER (PARTITION BY trade_date, complete ORDER BY turnover_ratio)) / 3", 4)} END
           AS liquidity_score
  FROM ranked
)"""
    )


FUNDAMENTALS_ASOF_SQL = enriched_ctes_sql() + """
SELECT symbol, trade_date, report_date, pe_ratio, eps, revenue_per_share, market_cap FROM with_fundamentals"""

TURNOVER_RATIO_SQL = enriched_ctes_sql() + """
SELECT symbol, trade_date, volume, market_cap, turnover_ratio FROM with_fundamentals"""

COMPOSITE_LIQUIDITY_SCORE_SQL = enriched_ctes_sql() + """
SELECT symbol, trade_date, liquidity_score FROM liquidity"""

ENRICHED_FACTORS_SQL = (
    enriched_ctes_sql()
    + DAILY_SENTIMENT_CTE_SQL
    + """
SELECT l.symbol, l.trade_date, close, prev_close, price_change_pct, ma_5, ma_20, volume, avg_volume_7d,
       volume_spike_ratio, high, low, price_impact_factor, jump_risk_index, abnormal_volume_index,
       price_volatility_7d, turnover_ratio, liquidity_score, pe_ratio, eps, market_cap, s.news_sentiment_score
FROM liquidity l LEFT JOIN daily_sentiment s ON l.symbol = s.symbol AND l.trade_date = s.trade_date"""
)


def enriched_as_of_sql(as_of: str) -> str:
    return enriched_ctes_sql(as_of_where_sql(as_of)) + """
SELECT symbol, trade_date, close, price_change_pct, ma_20, abnormal_volume_index, turnover_ratio
FROM with_fundamentals"""
