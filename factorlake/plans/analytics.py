"""Dashboards and audits over the factor frame.

Per-date rankings and distributions partition by ``trade_date`` (one row
per symbol and day in each partition); per-symbol reports aggregate with
partial aggregation.  Nothing collects a group into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.operators.bars import (
    DEDUPED_BARS_SQL,
    as_of_where_sql,
    bar_ctes_sql,
    dated_elements,
    dedupe_elements,
    snapshots_as_of,
)
from factorlake.operators.dimensions import checked_broadcast
from factorlake.operators.news import clean_tag
from factorlake.operators.ticks import USABLE_TRADES_CTE_SQL, resample_daily, tick_dedupe
from factorlake.plans.factor_frame import FACTOR_FRAME_SQL, factor_frame
from factorlake.plans.factor_tables_sql import FACTORS_CTE_SQL
from factorlake.timeutil import utc_date


def top_movers_daily(frame: DataFrame, k: int = 10) -> DataFrame:
    """Per date, bars whose |price_change_pct| is among the k largest (ties kept).

    ``rank`` = 1 + bars of that date with a strictly larger absolute change.
    """
    moved = frame.where(F.col("price_change_pct").isNotNull()).select(
        "symbol", "trade_date", "price_change_pct"
    )
    w = Window.partitionBy("trade_date").orderBy(F.abs("price_change_pct").desc())
    return moved.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def jump_events(frame: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Bars whose return against the preceding bar exceeds ``threshold`` in size."""
    return frame.where(F.col("abs_return") > threshold).select(
        "symbol",
        "trade_date",
        "close",
        "prev_close",
        "ret",
        F.when(F.col("ret") > 0, "up").otherwise("down").alias("direction"),
    )


def market_breadth_daily(frame: DataFrame) -> DataFrame:
    """Advancers, decliners, unchanged and unknown per date, with the mean change."""
    pct = F.col("price_change_pct")
    return frame.groupBy("trade_date").agg(
        F.count(F.when(pct > 0, 1)).alias("advancers"),
        F.count(F.when(pct < 0, 1)).alias("decliners"),
        F.count(F.when(pct == 0, 1)).alias("unchanged"),
        F.count(F.when(pct.isNull(), 1)).alias("no_change_known"),
        F.avg(pct).alias("mean_change"),
    )


def approx_return_quantiles(frame: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5/25/50/75/95% quantiles of the daily change per date.

    ``percentile_approx`` returns observed values with rank error at most
    ``1 / accuracy`` of the count, and merges partial sketches across tasks.
    """
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    q = F.percentile_approx("price_change_pct", probs, accuracy)
    return (
        frame.where(F.col("price_change_pct").isNotNull())
        .groupBy("trade_date")
        .agg(q.alias("q"))
        .select("trade_date", *[F.col("q")[i].alias(n) for i, n in enumerate(["p05", "p25", "p50", "p75", "p95"])])
    )


def volume_spike_alerts(frame: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Bars with volume spike ratio at or above ``threshold``, with abnormal volume."""
    return frame.where(F.col("volume_spike_ratio") >= threshold).select(
        "symbol", "trade_date", "volume", "avg_volume_7d", "volume_spike_ratio", "abnormal_volume_index"
    )


def sector_factor_summary(frame: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per sector and month: bars, symbols and mean change / volatility / abnormal volume."""
    sectors = checked_broadcast(symbols.select("symbol", "sector").where(F.col("sector").isNotNull()))
    tagged = frame.join(sectors, "symbol", "left").withColumn("sector", F.coalesce("sector", F.lit("Unknown")))
    return tagged.groupBy("sector", F.trunc("trade_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_distinct("symbol").alias("symbols"),
        F.avg("price_change_pct").alias("mean_change"),
        F.avg("price_volatility_7d").alias("mean_volatility"),
        F.avg("abnormal_volume_index").alias("mean_abnormal_volume"),
    )


def factor_version_diff(snapshots: DataFrame, a: dt.datetime | str, b: dt.datetime | str) -> DataFrame:
    """Bars whose price factors differ between the views as of fetch times a < b."""
    cols = ["close", "price_change_pct", "ma_5", "ma_20"]

    def view(t, suffix):
        f = factor_frame(dedupe_elements(dated_elements(snapshots_as_of(snapshots, t))))
        return f.select("symbol", "trade_date", *[F.col(c).alias(f"{c}_{suffix}") for c in cols]).withColumn(
            f"_present_{suffix}", F.lit(True)
        )

    joined = view(b, "b").join(view(a, "a"), ["symbol", "trade_date"], "left")
    changed = F.lit(False)
    for c in cols:
        changed = changed | ~F.col(f"{c}_a").eqNullSafe(F.col(f"{c}_b"))
    new_bar = F.col("_present_a").isNull()
    return joined.where(new_bar | changed).select(
        "symbol", "trade_date", "close_a", "close_b", "ma_20_a", "ma_20_b", new_bar.alias("new_bar")
    )


def tick_vendor_reconcile(ticks: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Daily closes and volumes from ticks next to the vendor's bars, with the gap in percent."""
    t = resample_daily(ticks).select(
        "symbol", "trade_date", F.col("close").alias("tick_close"), F.col("volume").alias("tick_volume")
    )
    v = vendor_bars.select(
        "symbol", "trade_date", F.col("close").alias("vendor_close"), F.col("volume").alias("vendor_volume")
    )
    gap = F.try_divide(F.col("tick_close") - F.col("vendor_close"), F.col("vendor_close")) * 100
    return t.join(v, ["symbol", "trade_date"]).select(
        "symbol", "trade_date", "tick_close", "vendor_close", "tick_volume", "vendor_volume", gap.alias("close_gap_pct")
    )


def symbol_coverage_report(symbols: DataFrame, snapshots: DataFrame, ticks: DataFrame, news: DataFrame) -> DataFrame:
    """Which sources cover each symbol: universe, snapshots, ticks and news.

    Each source is reduced to one row per symbol first; the four reductions
    are unioned and folded with one more aggregate instead of outer joins.
    News tags are cleaned and mapped to the universe's spelling when they
    match it case-insensitively.
    """
    known = symbols.select("symbol", F.lit(True).alias("known"))
    snaps = snapshots.groupBy("symbol").agg(F.count(F.lit(1)).alias("snapshots"))
    trades = (
        tick_dedupe(ticks, ["trade_id", "symbol", "ts"])
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.min(utc_date(F.col("ts"))).alias("first_trade"),
            F.max(utc_date(F.col("ts"))).alias("last_trade"),
        )
    )
    spelling = checked_broadcast(symbols.select(F.upper("symbol").alias("tag"), F.col("symbol").alias("known_as")))
    tags = news.select("article_id", clean_tag(F.col("symbol")).alias("tag")).join(spelling, "tag", "left")
    articles = (
        tags.select(F.coalesce("known_as", "tag").alias("symbol"), "article_id")
        .groupBy("symbol")
        .agg(F.count_distinct("article_id").alias("articles"))
    )
    parts = known.unionByName(snaps, allowMissingColumns=True)
    parts = parts.unionByName(trades, allowMissingColumns=True).unionByName(articles, allowMissingColumns=True)
    return parts.groupBy("symbol").agg(
        F.coalesce(F.max("known"), F.lit(False)).alias("known"),
        F.coalesce(F.sum("snapshots"), F.lit(0)).cast("bigint").alias("snapshots"),
        F.coalesce(F.sum("trades"), F.lit(0)).cast("bigint").alias("trades"),
        F.coalesce(F.sum("articles"), F.lit(0)).cast("bigint").alias("articles"),
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
    )


# DuckDB reference SQL (factor CTEs from factor_tables_sql plus one projection).
def _factors_sql(tail: str) -> str:
    return FACTORS_CTE_SQL + "\n" + tail


def top_movers_daily_sql(k: int = 10) -> str:
    return _factors_sql(f"""SELECT symbol, trade_date, price_change_pct, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT symbol, trade_date, price_change_pct,
         rank() OVER (PARTITION BY trade_date ORDER BY abs(price_change_pct) DESC) AS rnk
  FROM factors WHERE price_change_pct IS NOT NULL
) WHERE rnk <= {k}""")


JUMP_EVENTS_SQL = _factors_sql("""SELECT symbol, trade_date, close, prev_close, ret,
       CASE WHEN ret > 0 THEN 'up' ELSE 'down' END AS direction
FROM factors WHERE abs_return > 0.05""")

MARKET_BREADTH_DAILY_SQL = _factors_sql("""SELECT trade_date,
       count(*) FILTER (WHERE price_change_pct > 0) AS advancers,
       count(*) FILTER (WHERE price_change_pct < 0) AS decliners,
       count(*) FILTER (WHERE price_change_pct = 0) AS unchanged,
       count(*) FILTER (WHERE price_change_pct IS NULL) AS no_change_known,
       avg(price_change_pct) AS mean_change
FROM factors GROUP BY trade_date""")


def volume_spike_alerts_sql(threshold: float = 2.0) -> str:
    return _factors_sql(f"""SELECT symbol, trade_date, volume, avg_volume_7d, volume_spike_ratio, abnormal_volume_index
FROM factors WHERE volume_spike_ratio >= {threshold}""")


SECTOR_FACTOR_SUMMARY_SQL = _factors_sql("""SELECT coalesce(s.sector, 'Unknown') AS sector,
       CAST(date_trunc('month', f.trade_date) AS DATE) AS month,
       count(*) AS bars, count(DISTINCT f.symbol) AS symbols,
       avg(price_change_pct) AS mean_change, avg(price_volatility_7d) AS mean_volatility,
       avg(abnormal_volume_index) AS mean_abnormal_volume
FROM factors f LEFT JOIN symbols s ON f.symbol = s.symbol
GROUP BY 1, 2""")


def factor_version_diff_sql(a: str, b: str) -> str:
    def view(t, suffix):
        body = (DEDUPED_BARS_SQL + FACTOR_FRAME_SQL).replace("snapshots_in_scope", f"snapshots_{suffix}")
        for name in [
            "candle_positions", "candle_elements", "dated_elements", "ranked_elements", "bars",
            "lagged_bars", "returns", "factor_base", "factors",
        ]:
            body = body.replace(f"{name} AS (", f"{name}_{suffix} AS (").replace(f"FROM {name}\n", f"FROM {name}_{suffix}\n")
            body = body.replace(f"FROM {name} ", f"FROM {name}_{suffix} ")
        return f"\nsnapshots_{suffix} AS (SELECT * FROM snapshots WHERE {as_of_where_sql(t)}),{body}"

    return "WITH" + view(a, "a") + "," + view(b, "b") + """
SELECT b.symbol, b.trade_date, a.close AS close_a, b.close AS close_b, a.ma_20 AS ma_20_a, b.ma_20 AS ma_20_b,
       a.symbol IS NULL AS new_bar
FROM factors_b b LEFT JOIN factors_a a ON a.symbol = b.symbol AND a.trade_date = b.trade_date
WHERE a.symbol IS NULL OR a.close IS DISTINCT FROM b.close OR a.price_change_pct IS DISTINCT FROM b.price_change_pct
   OR a.ma_5 IS DISTINCT FROM b.ma_5 OR a.ma_20 IS DISTINCT FROM b.ma_20"""


def tick_vendor_reconcile_sql() -> str:
    return bar_ctes_sql() + "," + USABLE_TRADES_CTE_SQL + """,
tick_bars AS (
  SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS trade_date,
         arg_max(price, (ts, seq, trade_id)) AS close, sum(qty) AS volume
  FROM trades GROUP BY 1, 2
)
SELECT t.symbol, t.trade_date, t.close AS tick_close, b.close AS vendor_close, t.volume AS tick_volume,
       b.volume AS vendor_volume, (t.close - b.close) / nullif(b.close, 0) * 100 AS close_gap_pct
FROM tick_bars t JOIN bars b ON t.symbol = b.symbol AND t.trade_date = b.trade_date"""


SYMBOL_COVERAGE_REPORT_SQL = """
WITH known AS (SELECT symbol, true AS known FROM symbols),
snaps AS (SELECT symbol, count(*) AS snapshots FROM snapshots GROUP BY 1),
trades AS (
  SELECT symbol, count(DISTINCT trade_id) AS trades,
         min(CAST(timezone('UTC', ts) AS DATE)) AS first_trade, max(CAST(timezone('UTC', ts) AS DATE)) AS last_trade
  FROM ticks GROUP BY 1
),
tags AS (
  SELECT n.article_id, coalesce(s.symbol, upper(regexp_replace(n.symbol, '^\\s+|\\s+$', '', 'g'))) AS symbol
  FROM news n LEFT JOIN symbols s ON upper(s.symbol) = upper(regexp_replace(n.symbol, '^\\s+|\\s+$', '', 'g'))
),
articles AS (SELECT symbol, count(DISTINCT article_id) AS articles FROM tags GROUP BY 1),
all_symbols AS (
  SELECT symbol FROM known UNION SELECT symbol FROM snaps UNION SELECT symbol FROM trades
  UNION SELECT symbol FROM articles
)
SELECT a.symbol, coalesce(k.known, false) AS known, coalesce(s.snapshots, 0) AS snapshots,
       coalesce(t.trades, 0) AS trades, coalesce(r.articles, 0) AS articles, t.first_trade, t.last_trade
FROM all_symbols a LEFT JOIN known k USING (symbol) LEFT JOIN snaps s USING (symbol)
LEFT JOIN trades t USING (symbol) LEFT JOIN articles r USING (symbol)"""
