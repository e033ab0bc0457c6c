"""Jobs over ticks, news and the factor frame: bars from trades, sentiment,
dashboards and audits.  Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.jobs.snapshot_factors import VERSION_A, VERSION_B, _bars, _frame
from factorlake.operators import news as N
from factorlake.operators import ticks as T
from factorlake.plans import analytics as A
from factorlake.operators.fundamentals import fundamentals
from factorlake.plans import full_history as H
from factorlake.plans import lake
from factorlake.plans import market_quality as Q
from factorlake.plans import research as R
from factorlake.plans import sentiment_model as SM
from factorlake.plans.enriched import enriched_factors
from factorlake.operators.ticks import USABLE_TRADES_CTE_SQL
from factorlake.plans.factor_frame import FACTOR_FRAME_SQL, factor_frame
from factorlake.session import fresh_dir
from factorlake.sources import tables

# Default parameters of the dashboard jobs.
TOP_K = 10
SPIKE_THRESHOLD = 2.0


def tick_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.tick_dedupe(tables.ticks(spark, tables_dir))


def tick_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks every trade once; in the written table the rejected ones lie apart, under ``valid=false``."""
    checked = T.tick_validation(tables.ticks(spark, tables_dir), tables.symbols(spark, tables_dir))
    path = fresh_dir(spark, "tick_checks")
    checked.write.partitionBy("valid", "reason").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select(*checked.columns)


def resample_ticks_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.resample_daily(tables.ticks(spark, tables_dir))


def resample_ticks_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.resample_minute(tables.ticks(spark, tables_dir))


# Resolution of the resample_ticks_bars job (minutes).
BAR_RESOLUTION = "60"


def resample_ticks_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.resample_bars(tables.ticks(spark, tables_dir), BAR_RESOLUTION)


def local_session_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.local_session_bars(
        tables.ticks(spark, tables_dir), tables.symbols(spark, tables_dir), tables.venues(spark, tables_dir)
    )


def intraday_vwap_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = [tables.read_table(spark, tables_dir, t) for t in ("ticks", "symbols", "venues")]
    return Q.intraday_vwap_factors(*raw, _bars(spark, tables_dir))


def split_adjusted_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.split_adjusted_bars(_bars(spark, tables_dir), tables.corporate_actions(spark, tables_dir))


def factor_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.factor_backtest(_frame(spark, tables_dir), tables.corporate_actions(spark, tables_dir))


def stock_performance_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.stock_performance_monthly(split_adjusted_bars(spark, tables_dir), tables.symbols(spark, tables_dir))


def volatility_forecast_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide = enriched_factors(tables.snapshots(spark, tables_dir), tables.news(spark, tables_dir))
    return R.volatility_forecast_model(wide, tables.corporate_actions(spark, tables_dir))


def factor_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessions = local_session_bars(spark, tables_dir).select("trade_date")
    reports = fundamentals(tables.snapshots(spark, tables_dir))
    return Q.factor_coverage_daily(_frame(spark, tables_dir), sessions, tables.symbols(spark, tables_dir), reports)


def missing_history_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessions = local_session_bars(spark, tables_dir)
    return Q.missing_history_requests(tables.symbols(spark, tables_dir), _bars(spark, tables_dir), sessions)


def gap_free_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete adjusted price history with its factors, written by trade year."""
    closes = H.session_closes(*[tables.read_table(spark, tables_dir, t) for t in ("ticks", "symbols", "venues")])
    history = H.gap_free_history(_bars(spark, tables_dir), closes, tables.corporate_actions(spark, tables_dir))
    path = fresh_dir(spark, "price_history")
    lake.write_table(history, path, ["trade_year"])
    return lake.read_lake_table(spark, path, H.HISTORY_DDL, ["trade_year"])


def venue_index_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports = fundamentals(tables.snapshots(spark, tables_dir))
    return H.venue_index_daily(gap_free_history(spark, tables_dir), reports, tables.symbols(spark, tables_dir))


def approx_trades_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.approx_trades_daily(tables.ticks(spark, tables_dir))


TICK_FACTOR_COLUMNS = [
    "symbol", "trade_date", "open", "high", "low", "volume", "close", "prev_close", "price_change_pct", "ma_5", "ma_20",
]


def tick_factor_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars from ticks and their price factors, both written by trade month."""
    bars = T.resample_daily(tables.ticks(spark, tables_dir)).cache()
    try:
        bar_path = fresh_dir(spark, "tick_bars")
        lake.write_table(bars, bar_path, ["trade_month"])
        ddl = "symbol STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, trades BIGINT"
        stored = lake.read_lake_table(spark, bar_path, ddl, ["trade_month"])
        factors = factor_frame(stored).select(*TICK_FACTOR_COLUMNS)
        path = fresh_dir(spark, "tick_price_factors")
        lake.write_table(factors, path, ["trade_month"])
        out_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in factors.schema.fields)
        return lake.read_lake_table(spark, path, out_ddl, ["trade_month"])
    finally:
        bars.unpersist()


def tick_vendor_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.tick_vendor_reconcile(tables.ticks(spark, tables_dir), _bars(spark, tables_dir))


def symbol_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.symbol_coverage_report(
        tables.symbols(spark, tables_dir),
        tables.snapshots(spark, tables_dir),
        tables.ticks(spark, tables_dir),
        tables.news(spark, tables_dir),
    )


def news_sentiment_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.news_sentiment_score(tables.news(spark, tables_dir))


def news_sentiment_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sentiment per symbol, overwriting a table partitioned by trade month."""
    daily = N.daily_sentiment(tables.news(spark, tables_dir))
    path = fresh_dir(spark, "news_sentiment")
    lake.write_table(daily, path, ["trade_month"])
    ddl = "symbol STRING, trade_date DATE, articles BIGINT, scored BIGINT, news_sentiment_score DOUBLE"
    return lake.read_lake_table(spark, path, ddl, ["trade_month"])


def news_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.news_dedupe(tables.news(spark, tables_dir))


def news_symbol_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.news_symbol_match(tables.news(spark, tables_dir), tables.symbols(spark, tables_dir))


def top_movers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_movers_daily(_frame(spark, tables_dir), TOP_K)


def jump_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.jump_events(_frame(spark, tables_dir))


def market_breadth_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.market_breadth_daily(_frame(spark, tables_dir))


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_return_quantiles(_frame(spark, tables_dir))


def volume_spike_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.volume_spike_alerts(_frame(spark, tables_dir), SPIKE_THRESHOLD)


def sector_factor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sector_factor_summary(_frame(spark, tables_dir), tables.symbols(spark, tables_dir))


def factor_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.factor_version_diff(tables.snapshots(spark, tables_dir), VERSION_A, VERSION_B)


def headline_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the vendor-unscored articles from a model fitted on the scored ones."""
    return SM.headline_sentiment_model(tables.news(spark, tables_dir))


def sentiment_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SM.sentiment_gap_fill(tables.news(spark, tables_dir))


def tick_factor_refresh_sql() -> str:
    """Reference SQL (DuckDB) for :func:`tick_factor_refresh`."""
    return "WITH" + USABLE_TRADES_CTE_SQL + """,
bars AS (
  SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS trade_date,
         arg_min(price, (ts, seq, trade_id)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, (ts, seq, trade_id)) AS close, sum(qty) AS volume,
         CAST(NULL AS TIMESTAMP) AS fetched_at, CAST(NULL AS DOUBLE) AS quote_pc
  FROM trades GROUP BY 1, 2
)""" + FACTOR_FRAME_SQL + """
SELECT symbol, trade_date, open, high, low, volume, close, prev_close, price_change_pct, ma_5, ma_20 FROM factors"""
