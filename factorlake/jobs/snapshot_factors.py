"""Jobs over vendor snapshots: bars, per-bar factors and factor tables.

Each job takes ``(spark, tables_dir)`` and reads ``snapshots`` (and
``news`` where stated) from ``tables_dir``.  Jobs with a point in time use
the module's default times; the library functions take any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.operators import bars as B
from factorlake.operators import candles as C
from factorlake.operators.fundamentals import fundamentals as fundamentals_of
from factorlake.operators.fundamentals import fundamentals_asof as attach_fundamentals
from factorlake.plans import enriched as E
from factorlake.plans import lake
from factorlake.plans.factor_frame import factor_frame, impact_factors, price_factors, volume_factors
from factorlake.schemas import FUNDAMENTALS_DDL, IMPACT_FACTORS_DDL, PRICE_FACTORS_DDL, VOLUME_FACTORS_DDL
from factorlake.session import fresh_dir
from factorlake.sources import tables

# Default points in time of the as-of jobs (fetch-clock wall time).
AS_OF = "2025-01-01 00:00:00"
LOOKBACK_AS_OF = "2025-06-30"
LOOKBACK_DAYS = 30
VERSION_A = "2024-07-01 00:00:00"
VERSION_B = "2025-01-01 00:00:00"

# Factor tables are partitioned by symbol and the trade (or report) year.
BAR_TABLE_PARTITIONS = ["symbol", "trade_year"]
FUNDAMENTALS_PARTITIONS = ["symbol", "report_year"]
ENRICHED_PARTITIONS = ["trade_month"]


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.snapshots(spark, tables_dir)


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.dedupe_elements(B.dated_elements(_snapshots(spark, tables_dir)))


def _frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return factor_frame(_bars(spark, tables_dir))


def explode_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.explode_candles(_snapshots(spark, tables_dir))


def normalize_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.normalize_bars(_snapshots(spark, tables_dir), tz="UTC")


def dedupe_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.dedupe_bars(_snapshots(spark, tables_dir))


def bars_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bars_as_of(_snapshots(spark, tables_dir), AS_OF)


def lookback_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = B.dedupe_bars(_snapshots(spark, tables_dir))
    return B.lookback_filter(bars, LOOKBACK_AS_OF, LOOKBACK_DAYS).select("symbol", "trade_date", *B.BAR_VALUES)


def restated_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.restated_bars(_snapshots(spark, tables_dir))


def bar_sanity_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bar_sanity_checks(B.dedupe_bars(_snapshots(spark, tables_dir)))


def prev_close_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _frame(spark, tables_dir).select("symbol", "trade_date", "close", "prev_close")


def price_change_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _frame(spark, tables_dir).select("symbol", "trade_date", "close", "prev_close", "price_change_pct")


def prev_close_quote(spark: SparkSession, tables_dir: str) -> DataFrame:
    frame = factor_frame(_bars(spark, tables_dir), prev_close="quote")
    return frame.select("symbol", "trade_date", "close", F.col("prev_close").alias("quote_pc"), "price_change_pct")


def price_impact_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _frame(spark, tables_dir).select("symbol", "trade_date", "high", "low", "volume", "price_impact_factor")


def jump_risk_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _frame(spark, tables_dir).select(
        "symbol", "trade_date", "close", "prev_close", "abs_return", F.col("jump_risk_flag").cast("int")
    )


def jump_risk_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _frame(spark, tables_dir).select("symbol", "trade_date", "jump_risk_index")


def ma_5(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _frame(spark, tables_dir).select("symbol", "trade_date", "close", "ma_5")


def ma_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _frame(spark, tables_dir).select("symbol", "trade_date", "close", "ma_20")


def avg_volume_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _frame(spark, tables_dir).select("symbol", "trade_date", "volume", "avg_volume_7d")


def volume_spike_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _frame(spark, tables_dir).select(
        "symbol", "trade_date", "volume", "avg_volume_7d", "volume_spike_ratio"
    )


def abnormal_volume_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _frame(spark, tables_dir).select("symbol", "trade_date", "volume", "abnormal_volume_index")


def price_volatility_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _frame(spark, tables_dir).select("symbol", "trade_date", "price_volatility_7d")


def _write_and_read(spark, df, name, ddl, partitions):
    path = fresh_dir(spark, name)
    lake.write_table(df, path, partitions)
    return lake.read_lake_table(spark, path, ddl, partitions)


def price_factors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PriceFactors, written partitioned by symbol and year, read back."""
    df = price_factors(_frame(spark, tables_dir))
    return _write_and_read(spark, df, "price_factors", PRICE_FACTORS_DDL, BAR_TABLE_PARTITIONS)


def volume_factors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = volume_factors(_frame(spark, tables_dir))
    return _write_and_read(spark, df, "volume_factors", VOLUME_FACTORS_DDL, BAR_TABLE_PARTITIONS)


def impact_factors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = impact_factors(_frame(spark, tables_dir))
    return _write_and_read(spark, df, "impact_factors", IMPACT_FACTORS_DDL, BAR_TABLE_PARTITIONS)


def fundamentals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = fundamentals_of(_snapshots(spark, tables_dir))
    return _write_and_read(spark, df, "fundamentals", FUNDAMENTALS_DDL, FUNDAMENTALS_PARTITIONS)


def fundamentals_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps = _snapshots(spark, tables_dir)
    bars = _bars(spark, tables_dir).select("symbol", "trade_date")
    return attach_fundamentals(bars, fundamentals_of(snaps)).select(
        "symbol", "trade_date", "report_date", "pe_ratio", "eps", "revenue_per_share", "market_cap"
    )


def turnover_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.turnover_ratio(_snapshots(spark, tables_dir))


def composite_liquidity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.composite_liquidity_score(_snapshots(spark, tables_dir))


def enriched_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched table, written partitioned by trade month, read back."""
    df = E.enriched_factors(_snapshots(spark, tables_dir), tables.news(spark, tables_dir))
    path = fresh_dir(spark, "enriched_factors")
    lake.write_table(df, path, ENRICHED_PARTITIONS)
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    return lake.read_lake_table(spark, path, ddl, ENRICHED_PARTITIONS)


def enriched_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.enriched_as_of(_snapshots(spark, tables_dir), AS_OF)
