"""Declared schemas.

Reading with a declared schema skips Spark's inference pass (a full scan of
JSON input) and makes an absent field read as NULL instead of failing the
analysis.  Partition columns are declared too, so a ticker such as
``004213`` stays text instead of being inferred as the integer 4213.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# One vendor snapshot document: the fields the factor jobs read.
SNAPSHOT_DDL = (
    "symbol STRING, timestamp STRING, "
    "quote STRUCT<c: DOUBLE, d: DOUBLE, dp: DOUBLE, h: DOUBLE, l: DOUBLE, o: DOUBLE, pc: DOUBLE, t: BIGINT>, "
    "profile STRUCT<country: STRING, currency: STRING, exchange: STRING, ipo: STRING, "
    "marketCapitalization: DOUBLE, name: STRING, shareOutstanding: DOUBLE, ticker: STRING>, "
    "candles STRUCT<c: ARRAY<DOUBLE>, h: ARRAY<DOUBLE>, l: ARRAY<DOUBLE>, o: ARRAY<DOUBLE>, "
    "s: STRING, t: ARRAY<BIGINT>, v: ARRAY<DOUBLE>>, "
    "metrics STRUCT<metric: STRUCT<peTTM: DOUBLE, epsAnnual: DOUBLE, revenuePerShareTTM: DOUBLE, "
    "beta: DOUBLE, dividendYieldIndicatedAnnual: DOUBLE>, metricType: STRING, symbol: STRING>"
)

SNAPSHOTS_DDL = "file_name STRING, " + SNAPSHOT_DDL

# Payload schemas of the four vendor endpoints.
QUOTE_DDL = "c DOUBLE, d DOUBLE, dp DOUBLE, h DOUBLE, l DOUBLE, o DOUBLE, pc DOUBLE, t BIGINT"
PROFILE_DDL = (
    "country STRING, currency STRING, exchange STRING, ipo STRING, marketCapitalization DOUBLE, "
    "name STRING, shareOutstanding DOUBLE, ticker STRING"
)
CANDLE_DDL = "c ARRAY<DOUBLE>, h ARRAY<DOUBLE>, l ARRAY<DOUBLE>, o ARRAY<DOUBLE>, s STRING, t ARRAY<BIGINT>, v ARRAY<DOUBLE>"
METRIC_DDL = (
    "metric STRUCT<peTTM: DOUBLE, epsAnnual: DOUBLE, revenuePerShareTTM: DOUBLE, beta: DOUBLE, "
    "dividendYieldIndicatedAnnual: DOUBLE>, metricType STRING, symbol STRING"
)

TABLE_DDL = {
    "venues": "venue STRING, venue_name STRING, tz STRING, currency STRING, session_open STRING, session_close STRING",
    "symbols": (
        "symbol STRING, company STRING, venue STRING, currency STRING, sector STRING, "
        "listed_on DATE, delisted_on DATE, shares_outstanding DOUBLE"
    ),
    "ticks": (
        "trade_id BIGINT, symbol STRING, ts TIMESTAMP, seq BIGINT, price DOUBLE, qty DOUBLE, "
        "venue STRING, conditions ARRAY<STRING>, received_at TIMESTAMP"
    ),
    "snapshots": SNAPSHOTS_DDL,
    "responses": (
        "response_id BIGINT, attempt_id BIGINT, symbol STRING, endpoint STRING, requested_at TIMESTAMP, "
        "status INT, latency_ms INT, body STRING, error STRING"
    ),
    "news": (
        "article_id BIGINT, symbol STRING, published_at TIMESTAMP, fetched_at TIMESTAMP, source STRING, "
        "category STRING, headline STRING, summary STRING, url STRING, sentiment DOUBLE"
    ),
    "corporate_actions": "action_id BIGINT, symbol STRING, ex_date DATE, split_ratio DOUBLE, cash_dividend DOUBLE",
}

# Factor table layouts (column order is the stored order).
PRICE_FACTORS_DDL = (
    "symbol STRING, trade_date DATE, close DOUBLE, prev_close DOUBLE, price_change_pct DOUBLE, ma_5 DOUBLE, ma_20 DOUBLE"
)
VOLUME_FACTORS_DDL = "symbol STRING, trade_date DATE, volume DOUBLE, avg_volume_7d DOUBLE, volume_spike_ratio DOUBLE"
IMPACT_FACTORS_DDL = (
    "symbol STRING, trade_date DATE, high DOUBLE, low DOUBLE, price_impact_factor DOUBLE, "
    "jump_risk_index BIGINT, abnormal_volume_index DOUBLE"
)
FUNDAMENTALS_DDL = (
    "symbol STRING, report_date DATE, pe_ratio DOUBLE, eps DOUBLE, revenue_per_share DOUBLE, market_cap DOUBLE"
)


def struct_of(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


def columns_of(ddl: str) -> list[str]:
    return [f.name for f in struct_of(ddl).fields]
