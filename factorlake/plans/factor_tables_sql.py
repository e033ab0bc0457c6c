"""Reference SQL (DuckDB) for the per-bar factor queries and factor tables.

Each statement builds the de-duplicated bars and the wide factor frame as
CTEs over the raw ``snapshots`` table, then projects one query's columns.
"""

from __future__ import annotations

from factorlake.operators.bars import bar_ctes_sql
from factorlake.operators.candles import scope_sql
from factorlake.operators.fundamentals import FUNDAMENTALS_CTE_SQL
from factorlake.numeric import rnd_sql
from factorlake.plans.factor_frame import FACTOR_FRAME_SQL

FACTORS_CTE_SQL = bar_ctes_sql() + FACTOR_FRAME_SQL


def _project(columns: str, source: str = "factors") -> str:
    return FACTORS_CTE_SQL + f"\nSELECT {columns} FROM {source}"


PRICE_FACTORS_SQL = _project("symbol, trade_date, close, prev_close, price_change_pct, ma_5, ma_20")
VOLUME_FACTORS_SQL = _project("symbol, trade_date, volume, avg_volume_7d, volume_spike_ratio")
IMPACT_FACTORS_SQL = _project(
    "symbol, trade_date, high, low, price_impact_factor, jump_risk_index, abnormal_volume_index"
)
FUNDAMENTALS_SQL = (
    "WITH"
    + scope_sql()
    + FUNDAMENTALS_CTE_SQL.lstrip(",")
    + "\nSELECT symbol, report_date, pe_ratio, eps, revenue_per_share, market_cap FROM fundamentals"
)
PREV_CLOSE_QUOTE_SQL = bar_ctes_sql() + f"""
SELECT symbol, trade_date, close, quote_pc, {rnd_sql("(close - quote_pc) / nullif(quote_pc, 0) * 100", 2)}
       AS price_change_pct
FROM bars"""

FACTOR_QUERY_SQL = {
    "prev_close_lag": _project("symbol, trade_date, close, prev_close"),
    "price_change_pct": _project("symbol, trade_date, close, prev_close, price_change_pct"),
    "prev_close_quote": PREV_CLOSE_QUOTE_SQL,
    "price_impact_factor": _project("symbol, trade_date, high, low, volume, price_impact_factor"),
    "jump_risk_flag": _project(
        "symbol, trade_date, close, prev_close, abs_return, CAST(jump_risk_flag AS INTEGER) AS jump_risk_flag"
    ),
    "jump_risk_index": _project("symbol, trade_date, jump_risk_index"),
    "ma_5": _project("symbol, trade_date, close, ma_5"),
    "ma_20": _project("symbol, trade_date, close, ma_20"),
    "avg_volume_7d": _project("symbol, trade_date, volume, avg_volume_7d"),
    "volume_spike_ratio": _project("symbol, trade_date, volume, avg_volume_7d, volume_spike_ratio"),
    "abnormal_volume_index": _project("symbol, trade_date, volume, abnormal_volume_index"),
    "price_volatility_7d": _project("symbol, trade_date, price_volatility_7d"),
    "price_factors": PRICE_FACTORS_SQL,
    "volume_factors": VOLUME_FACTORS_SQL,
    "impact_factors": IMPACT_FACTORS_SQL,
    "fundamentals": FUNDAMENTALS_SQL,
}
