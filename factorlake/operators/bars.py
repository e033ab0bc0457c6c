"""Daily bars from overlapping snapshots.

Each fetch returns the trailing 30 days, so a bar arrives in many snapshots
and may be restated.  ``dedupe_bars`` keeps the latest fetch of every
``(symbol, trade_date)`` with a ``max_by`` aggregate: it is partially
aggregated on the map side, so the shuffle carries at most one row per bar
and map task, and a symbol with many snapshots does not skew it because the
grouping key includes the date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.operators.candles import CANDLE_ELEMENTS_SQL, FETCHED_AT_SQL, candle_elements, normalize_elements, scope_sql
from factorlake.timeutil import parse_fetch_time

BAR_VALUES = ["open", "high", "low", "close", "volume"]


def dated_elements(snapshots: DataFrame, tz: str = "UTC") -> DataFrame:
    return normalize_elements(candle_elements(snapshots), tz)


def dedupe_elements(elements: DataFrame) -> DataFrame:
    """One bar per (symbol, trade_date): the element of the latest fetch.

    Fetch order is the ``yyyyMMdd_HHmmss`` text (which sorts in time order),
    then the array position, so the choice is deterministic.  Returns the
    bar values plus fetched_at and quote_pc of the winning snapshot.
    """
    winner = F.max_by(
        F.struct(*BAR_VALUES, "fetched_at", "quote_pc"),
        F.struct("timestamp", "pos"),
    )
    return (
        elements.groupBy("symbol", "trade_date")
        .agg(winner.alias("w"))
        .select("symbol", "trade_date", *[F.col(f"w.{c}").alias(c) for c in BAR_VALUES + ["fetched_at", "quote_pc"]])
    )


def dedupe_bars(snapshots: DataFrame) -> DataFrame:
    """Exactly one daily bar per symbol and date, the latest fetch winning."""
    return dedupe_elements(dated_elements(snapshots)).select(
        "symbol", "trade_date", *BAR_VALUES, "fetched_at"
    )


def _as_timestamp_text(as_of: dt.datetime | str) -> tuple[str, str]:
    """``as_of`` as an ISO timestamp and as fetch-time text."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return as_of.isoformat(sep=" "), as_of.strftime("%Y%m%d_%H%M%S")


def snapshots_as_of(snapshots: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Snapshots fetched at or before ``as_of`` (a wall-clock time, no zone).

    The text comparison on ``timestamp`` is a necessary condition for a
    well-formed fetch time, and it is pushed into the Parquet scan; the exact
    test on the parsed time follows.
    """
    iso, text = _as_timestamp_text(as_of)
    return snapshots.where(F.col("timestamp") <= F.lit(text)).where(
        parse_fetch_time(F.col("timestamp")) <= F.lit(iso).cast("timestamp_ntz")
    )


def bars_as_of(snapshots: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The de-duplicated bars as they were known at fetch time ``as_of``."""
    return dedupe_bars(snapshots_as_of(snapshots, as_of)).select("symbol", "trade_date", *BAR_VALUES)


def lookback_filter(bars: DataFrame, as_of: dt.date | str, count: int = 30) -> DataFrame:
    """Bars with ``as_of - count days <= trade_date <= as_of`` (both ends kept)."""
    end = F.lit(str(as_of)).cast("date")
    return bars.where(F.col("trade_date").between(F.date_sub(end, count), end))


def restated_bars(snapshots: DataFrame) -> DataFrame:
    """Bars whose values differ between snapshots, first and final versions.

    Two grouping steps instead of a distinct-count over collected values:
    first one row per distinct value tuple (NULLs equal), then per bar.
    """
    el = dated_elements(snapshots)
    key = F.struct("timestamp", "pos")
    versions = el.groupBy("symbol", "trade_date", *BAR_VALUES).agg(
        F.min(key).alias("first_key"), F.max(key).alias("last_key")
    )
    return (
        versions.groupBy("symbol", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min_by(F.struct("close", "volume"), "first_key").alias("first"),
            F.max_by(F.struct("close", "volume"), "last_key").alias("final"),
        )
        .where(F.col("versions") > 1)
        .select(
            "symbol",
            "trade_date",
            F.col("first.close").alias("first_close"),
            F.col("final.close").alias("final_close"),
            F.col("first.volume").alias("first_volume"),
            F.col("final.volume").alias("final_volume"),
            "versions",
        )
    )


def _false_if_null(cond):
    return F.coalesce(cond, F.lit(False))


def bar_sanity_checks(bars: DataFrame) -> DataFrame:
    """De-duplicated bars failing a consistency check, with one flag per check."""
    o, h, lo, c, v = (F.col(x) for x in BAR_VALUES)
    t = _false_if_null
    missing = o.isNull() | h.isNull() | lo.isNull() | c.isNull() | v.isNull()
    bad_range = t(h < lo) | t(o < lo) | t(o > h) | t(c < lo) | t(c > h)
    bad_price = t(o <= 0) | t(h <= 0) | t(lo <= 0) | t(c <= 0)
    bad_volume = t(v < 0)
    return (
        bars.select(
            "symbol",
            "trade_date",
            missing.alias("missing"),
            bad_range.alias("bad_range"),
            bad_price.alias("bad_price"),
            bad_volume.alias("bad_volume"),
        )
        .where(F.col("missing") | F.col("bad_range") | F.col("bad_price") | F.col("bad_volume"))
    )


# DuckDB reference SQL: the de-duplicated bars as a CTE chain (``bars``).
DEDUPED_BARS_SQL = (
    CANDLE_ELEMENTS_SQL
    + """,
ranked_elements AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY timestamp DESC, pos DESC) AS rn
  FROM dated_elements
),
bars AS (
  SELECT symbol, trade_date, open, high, low, close, volume, fetched_at, quote_pc
  FROM ranked_elements WHERE rn = 1
)"""
)


def as_of_where_sql(as_of: str) -> str:
    """Condition selecting snapshots fetched at or before ``as_of``."""
    return f"({FETCHED_AT_SQL}) <= TIMESTAMP '{as_of}'"


def bar_ctes_sql(where: str | None = None) -> str:
    """``WITH`` clause defining ``bars`` over the snapshots matching ``where``."""
    return "WITH" + scope_sql(where) + DEDUPED_BARS_SQL


DEDUPE_BARS_SQL = bar_ctes_sql() + """
SELECT symbol, trade_date, open, high, low, close, volume, fetched_at FROM bars"""


def bars_as_of_sql(as_of: str) -> str:
    """Reference SQL for ``bars_as_of``."""
    return bar_ctes_sql(as_of_where_sql(as_of)) + """
SELECT symbol, trade_date, open, high, low, close, volume FROM bars"""


def lookback_filter_sql(as_of: str, count: int = 30) -> str:
    return bar_ctes_sql() + f"""
SELECT symbol, trade_date, open, high, low, close, volume FROM bars
WHERE trade_date BETWEEN DATE '{as_of}' - INTERVAL {count} DAY AND DATE '{as_of}'"""


RESTATED_BARS_SQL = "WITH" + scope_sql() + CANDLE_ELEMENTS_SQL + """,
versions AS (
  SELECT symbol, trade_date, open, high, low, close, volume,
         min((timestamp, pos)) AS first_key, max((timestamp, pos)) AS last_key
  FROM dated_elements
  GROUP BY symbol, trade_date, open, high, low, close, volume
)
SELECT symbol, trade_date,
       arg_min(struct_pack(c := close), first_key).c AS first_close,
       arg_max(struct_pack(c := close), last_key).c AS final_close,
       arg_min(struct_pack(v := volume), first_key).v AS first_volume,
       arg_max(struct_pack(v := volume), last_key).v AS final_volume,
       count(*) AS versions
FROM versions GROUP BY symbol, trade_date HAVING count(*) > 1"""

BAR_SANITY_CHECKS_SQL = bar_ctes_sql() + """,
flags AS (
  SELECT symbol, trade_date,
         (open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL) AS missing,
         (coalesce(high < low, false) OR coalesce(open < low, false) OR coalesce(open > high, false)
          OR coalesce(close < low, false) OR coalesce(close > high, false)) AS bad_range,
         (coalesce(open <= 0, false) OR coalesce(high <= 0, false) OR coalesce(low <= 0, false)
          OR coalesce(close <= 0, false)) AS bad_price,
         coalesce(volume < 0, false) AS bad_volume
  FROM bars
)
SELECT * FROM flags WHERE missing OR bad_range OR bad_price OR bad_volume"""
