"""Unnesting vendor candle blocks into bars.

A snapshot carries its daily bars as six parallel arrays (``t`` epoch
seconds, ``o h l c`` prices, ``v`` volume).  ``arrays_zip`` aligns them by
position and pads a short array with NULL; if any of the six arrays is NULL
the zip is NULL and the snapshot yields no element.  Everything here is a
generator plus projections, so it runs inside one whole-stage-codegen span
with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.numeric import nan_to_null
from factorlake.timeutil import epoch_seconds_utc_date, epoch_seconds_utc_ntz, parse_fetch_time

_ARRAYS = ("t", "o", "h", "l", "c", "v")
_NAMES = {"o": "open", "h": "high", "l": "low", "c": "close", "v": "volume"}


def candle_elements(snapshots: DataFrame) -> DataFrame:
    """One row per candle array position of every snapshot.

    Columns: file_name, symbol, timestamp (fetch time text), fetched_at
    (TIMESTAMP_NTZ), pos (1-based), t, open, high, low, close, volume and
    quote_pc (the snapshot's quoted previous close).
    """
    zipped = F.arrays_zip(*[F.col(f"candles.{a}").alias(a) for a in _ARRAYS])
    return (
        snapshots.select(
            "file_name",
            "symbol",
            "timestamp",
            F.col("quote.pc").alias("quote_pc"),
            F.posexplode(zipped).alias("pos0", "e"),
        )
        .select(
            "file_name",
            "symbol",
            "timestamp",
            parse_fetch_time(F.col("timestamp")).alias("fetched_at"),
            (F.col("pos0") + 1).cast("int").alias("pos"),
            F.col("e.t").alias("t"),
            *[F.col(f"e.{a}").alias(n) for a, n in _NAMES.items()],
            "quote_pc",
        )
    )


def explode_candles(snapshots: DataFrame) -> DataFrame:
    """Every candle element with the fetch it came from; nothing is dropped."""
    return candle_elements(snapshots).select(
        "file_name", "symbol", "fetched_at", "pos", "t", "open", "high", "low", "close", "volume"
    )


def trade_date_of(t, tz: str = "UTC"):
    """Calendar date in ``tz`` of the epoch-seconds instant ``t``."""
    if tz == "UTC":
        return epoch_seconds_utc_date(t)
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), epoch_seconds_utc_ntz(t)))


def normalize_elements(elements: DataFrame, tz: str = "UTC") -> DataFrame:
    """Dated bar rows from candle elements; elements without a time are dropped.

    Keeps the provenance columns (file_name, timestamp, fetched_at, pos,
    quote_pc) that de-duplication and the quote mode need.  NaN prices and
    volumes become NULL so that comparisons and means skip them.
    """
    return elements.where(F.col("t").isNotNull()).select(
        "file_name",
        "symbol",
        trade_date_of(F.col("t"), tz).alias("trade_date"),
        *[nan_to_null(F.col(n)).alias(n) for n in _NAMES.values()],
        "timestamp",
        "fetched_at",
        "pos",
        "quote_pc",
    )


def normalize_bars(snapshots: DataFrame, tz: str = "UTC") -> DataFrame:
    """Snapshot candles as dated bars (one row per element with a time)."""
    return normalize_elements(candle_elements(snapshots), tz).select(
        "file_name", "symbol", "trade_date", "open", "high", "low", "close", "volume"
    )


# DuckDB reference SQL over the raw ``snapshots`` table: candle elements
# with their fetch, then dated bars.  Shared by the bar and factor queries.
# ``snapshots_in_scope`` is the set of snapshots a query looks at.
FETCHED_AT_SQL = (
    "CASE WHEN regexp_full_match(timestamp, '[0-9]{8}_[0-9]{6}') "
    "THEN CAST(try_strptime(timestamp, '%Y%m%d_%H%M%S') AS TIMESTAMP) END"
)


def scope_sql(where: str | None = None) -> str:
    """CTE ``snapshots_in_scope``: all snapshots, or those matching ``where``."""
    cond = f" WHERE {where}" if where else ""
    return f"""
snapshots_in_scope AS (SELECT * FROM snapshots{cond}),"""


CANDLE_ELEMENTS_SQL = """
candle_positions AS (
  SELECT file_name, symbol, timestamp, quote.pc AS quote_pc, candles,
         unnest(generate_series(1, greatest(len(candles.t), len(candles.o), len(candles.h),
                                            len(candles.l), len(candles.c), len(candles.v)))) AS pos
  FROM snapshots_in_scope
  WHERE candles.t IS NOT NULL AND candles.o IS NOT NULL AND candles.h IS NOT NULL
    AND candles.l IS NOT NULL AND candles.c IS NOT NULL AND candles.v IS NOT NULL
),
candle_elements AS (
  SELECT file_name, symbol, timestamp,
         """ + FETCHED_AT_SQL + """ AS fetched_at,
         CAST(pos AS INTEGER) AS pos,
         candles.t[pos] AS t, candles.o[pos] AS open, candles.h[pos] AS high,
         candles.l[pos] AS low, candles.c[pos] AS close, candles.v[pos] AS volume,
         quote_pc
  FROM candle_positions
),
dated_elements AS (
  SELECT file_name, symbol,
         DATE '1970-01-01' + CAST(floor(t / 86400) AS INTEGER) AS trade_date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         timestamp, fetched_at, pos, quote_pc
  FROM candle_elements
  WHERE t IS NOT NULL
)"""

EXPLODE_CANDLES_SQL = (
    "WITH"
    + scope_sql()
    + CANDLE_ELEMENTS_SQL
    + """
SELECT file_name, symbol, fetched_at, pos, t, open, high, low, close, volume FROM candle_elements"""
)

NORMALIZE_BARS_SQL = (
    "WITH"
    + scope_sql()
    + CANDLE_ELEMENTS_SQL
    + """
SELECT file_name, symbol, trade_date, open, high, low, close, volume FROM dated_elements"""
)
