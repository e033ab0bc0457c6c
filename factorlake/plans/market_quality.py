"""Research inputs around the factor tables: prices from trades, adjusted bars, daily coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions.windows import by_symbol
from factorlake.operators.bars import DEDUPE_BARS_SQL, bar_ctes_sql
from factorlake.operators.dimensions import checked_broadcast
from factorlake.operators.fundamentals import FUNDAMENTALS_CTE_SQL
from factorlake.operators.ticks import LOCAL_SESSION_BARS_SQL, USABLE_TRADES_CTE_SQL, tick_dedupe, usable
from factorlake.plans.factor_tables_sql import FACTORS_CTE_SQL
from factorlake.timeutil import local_date


def intraday_vwap_factors(ticks: DataFrame, symbols: DataFrame, venues: DataFrame, bars: DataFrame) -> DataFrame:
    """Per symbol and local session date: VWAP, trades, share of odd lots, and the vendor bar's close.

    One report per trade counts; ticks without price or positive quantity, or of
    unknown symbols, do not.  ``bars`` are the de-duplicated vendor bars.
    """
    zones = checked_broadcast(symbols.select("symbol", "venue").join(venues.select("venue", "tz"), "venue").drop("venue"))
    odd = F.array_contains("conditions", "odd_lot").alias("odd_lot")
    reports = usable(ticks).select("trade_id", "symbol", "ts", "price", "qty", odd).join(zones, "symbol")
    trades = tick_dedupe(reports, ["trade_id", "symbol", "ts", "price", "qty", "odd_lot", "tz"])
    daily = trades.groupBy("symbol", local_date(F.col("ts"), F.col("tz")).alias("trade_date")).agg(
        (F.sum(F.col("price") * F.col("qty")) / F.sum("qty")).alias("vwap"),
        F.count("*").alias("trades"),
        (F.count_if("odd_lot") / F.count("*")).alias("odd_lot_share"),
    )
    return daily.join(bars.select("symbol", "trade_date", F.col("close").alias("vendor_close")), ["symbol", "trade_date"], "left")


def with_adjusted_prices(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """``bars`` with ``adj_close`` and ``adj_volume``: close and volume on the scale of each symbol's last bar.

    An action changes the bars before its ``ex_date``, if that is no later than the
    last bar.  Splits divide the close and multiply the volume; a dividend takes
    from the close its share of the last close before ``ex_date``.  A symbol has
    few actions, so they are attached to its bars as one list.
    """
    # the last close before each ex_date: actions take part in the running window, ahead of that day's bar
    prices = bars.select("symbol", F.col("trade_date").alias("d"), F.lit(1).alias("kind"), "close")
    events = actions.dropDuplicates(["action_id"]).select(
        "symbol", F.col("ex_date").alias("d"), F.lit(0).alias("kind"), "action_id", "split_ratio", "cash_dividend"
    )
    series = Window.partitionBy("symbol")
    before = series.orderBy("d", "kind", "action_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = (
        prices.unionByName(events, allowMissingColumns=True)
        .withColumn("p", F.last("close", ignorenulls=True).over(before))
        .withColumn("last_bar", F.max(F.when(F.col("kind") == 1, F.col("d"))).over(series))
        .where("kind = 0 and d <= last_bar")
    )
    split = F.when(F.col("split_ratio") > 0, F.col("split_ratio")).otherwise(1.0)
    paid = (F.col("cash_dividend") > 0) & (F.col("cash_dividend") < F.col("p"))
    kept = F.when(paid, 1 - F.col("cash_dividend") / F.col("p")).otherwise(1.0)
    step = F.struct(F.col("d").alias("d"), "action_id", (kept / split).alias("price"), split.alias("volume"))
    steps = known.groupBy("symbol").agg(F.sort_array(F.collect_list(step)).alias("steps"))

    def factor(name: str):
        later = F.filter(F.coalesce("steps", F.array()), lambda a: a["d"] > F.col("trade_date"))
        return F.aggregate(later, F.lit(1.0), lambda x, a: x * a[name])

    adjusted = {"adj_close": F.col("close") * factor("price"), "adj_volume": F.col("volume") * factor("volume")}
    return bars.join(steps, "symbol", "left").withColumns(adjusted).drop("steps")


def split_adjusted_bars(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Closes and volumes of the de-duplicated ``bars``, as traded and adjusted for splits and dividends."""
    return with_adjusted_prices(bars.select("symbol", "trade_date", "close", "volume"), actions)


def missing_history_requests(symbols: DataFrame, bars: DataFrame, session_bars: DataFrame) -> DataFrame:
    """The candle request that closes each hole in the vendor history of the listed symbols.

    A venue trades on the dates on which any of its symbols has a vendor bar or trades of
    its own.  A hole is a run of such dates, however far apart, without a bar of a symbol
    that was listed then.
    """
    traded = bars.select("symbol", "trade_date").unionByName(session_bars.select("symbol", "trade_date"))
    venue_of = checked_broadcast(symbols.select("symbol", "venue"))
    # One row per venue; its dates are bounded by the calendar.
    calendar = traded.join(venue_of, "symbol").groupBy("venue").agg(F.sort_array(F.collect_set("trade_date")).alias("dates"))
    days = symbols.join(calendar, "venue").select("symbol", "listed_on", "delisted_on", F.posexplode("dates").alias("day", "trade_date"))
    listed = (F.col("listed_on") <= F.col("trade_date")) & (F.col("delisted_on").isNull() | (F.col("delisted_on") > F.col("trade_date")))
    missed = days.where(listed).join(bars.select("symbol", "trade_date"), ["symbol", "trade_date"], "left_anti")
    # Within a run the number of the date and that of the row grow alike.
    hole = missed.withColumn("run", F.col("day") - F.row_number().over(by_symbol())).groupBy("symbol", "run")
    epoch = lambda date: (F.unix_date(date).cast("long") * 86400)
    return hole.agg(
        F.min("trade_date").alias("from_date"), F.max("trade_date").alias("to_date"), F.count("*").alias("missing_days")
    ).select(
        "symbol", "from_date", "to_date", "missing_days",
        epoch("from_date").alias("from_epoch"), epoch("to_date").alias("to_epoch"), F.lit("D").alias("resolution"),
    )


def factor_coverage_daily(frame: DataFrame, session_dates: DataFrame, symbols: DataFrame, reports: DataFrame) -> DataFrame:
    """Per trading date, the shares of listed symbols with a bar, complete factors and fundamentals.

    ``frame`` is the factor frame, ``session_dates(trade_date)`` adds days with trades
    but no vendor bar.  Listings are counted as a running sum of changes over the
    calendar, not by comparing every symbol with every date.
    """
    first_report = reports.groupBy("symbol").agg(F.min("report_date").alias("reported_on"))
    listed = symbols.join(first_report, "symbol", "left").select("symbol", "listed_on", "delisted_on", "reported_on")

    def change(start, amount_of: str) -> DataFrame:
        spans = listed.select(start.alias("start"), F.col("delisted_on").alias("end")).where("start is not null and (end is null or start < end)")
        days = spans.select(F.col("start").alias("trade_date"), F.lit(1).alias(amount_of))
        return days.unionAll(spans.where("end is not null").select("end", F.lit(-1)))

    reported = F.when(F.col("reported_on").isNotNull(), F.greatest("listed_on", "reported_on"))
    whole = ["price_change_pct", "volume_spike_ratio", "abnormal_volume_index"]
    complete = F.lit(True)
    for column in whole:
        complete = complete & F.col(column).isNotNull()
    bars = (
        frame.join(checked_broadcast(listed.select("symbol", "listed_on", "delisted_on")), "symbol", "left")
        .withColumn("counts", F.coalesce((F.col("listed_on") <= F.col("trade_date")) & (F.col("delisted_on").isNull() | (F.col("delisted_on") > F.col("trade_date"))), F.lit(False)))
        .groupBy("trade_date")
        .agg(F.count_if("counts").alias("bars"), F.count_if(F.col("counts") & complete).alias("factors"))
    )
    days = bars.unionByName(session_dates.select("trade_date").distinct(), allowMissingColumns=True)
    days = days.withColumn("traded", F.lit(1))
    for part in (change(F.col("listed_on"), "listed"), change(reported, "reported")):
        days = days.unionByName(part, allowMissingColumns=True)
    sums = [F.sum(c).alias(c) for c in ("bars", "factors", "traded", "listed", "reported")]
    # one row per calendar day, so the running sum needs no partition key
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = days.groupBy("trade_date").agg(*sums)
    for column in ("listed", "reported"):
        daily = daily.withColumn(column, F.coalesce(F.sum(column).over(so_far), F.lit(0)))
    share = lambda c: F.try_divide(F.coalesce(c, F.lit(0)).cast("double"), F.col("listed").cast("double"))
    return daily.where("traded is not null").select(
        "trade_date", "listed",
        share("bars").alias("bar_share"), share("factors").alias("factor_share"), share("reported").alias("fundamentals_share"),
    )


INTRADAY_VWAP_FACTORS_SQL = bar_ctes_sql() + "," + USABLE_TRADES_CTE_SQL + """,
odd_lots AS (SELECT trade_id, bool_or(list_contains(conditions, 'odd_lot')) AS odd FROM ticks GROUP BY 1),
daily AS (
  SELECT t.symbol, CAST(timezone(v.tz, t.ts) AS DATE) AS trade_date, sum(price * qty) / sum(qty) AS vwap,
         count(*) AS trades, count(*) FILTER (odd) / count(*) AS odd_lot_share
  FROM trades t JOIN odd_lots USING (trade_id) JOIN symbols s ON t.symbol = s.symbol JOIN venues v ON s.venue = v.venue
  GROUP BY 1, 2
)
SELECT d.*, b.close AS vendor_close FROM daily d LEFT JOIN bars b USING (symbol, trade_date)"""

#: Adjusts the rows of a CTE ``bars``.
ADJUSTED_SQL = """,
actions AS (SELECT DISTINCT ON (action_id) * FROM corporate_actions),
priced AS (
  SELECT a.symbol, a.ex_date, a.split_ratio AS r, a.cash_dividend AS d,
         (SELECT arg_max(b.close, b.trade_date) FROM bars b
          WHERE b.symbol = a.symbol AND b.trade_date < a.ex_date AND b.close IS NOT NULL) AS p
  FROM actions a WHERE a.ex_date <= (SELECT max(trade_date) FROM bars b WHERE b.symbol = a.symbol)
),
steps AS (
  SELECT symbol, ex_date, CASE WHEN r > 0 THEN r ELSE 1 END AS split,
         CASE WHEN d > 0 AND d < p THEN 1 - d / p ELSE 1 END AS kept
  FROM priced
)
SELECT b.symbol, b.trade_date, any_value(b.close) AS close, any_value(b.volume) AS volume,
       any_value(b.close) * coalesce(product(kept / split), 1) AS adj_close,
       any_value(b.volume) * coalesce(product(split), 1) AS adj_volume
FROM bars b LEFT JOIN steps s ON s.symbol = b.symbol AND s.ex_date > b.trade_date
GROUP BY 1, 2"""

SPLIT_ADJUSTED_BARS_SQL = bar_ctes_sql() + ADJUSTED_SQL

FACTOR_COVERAGE_DAILY_SQL = FACTORS_CTE_SQL + FUNDAMENTALS_CTE_SQL + """,
dates AS (SELECT trade_date FROM bars UNION SELECT trade_date FROM (""" + LOCAL_SESSION_BARS_SQL + """)),
first_reports AS (SELECT symbol, min(report_date) AS reported_on FROM fundamentals GROUP BY 1),
listings AS (
  SELECT d.trade_date, s.symbol, f.symbol IS NOT NULL AS has_bar, r.reported_on <= d.trade_date AS reported,
         f.price_change_pct IS NOT NULL AND f.volume_spike_ratio IS NOT NULL
         AND f.abnormal_volume_index IS NOT NULL AS complete
  FROM dates d
  LEFT JOIN symbols s ON s.listed_on <= d.trade_date AND (s.delisted_on IS NULL OR s.delisted_on > d.trade_date)
  LEFT JOIN factors f ON f.symbol = s.symbol AND f.trade_date = d.trade_date
  LEFT JOIN first_reports r ON r.symbol = s.symbol
)
SELECT trade_date, count(symbol) AS listed,
       count(*) FILTER (has_bar AND symbol IS NOT NULL) / nullif(count(symbol), 0) AS bar_share,
       count(*) FILTER (complete AND symbol IS NOT NULL) / nullif(count(symbol), 0) AS factor_share,
       count(*) FILTER (reported AND symbol IS NOT NULL) / nullif(count(symbol), 0) AS fundamentals_share
FROM listings GROUP BY 1"""

MISSING_HISTORY_REQUESTS_SQL = f"""
WITH vendor AS (SELECT symbol, trade_date FROM ({DEDUPE_BARS_SQL})),
traded AS (SELECT * FROM vendor UNION SELECT symbol, trade_date FROM ({LOCAL_SESSION_BARS_SQL})),
calendar AS (
  SELECT venue, trade_date, row_number() OVER (PARTITION BY venue ORDER BY trade_date) AS day
  FROM (SELECT DISTINCT s.venue, t.trade_date FROM traded t JOIN symbols s ON s.symbol = t.symbol)
),
missed AS (
  SELECT s.symbol, c.trade_date, c.day - row_number() OVER (PARTITION BY s.symbol ORDER BY c.trade_date) AS run
  FROM symbols s JOIN calendar c ON c.venue = s.venue
  WHERE s.listed_on <= c.trade_date AND (s.delisted_on IS NULL OR s.delisted_on > c.trade_date)
    AND NOT EXISTS (SELECT 1 FROM vendor v WHERE v.symbol = s.symbol AND v.trade_date = c.trade_date)
)
SELECT symbol, min(trade_date) AS from_date, max(trade_date) AS to_date, count(*) AS missing_days,
       CAST(epoch(min(trade_date)) AS BIGINT) AS from_epoch, CAST(epoch(max(trade_date)) AS BIGINT) AS to_epoch,
       'D' AS resolution
FROM missed GROUP BY symbol, run"""
