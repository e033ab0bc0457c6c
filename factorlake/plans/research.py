"""Research on the factor tables: strategy returns, monthly performance and a volatility forecast.

All of it works on closes adjusted for splits and dividends, so that corporate
actions do not count as gains or losses.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions.windows import by_symbol, trailing_rows
from factorlake.plans.factor_tables_sql import FACTORS_CTE_SQL
from factorlake.plans.market_quality import SPLIT_ADJUSTED_BARS_SQL, with_adjusted_prices
from factorlake.session import fresh_dir

#: A strategy holds the best bars of a date: one in this many.
HELD_ONE_IN = 5
#: Bars ahead over which volatility is forecast, and the first date that is not learned from.
HORIZON = 5
CUT = "2025-07-01"
#: Moves are compared by their logarithm; this keeps that of a zero move finite.
LEAST_MOVE = 1e-4


def factor_backtest(frame: DataFrame, actions: DataFrame) -> DataFrame:
    """Daily return and running value of a momentum and a low-volatility strategy.

    ``frame`` is the factor frame.  On every date a strategy holds the fifth of the
    symbols with the best signal (ties all count) until the next trading date.
    """
    signals = F.array(
        F.struct(F.lit("momentum").alias("strategy"), F.try_divide("close", "ma_20").alias("signal")),
        F.struct(F.lit("low_volatility").alias("strategy"), (-F.col("price_volatility_7d")).alias("signal")),
    )
    # one row per calendar day, so the window needs no partition key
    dates = frame.select("trade_date").distinct()
    dates = dates.withColumn("next_date", F.lead("trade_date").over(Window.orderBy("trade_date")))
    next_close = F.when(F.lead("trade_date").over(by_symbol()) == F.col("next_date"), F.lead("adj_close").over(by_symbol()))
    bars = with_adjusted_prices(frame.select("symbol", "trade_date", "close", "volume", signals.alias("signals")), actions)
    earned = bars.join(dates, "trade_date").withColumn("earned", F.try_divide(next_close, F.col("adj_close")) - 1)
    same_date = Window.partitionBy("strategy", "trade_date")
    held = (
        earned.select("trade_date", "earned", F.inline("signals"))
        .where("signal is not null")
        .withColumn("n", F.count("*").over(same_date))
        .withColumn("better", F.rank().over(same_date.orderBy(F.desc("signal"))) - 1)
        .where(F.col("better") * HELD_ONE_IN < F.col("n"))
    )
    daily = held.groupBy("strategy", "trade_date").agg(
        F.count("*").alias("holdings"), F.coalesce(F.avg("earned"), F.lit(0.0)).alias("daily_return")
    )
    so_far = Window.partitionBy("strategy").orderBy("trade_date")
    return daily.withColumn("value", F.product(1 + F.col("daily_return")).over(so_far))


def stock_performance_monthly(adjusted: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per symbol and month: return, deepest drawdown from the highest close so far, and the sector's mean return.

    ``adjusted`` are the bars with ``adj_close``; those without one do not count.
    """
    peak = F.max("adj_close").over(by_symbol())
    monthly = (
        adjusted.where("adj_close is not null")
        .withColumn("drawdown", F.try_divide("adj_close", peak) - 1)
        .groupBy("symbol", F.trunc("trade_date", "month").alias("month"))
        .agg(F.count("*").alias("bars"), F.max_by("adj_close", "trade_date").alias("last"), F.min("drawdown").alias("max_drawdown"))
    )
    before = F.lag("last").over(Window.partitionBy("symbol").orderBy("month"))
    returns = monthly.withColumn("month_return", F.try_divide("last", before) - 1)
    return (
        returns.join(symbols.select("symbol", "sector"), "symbol", "left")
        .withColumn("sector", F.coalesce("sector", F.lit("Unknown")))
        .withColumn("sector_return", F.avg("month_return").over(Window.partitionBy("sector", "month")))
        .select("symbol", "month", "bars", "month_return", "max_drawdown", "sector", "sector_return")
    )


def _indicators() -> dict:
    """What a forecast is made from, all known on the bar's own date; any of it may be NULL."""
    log = lambda move: F.log(move + LEAST_MOVE)
    recent = {f"move_{n}": log(F.avg("move").over(trailing_rows(n))) for n in (5, 20, 250)}
    return recent | {
        "volatility": log(F.col("price_volatility_7d")),
        "change": log(F.abs("price_change_pct") / 100),
        "jumps": F.col("jump_risk_index").cast("double"),
        "spike": F.log1p(F.abs("volume_spike_ratio")),
        "volume": F.signum("abnormal_volume_index") * F.log1p(F.abs("abnormal_volume_index")),
        "liquidity": F.col("liquidity_score"),
        "news": F.abs("news_sentiment_score"),
    }


def forecast_rows(enriched: DataFrame, actions: DataFrame) -> DataFrame:
    """Per bar: the indicators, ``realized`` (mean move of the next bars) and ``known_on``, the last of their dates."""
    ahead = by_symbol().rowsBetween(1, HORIZON)
    bars = with_adjusted_prices(enriched, actions)
    bars = bars.withColumn("move", F.abs(F.try_divide("adj_close", F.lag("adj_close").over(by_symbol())) - 1))
    return bars.select(
        "symbol", "trade_date", *(c.alias(name) for name, c in _indicators().items()),
        F.when(F.count("move").over(ahead) == HORIZON, F.avg("move").over(ahead)).alias("realized"),
        F.lead("trade_date", HORIZON).over(by_symbol()).alias("known_on"),
    )


def volatility_forecast_model(enriched: DataFrame, actions: DataFrame, cut: str = CUT) -> DataFrame:
    """Forecast of each bar's mean absolute move over the next five bars, from ``cut`` on.

    A linear model of its logarithm, so that rare jumps do not raise every forecast, is
    fitted on the bars whose next five all lie before ``cut``.  A missing indicator counts as zero and switches on a term of its own.  Without
    bars to learn from, ``predicted`` is NULL.
    """
    spark, path = enriched.sparkSession, fresh_dir(enriched.sparkSession, "forecast_rows")
    forecast_rows(enriched, actions).write.parquet(path)
    names = list(_indicators())
    inputs = [F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in names]
    inputs += [F.col(n).isNull().cast("double").alias(f"no_{n}") for n in names]
    rows = spark.read.parquet(path).select("symbol", "trade_date", "realized", "known_on", *inputs)
    rows = VectorAssembler(inputCols=names + [f"no_{n}" for n in names], outputCol="features").transform(rows)
    known = rows.where((F.col("known_on") < F.lit(cut).cast("date")) & F.col("realized").isNotNull())
    asked = rows.where(F.col("trade_date") >= F.lit(cut).cast("date"))
    if known.isEmpty():
        return asked.select("symbol", "trade_date", "realized", F.lit(None).cast("double").alias("predicted"))
    known = known.withColumn("label", F.log(F.col("realized") + LEAST_MOVE))
    model = LinearRegression(regParam=1e-3, solver="l-bfgs").fit(known)
    return model.transform(asked).select(
        "symbol", "trade_date", "realized", F.greatest(F.exp("prediction") - LEAST_MOVE, F.lit(0.0)).alias("predicted")
    )


FACTOR_BACKTEST_SQL = FACTORS_CTE_SQL + ", adjusted AS (" + SPLIT_ADJUSTED_BARS_SQL + """),
days AS (
  SELECT trade_date, lead(trade_date) OVER (ORDER BY trade_date) AS next_date FROM (SELECT DISTINCT trade_date FROM bars)
),
signals AS (
  SELECT 'momentum' AS strategy, symbol, trade_date, close / nullif(ma_20, 0) AS signal FROM factors
  UNION ALL
  SELECT 'low_volatility', symbol, trade_date, -price_volatility_7d FROM factors
),
held AS (
  SELECT * FROM signals WHERE signal IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY strategy, trade_date ORDER BY signal DESC) - 1
          < count(*) OVER (PARTITION BY strategy, trade_date) / 5
),
daily AS (
  SELECT h.strategy, h.trade_date, count(*) AS holdings,
         coalesce(avg(b.adj_close / nullif(a.adj_close, 0) - 1), 0) AS daily_return
  FROM held h JOIN days d ON d.trade_date = h.trade_date
  JOIN adjusted a ON a.symbol = h.symbol AND a.trade_date = h.trade_date
  LEFT JOIN adjusted b ON b.symbol = h.symbol AND b.trade_date = d.next_date
  GROUP BY 1, 2
)
SELECT *, product(1 + daily_return) OVER (PARTITION BY strategy ORDER BY trade_date) AS value FROM daily"""

STOCK_PERFORMANCE_MONTHLY_SQL = "WITH adjusted AS (" + SPLIT_ADJUSTED_BARS_SQL + """),
priced AS (
  SELECT symbol, trade_date, CAST(date_trunc('month', trade_date) AS DATE) AS month, adj_close,
         adj_close / nullif(max(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date), 0) - 1 AS drawdown
  FROM adjusted WHERE adj_close IS NOT NULL
),
monthly AS (
  SELECT symbol, month, count(*) AS bars, arg_max(adj_close, trade_date) AS last_close, min(drawdown) AS max_drawdown
  FROM priced GROUP BY 1, 2
),
returns AS (
  SELECT *, last_close / nullif(lag(last_close) OVER (PARTITION BY symbol ORDER BY month), 0) - 1 AS month_return
  FROM monthly
)
SELECT r.symbol, month, bars, month_return, max_drawdown, coalesce(sector, 'Unknown') AS sector,
       avg(month_return) OVER (PARTITION BY coalesce(sector, 'Unknown'), month) AS sector_return
FROM returns r LEFT JOIN symbols s ON s.symbol = r.symbol"""
