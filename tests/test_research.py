"""Research queries, fetch attempts and joined factors on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from factorlake.jobs import market
from factorlake.plans import research
from factorlake.plans.enriched import with_liquidity_score
from factorlake.schemas import TABLE_DDL
from tests.conftest import duck_views
from tests.helpers import assert_same_rows

DAYS = [dt.date(2024, 1, d) for d in (30, 31)] + [dt.date(2024, 2, d) for d in (1, 2)]


def frame(spark, closes: dict[str, list]):
    rows = [(s, d, c, 1.0, 10.0, 0.01) for s, prices in closes.items() for d, c in zip(DAYS, prices) if c is not None]
    return spark.createDataFrame(
        rows, "symbol string, trade_date date, close double, volume double, ma_20 double, price_volatility_7d double"
    )


def no_actions(spark):
    return spark.createDataFrame([], TABLE_DDL["corporate_actions"])


def test_backtest_holds_the_best_fifth_until_the_next_trading_date(spark):
    closes = {s: [10.0 + i, 10.0 + i, 10.0 + i, 10.0 + i] for i, s in enumerate("ABCD")} | {"E": [20.0, 22.0, None, 11.0]}
    got = research.factor_backtest(frame(spark, closes), no_actions(spark)).where("strategy = 'momentum'")
    rows = [tuple(r)[1:] for r in got.orderBy("trade_date").collect()]
    # E leads at first and gains a tenth; it has no bar on the third date, when D leads; on the fourth nothing follows
    assert [r[1] for r in rows] == [1, 1, 1, 1]
    assert [r[2] for r in rows] == pytest.approx([0.1, 0.0, 0.0, 0.0])
    assert rows[-1][3] == pytest.approx(1.1)


def test_ties_are_all_held(spark):
    got = research.factor_backtest(frame(spark, {s: [10.0, 11.0] for s in "ABC"}), no_actions(spark))
    assert {r["holdings"] for r in got.collect()} == {3}


def test_monthly_performance(spark):
    bars = frame(spark, {"A": [10.0, 8.0, 12.0, 6.0], "B": [None, 4.0, 4.0, 5.0]}).withColumnRenamed("close", "adj_close")
    symbols = spark.createDataFrame([("A", "Energy")], "symbol string, sector string")
    got = {(r["symbol"], r["month"].month): r for r in research.stock_performance_monthly(bars, symbols).collect()}
    assert got["A", 1]["month_return"] is None and got["A", 1]["max_drawdown"] == pytest.approx(-0.2)
    assert got["A", 2]["month_return"] == pytest.approx(-0.25) and got["A", 2]["max_drawdown"] == pytest.approx(-0.5)
    assert got["B", 2]["sector"] == "Unknown" and got["B", 2]["sector_return"] == pytest.approx(0.25)


@pytest.mark.parametrize("job, sql", [
    (market.factor_backtest, research.FACTOR_BACKTEST_SQL),
    (market.stock_performance_monthly, research.STOCK_PERFORMANCE_MONTHLY_SQL),
])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_against_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), duck_views(path).sql(sql).fetchall())


def test_forecast_covers_every_later_bar(spark, small_dir):
    rows = market.volatility_forecast_model(spark, small_dir).collect()
    assert rows and all(r["predicted"] >= 0 and r["trade_date"] >= dt.date(2025, 7, 1) for r in rows)


def test_liquidity_is_the_mean_of_three_ranks(spark):
    rows = [("A", DAYS[0], 11.0, 9.0, 10.0, 300.0, 0.3), ("B", DAYS[0], 12.0, 8.0, 10.0, 200.0, 0.1),
            ("C", DAYS[0], 13.0, 7.0, 10.0, 100.0, 0.2), ("D", DAYS[0], 13.0, 7.0, 10.0, None, None)]
    ddl = "symbol string, trade_date date, high double, low double, close double, volume double, turnover_ratio double"
    got = {r["symbol"]: r["liquidity_score"] for r in with_liquidity_score(spark.createDataFrame(rows, ddl)).collect()}
    assert got == {"A": 1.0, "B": 0.3333, "C": 0.1667, "D": None}


def aggregated_bodies(df) -> list[str]:
    """Aggregates of the physical plan that carry response bodies."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.split("\n") if re.search(r"max_by\(CASE WHEN [^,]* THEN body#", line)]
