"""Properties of the factor frame on generated bar series (values made up by hypothesis)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from factorlake.plans.factor_frame import factor_frame
from tests.helpers import canonical

BAR_DDL = "symbol STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE"

price = st.one_of(st.none(), st.floats(min_value=0.0, max_value=500.0, allow_nan=False).map(lambda x: round(x, 2)))
volume = st.one_of(st.none(), st.floats(min_value=0.0, max_value=1e7, allow_nan=False).map(lambda x: round(x, 0)))
series = st.lists(st.tuples(price, volume), min_size=1, max_size=40)


def _rows(symbol, values, start=dt.date(2024, 1, 1)):
    return [
        (symbol, start + dt.timedelta(days=i), c, None if c is None else c + 1, None if c is None else c - 1, c, v)
        for i, (c, v) in enumerate(values)
    ]


def _frame(spark, rows):
    return canonical([tuple(r) for r in factor_frame(spark.createDataFrame(rows, BAR_DDL)).collect()])


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(a=series, b=series)
def test_symbols_do_not_affect_each_other(spark, a, b):
    together = _frame(spark, _rows("A", a) + _rows("B", b))
    alone = _frame(spark, _rows("A", a)) + _frame(spark, _rows("B", b))
    assert together == canonical(alone)


@SETTINGS
@given(a=series, extra=st.tuples(price, volume))
def test_a_later_bar_never_changes_earlier_factors(spark, a, extra):
    before = _frame(spark, _rows("A", a))
    after = _frame(spark, _rows("A", a + [extra]))
    last_day = dt.date(2024, 1, 1) + dt.timedelta(days=len(a))
    assert [r for r in after if r[1] != last_day] == before


@SETTINGS
@given(a=series, seed=st.randoms())
def test_input_order_is_irrelevant(spark, a, seed):
    rows = _rows("A", a)
    shuffled = list(rows)
    seed.shuffle(shuffled)
    assert _frame(spark, rows) == _frame(spark, shuffled)
