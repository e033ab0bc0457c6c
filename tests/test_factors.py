"""Factor values on a hand-computed example and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from factorlake.operators.bars import dedupe_bars
from factorlake.operators.candles import normalize_bars
from factorlake.plans.factor_frame import factor_frame

BAR_DDL = "symbol STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE"

# Symbol AAA with open = close, high = close + 1 and low = close - 2; the
# expected values were worked out by hand from the factor definitions.
DATES = ["2024-01-02", "2024-01-03", "2024-01-04", "2024-01-05", "2024-01-08",
         "2024-01-09", "2024-01-10", "2024-01-11", "2024-01-12", "2024-01-16"]
CLOSE = [100, 105, 98, 99, 110, 110, 104, 106, 107, 108]
VOLUME = [1000, 2000, 1500, 0, 4000, 1000, 3000, 2500, 1200, 1800]
EXPECTED = {
    "price_change_pct": [None, 5.00, -6.67, 1.02, 11.11, 0.00, -5.45, 1.92, 0.94, 0.93],
    "ma_5": [100.00, 102.50, 101.00, 100.50, 102.40, 104.40, 104.20, 105.80, 107.40, 107.00],
    "ma_20": [100.00, 102.50, 101.00, 100.50, 102.40, 103.67, 103.71, 104.00, 104.33, 104.70],
    "avg_volume_7d": [1000.00, 1500.00, 1500.00, 1125.00, 1700.00, 1583.33, 1785.71, 2000.00, 1885.71, 1928.57],
    "volume_spike_ratio": [1.00, 1.33, 1.00, 0.00, 2.35, 0.63, 1.68, 1.25, 0.64, 0.93],
    "price_impact_factor": [0.002997, 0.001499, 0.001999, 3.0, 0.000750, 0.002997, 0.001000, 0.001200, 0.002498,
                            0.001666],
    "jump_risk_index": [0, 0, 1, 1, 2, 2, 3, 3, 3, 2],
    "abnormal_volume_index": [None, 0.7061, 0.0, -1.3159, 1.5496, -0.4295, 0.8991, 0.4899, -0.4940, 0.0],
    "price_volatility_7d": [None, None, 0.082496, 0.059307, 0.074513, 0.065582, 0.066259, 0.060625, 0.058037,
                            0.048994],
}


def _bars(spark, rows):
    return spark.createDataFrame(
        [(s, dt.date.fromisoformat(d), o, h, lo, c, v) for s, d, o, h, lo, c, v in rows], BAR_DDL
    )


@pytest.fixture(scope="module")
def example(spark):
    rows = [("AAA", d, float(c), c + 1.0, c - 2.0, float(c), float(v)) for d, c, v in zip(DATES, CLOSE, VOLUME)]
    return factor_frame(_bars(spark, rows)).orderBy("trade_date").collect()


@pytest.mark.parametrize("column", sorted(EXPECTED))
def test_worked_example(example, column):
    assert [r[column] for r in example] == EXPECTED[column]


def test_move_of_exactly_five_percent_is_not_a_jump(example):
    assert example[1]["abs_return"] == 0.05
    assert example[1]["jump_risk_flag"] == 0


def test_single_bar_symbol(spark):
    row = factor_frame(_bars(spark, [("ONE", "2024-01-02", 5.0, 6.0, 4.0, 5.0, 10.0)])).first()
    assert row["ma_5"] == 5.0 and row["ma_20"] == 5.0 and row["avg_volume_7d"] == 10.0
    assert row["price_change_pct"] is None and row["abnormal_volume_index"] is None
    assert row["jump_risk_index"] == 0


def test_zero_and_null_prev_close(spark):
    rows = [("Z", "2024-01-02", 0.0, 0.0, 0.0, 0.0, 1.0), ("Z", "2024-01-03", 1.0, 1.0, 1.0, 1.0, 1.0),
            ("Z", "2024-01-04", None, None, None, None, 1.0), ("Z", "2024-01-05", 2.0, 2.0, 2.0, 2.0, 1.0)]
    out = factor_frame(_bars(spark, rows)).orderBy("trade_date").collect()
    assert [r["price_change_pct"] for r in out] == [None, None, None, None]
    assert [r["jump_risk_flag"] for r in out] == [0, 0, 0, 0]


def test_constant_volume_gives_zero_abnormal_volume(spark):
    rows = [("C", f"2024-02-{d:02d}", 1.0, 1.0, 1.0, 1.0, 500.0) for d in range(1, 12)]
    out = factor_frame(_bars(spark, rows)).orderBy("trade_date").collect()
    assert out[0]["abnormal_volume_index"] is None
    assert all(r["abnormal_volume_index"] == 0.0 for r in out[1:])


def test_seven_zero_volumes_give_null_spike_ratio(spark):
    rows = [("V", f"2024-03-{d:02d}", 1.0, 1.0, 1.0, 1.0, 0.0) for d in range(1, 9)]
    out = factor_frame(_bars(spark, rows)).orderBy("trade_date").collect()
    assert all(r["volume_spike_ratio"] is None for r in out)


def test_null_close_takes_a_row_but_not_the_mean(spark):
    rows = [("N", "2024-01-01", 1.0, 1.0, 1.0, 10.0, 1.0), ("N", "2024-01-02", 1.0, 1.0, 1.0, None, 1.0),
            ("N", "2024-01-03", 1.0, 1.0, 1.0, 20.0, 1.0)]
    out = factor_frame(_bars(spark, rows)).orderBy("trade_date").collect()
    assert out[2]["ma_5"] == 15.0


def test_long_series_drops_old_rows(spark):
    rows = [("L", (dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat(), 1.0, 1.0, 1.0, float(i), 1.0)
            for i in range(40)]
    last = factor_frame(_bars(spark, rows)).orderBy(F.col("trade_date").desc()).first()
    assert last["ma_20"] == pytest.approx(sum(range(20, 40)) / 20)


SNAP_DDL = (
    "file_name STRING, symbol STRING, timestamp STRING, quote STRUCT<pc: DOUBLE>, "
    "profile STRUCT<marketCapitalization: DOUBLE>, candles STRUCT<c: ARRAY<DOUBLE>, h: ARRAY<DOUBLE>, "
    "l: ARRAY<DOUBLE>, o: ARRAY<DOUBLE>, s: STRING, t: ARRAY<BIGINT>, v: ARRAY<DOUBLE>>, "
    "metrics STRUCT<metric: STRUCT<peTTM: DOUBLE, epsAnnual: DOUBLE, revenuePerShareTTM: DOUBLE>>"
)


def _snapshot(fname, sym, ts, t, c, v, pc=105.0):
    return (fname, sym, ts, (pc,), (50000.0,), (c, [x + 1 for x in c], [x - 2 for x in c], c, "ok", t, v),
            ((24.5, 4.0, 31.25),))


def test_short_arrays_pad_with_null_and_session_zone_does_not_matter(spark):
    snaps = spark.createDataFrame(
        [_snapshot("AAA_20240104_220000.json", "AAA", "20240104_220000", [1704153600, 1704240000, 1704326400],
                   [100.0, 105.0, 98.0], [1000.0, 2000.0])],
        SNAP_DDL,
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = sorted(tuple(r) for r in normalize_bars(snaps).collect())
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(tuple(r) for r in normalize_bars(snaps).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ny == utc
    assert [r[2] for r in utc] == [dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4)]
    assert utc[2][-1] is None


def test_later_fetch_wins_and_replay_changes_nothing(spark):
    first = _snapshot("A_1.json", "AAA", "20240103_220000", [1704153600], [100.0], [1000.0])
    later = _snapshot("A_2.json", "AAA", "20240104_220000", [1704153600], [100.0], [1500.0])
    snaps = spark.createDataFrame([first, later], SNAP_DDL)
    once = [tuple(r) for r in dedupe_bars(snaps).collect()]
    twice = [tuple(r) for r in dedupe_bars(snaps.unionByName(snaps)).collect()]
    assert once == twice
    assert once[0][6] == 1500.0
