"""Bar buckets of the tick resampler."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from factorlake.operators.ticks import bar_start, resample_bars, resample_daily
from factorlake.sources import tables

UTC = dt.timezone.utc


@pytest.mark.parametrize(
    "resolution,expected",
    [
        ("5", dt.datetime(2024, 1, 10, 13, 5, tzinfo=UTC)),
        ("60", dt.datetime(2024, 1, 10, 13, 0, tzinfo=UTC)),
        ("D", dt.datetime(2024, 1, 10, tzinfo=UTC)),
        ("W", dt.datetime(2024, 1, 8, tzinfo=UTC)),
        ("M", dt.datetime(2024, 1, 1, tzinfo=UTC)),
    ],
)
def test_bucket_start(spark, resolution, expected):
    ts = dt.datetime(2024, 1, 10, 13, 7, 31, tzinfo=UTC)  # a Wednesday
    got = spark.createDataFrame([(ts,)], "ts TIMESTAMP").select(bar_start(F.col("ts"), resolution)).first()[0]
    assert got.astimezone(UTC) == expected


def test_unknown_resolution_is_rejected():
    with pytest.raises(ValueError):
        bar_start(F.col("ts"), "2H")


def test_daily_resolution_equals_daily_bars(spark, small_dir):
    ticks = tables.ticks(spark, small_dir)
    by_res = resample_bars(ticks, "D").select("symbol", "open", "high", "low", "close", "volume", "trades")
    daily = resample_daily(ticks).select("symbol", "open", "high", "low", "close", "volume", "trades")
    assert sorted(map(tuple, by_res.collect()), key=str) == sorted(map(tuple, daily.collect()), key=str)
