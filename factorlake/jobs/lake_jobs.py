"""Jobs that write and maintain tables, and the streaming jobs.

Outputs go to fresh folders under the session's shared checkpoint folder.
Streaming jobs read the raw table file of ``tables_dir`` as their feed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.jobs.snapshot_factors import BAR_TABLE_PARTITIONS, _frame
from factorlake.plans import lake
from factorlake.plans.daily_run import daily_run
from factorlake.plans.factor_frame import price_factors
from factorlake.plans.refresh import backfill_by_fetch_day as backfill
from factorlake.plans.refresh import refresh_factor_lake
from factorlake.schemas import PRICE_FACTORS_DDL
from factorlake.session import fresh_dir
from factorlake.sources import tables
from factorlake.streaming import streams

# Default lookup of the factor_lookup job.
LOOKUP_SYMBOLS = ["QHTVX", "004213"]
LOOKUP_START, LOOKUP_END = "2024-03-01", "2024-09-30"
ZORDER_COLUMNS = ["trade_date", "close"]


def _price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_factors(_frame(spark, tables_dir))


def write_factor_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fresh_dir(spark, "price_factors")
    lake.write_table(_price_rows(spark, tables_dir), path, BAR_TABLE_PARTITIONS)
    return lake.read_lake_table(spark, path, PRICE_FACTORS_DDL, BAR_TABLE_PARTITIONS)


def write_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fresh_dir(spark, "by_symbol")
    lake.write_by_symbol(_price_rows(spark, tables_dir), path)
    return lake.read_lake_table(spark, path, PRICE_FACTORS_DDL, ["symbol"])


def write_to_object_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes price factors partitioned by symbol to a new folder under ``FACTOR_STORE_URI``.

    Without that environment variable the session's shared folder takes its place.
    """
    store = os.environ.get("FACTOR_STORE_URI")
    uri = f"{store.rstrip('/')}/price_factors-{uuid.uuid4().hex}" if store else fresh_dir(spark, "object_store")
    lake.write_to_uri(_price_rows(spark, tables_dir), uri)
    return lake.read_lake_table(spark, uri, PRICE_FACTORS_DDL, ["symbol"], options=lake.object_store_options())


def zorder_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price factors, written in no order and then clustered by date and close.

    Every file of the first table holds rows of all kinds, so a filter on a date or a
    close has to read them all.
    """
    src, dst = fresh_dir(spark, "price_factors"), fresh_dir(spark, "price_factors_zorder")
    unordered = _price_rows(spark, tables_dir).repartition(lake.writer_tasks(spark), F.xxhash64("symbol", "trade_date"))
    lake.write_table(unordered, src, ["trade_year"], cluster=False)
    return lake.zorder_table(spark, src, dst, PRICE_FACTORS_DDL, ["trade_year"], ZORDER_COLUMNS)


def factor_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fresh_dir(spark, "price_factors")
    lake.write_table(_price_rows(spark, tables_dir), path, BAR_TABLE_PARTITIONS)
    return lake.factor_lookup(spark, path, PRICE_FACTORS_DDL, LOOKUP_SYMBOLS, LOOKUP_START, LOOKUP_END)


def symbol_history_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same lookup on a table with one folder per year, whatever the number of symbols."""
    path = fresh_dir(spark, "price_history")
    lake.write_lookup_table(_price_rows(spark, tables_dir), path, ["trade_year"], ["symbol"])
    return lake.factor_lookup(spark, path, PRICE_FACTORS_DDL, LOOKUP_SYMBOLS, LOOKUP_START, LOOKUP_END, ("trade_year",))


def factor_lake_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_factor_lake(spark, tables.snapshots(spark, tables_dir), fresh_dir(spark, "lake"))


def scheduled_daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_run(
        spark,
        tables.responses(spark, tables_dir),
        tables.snapshots(spark, tables_dir),
        fresh_dir(spark, "raw"),
        fresh_dir(spark, "ingest_failures"),
        fresh_dir(spark, "lake"),
    )


def incremental_factor_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = streams.read_table_feed(spark, tables_dir, "snapshots")
    return streams.incremental_factor_refresh(spark, feed, fresh_dir(spark, "lake"), fresh_dir(spark, "checkpoint"))


def stream_tick_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = streams.read_table_feed(spark, tables_dir, "ticks")
    return streams.stream_tick_dedupe(spark, feed, fresh_dir(spark, "trades"), fresh_dir(spark, "checkpoint"))


def stream_tick_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = streams.read_table_feed(spark, tables_dir, "ticks")
    return streams.stream_tick_bars(spark, feed, fresh_dir(spark, "tick_bars"), fresh_dir(spark, "checkpoint"))


def stream_news_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = streams.read_table_feed(spark, tables_dir, "news")
    return streams.stream_news_sentiment(spark, feed, fresh_dir(spark, "sentiment"), fresh_dir(spark, "checkpoint"))


def stream_response_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = streams.read_table_feed(spark, tables_dir, "responses")
    return streams.stream_response_ingest(
        spark, feed, fresh_dir(spark, "arrived"), fresh_dir(spark, "raw"), fresh_dir(spark, "outcomes"),
        fresh_dir(spark, "checkpoint"),
    )


def backfill_by_fetch_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill(spark, tables.snapshots(spark, tables_dir), fresh_dir(spark, "lake"))
