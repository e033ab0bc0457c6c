"""Scans of the raw input tables.

Each input is one Parquet dataset ``{base_dir}/{name}.parquet`` read with its
declared schema, so only the selected columns reach ``ReadSchema`` and
filters are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlake.schemas import TABLE_DDL


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(TABLE_DDL[name]).parquet(table_path(base_dir, name))


def snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "snapshots")


def ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ticks")


def responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "responses")


def news(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "news")


def symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "symbols")


def venues(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "venues")


def corporate_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "corporate_actions")
