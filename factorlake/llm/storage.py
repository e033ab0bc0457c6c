"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlake.session import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared storage and read it back.

    The result no longer depends on the plan that made it: a lost executor
    costs a re-read of files, not a recomputation, and row-numbering done by a
    task stays as it was written.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_columns(spark: SparkSession, tables_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``{tables_dir}/{table}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet").select(*columns)
