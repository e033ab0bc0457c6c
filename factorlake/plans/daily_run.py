"""The scheduled daily run: ingest new responses, then refresh the factor lake.

The refresh starts only after ingestion has finished.  Any error sends one
alert (token-free) and fails the run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.operators import ingest as I
from factorlake.plans.landing import land_attempts
from factorlake.plans.refresh import refresh_factor_lake
from factorlake.sources import snapshot_files
from factorlake.sources.vendor import mask_token_text

log = logging.getLogger("factorlake.daily_run")


def log_alert(message: str) -> None:
    log.error(message)


def daily_run(
    spark: SparkSession,
    responses: DataFrame,
    existing_snapshots: DataFrame,
    raw_dir: str,
    failures_dir: str,
    lake_dir: str,
    alert: Callable[[str], None] = log_alert,
) -> DataFrame:
    """Ingest ``responses`` into the raw zone, refresh all factor tables.

    Returns one row: attempts, saved, failed, bars, all_failed.
    """
    stage = "ingest"
    try:
        attempts = I.attempt_status(responses).persist()
        try:
            land_attempts(attempts, raw_dir, failures_dir)
            summary = attempts.agg(
                F.count(F.lit(1)).alias("attempts"),
                F.count(F.when(F.col("complete"), 1)).alias("saved"),
            ).first()
        finally:
            attempts.unpersist()
        stage = "refresh"
        snapshots = existing_snapshots.select(*snapshot_files.DOCUMENT_COLUMNS, "file_name").unionByName(
            snapshot_files.snapshot_table(spark, raw_dir)
        )  # bars and reports are de-duplicated by fetch time, so repeated snapshots do no harm
        written = {r["table_name"]: r["rows"] for r in refresh_factor_lake(spark, snapshots, lake_dir).collect()}
    except Exception as e:
        message = mask_token_text(f"daily run failed in {stage}: {type(e).__name__}: {e}")
        alert(message)
        raise RuntimeError(message) from None  # the original text may hold the vendor token
    attempts_n, saved = int(summary["attempts"]), int(summary["saved"])
    return spark.range(1, numPartitions=1).select(
        F.lit(attempts_n).cast("bigint").alias("attempts"),
        F.lit(saved).cast("bigint").alias("saved"),
        F.lit(attempts_n - saved).cast("bigint").alias("failed"),
        F.lit(written["price_factors"]).cast("bigint").alias("bars"),
        F.lit(saved == 0).alias("all_failed"),
    )
