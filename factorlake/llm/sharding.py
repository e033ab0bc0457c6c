"""Assigning documents to shards of bounded size by extendible hashing.

A directory maps the leading bits of a document's hash to a shard.  Only shards
over the byte limit are split, each on one more bit, so their number follows the
data and documents of other shards stay where they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm.storage import read_columns, saved

SHARD_BYTES = 64 << 20
HASH_BITS = 60
#: Hash bits by which sizes are summed at a time: 4096 sums for each shard that is split.
STEP = 12


def _bits(column: str, have: int, keep: Column | int) -> Column:
    """The leading ``keep`` of the ``have`` bits in ``column``."""
    return F.call_function("shiftright", F.col(column), (F.lit(have) - keep).cast("int"))


def _split(rows: DataFrame, depth: int, shard_bytes: int) -> DataFrame:
    """``(cell, depth, prefix, size)``: the shard of each cell of ``depth + STEP`` hash bits.

    That is the shortest prefix within the limit, which splitting oversized
    shards bit by bit arrives at.  ``depth`` is null where even the cell is too large.
    """
    fine = depth + STEP
    cells = rows.groupBy(_bits("h", HASH_BITS, fine).alias("cell")).agg(
        F.sum("bytes").alias("bytes"), F.min("h").alias("low"), F.max("h").alias("high")
    )
    levels = saved(cells, "cells").withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(fine))))
    levels = levels.withColumn("prefix", _bits("cell", fine, F.col("depth")))
    sizes = levels.groupBy("depth", "prefix").agg(
        F.sum("bytes").alias("size"), (F.min("low") == F.max("high")).alias("single")
    )
    fits = levels.join(sizes.where((F.col("size") <= shard_bytes) | F.col("single")), ["depth", "prefix"], "left")
    shard = F.min(F.when(F.col("size").isNotNull(), F.struct("depth", "prefix", "size")))
    return saved(fits.groupBy("cell").agg(shard.alias("shard")).select("cell", "shard.*"), "directory")


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``doc_id, bytes, shard, shard_bytes`` for every row of ``docs(doc_id, text)``.

    ``shard`` is the hash prefix in binary digits (empty while one shard holds
    everything), ``shard_bytes`` its size: the UTF-8 bytes of its texts, null
    counting as empty.  A document over the limit has a shard of its own.
    Repeated rows are equal in ``doc_id`` and stay together, whatever their size.
    """
    rows = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS).alias("h"),
    )
    left, placed = saved(rows, "sizes"), []
    for depth in range(0, HASH_BITS, STEP):
        directory = _split(left, depth, shard_bytes)
        found = left.withColumn("cell", _bits("h", HASH_BITS, depth + STEP)).join(directory, "cell")
        placed.append(found.where("depth is not null"))
        if directory.where("depth is null").isEmpty():
            break
        left = saved(found.where("depth is null").select(left.columns), "oversized")
    name = F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0")))
    return reduce(DataFrame.unionAll, placed).select(
        "doc_id", "bytes", name.alias("shard"), F.col("size").alias("shard_bytes")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
