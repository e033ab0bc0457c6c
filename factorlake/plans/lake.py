"""Factor tables on disk: replace, compact, cluster and look up.

Tables are Parquet folders with Hive-style partitions.  Every read declares
the schema, partition columns included, so a partition value such as
``004213`` reads back as text.  ``format`` may be ``"delta"`` where the Delta
Lake package is installed; it is passed through to the writer unchanged.
A Parquet overwrite is not atomic: readers should not read a path while it
is being replaced.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.schemas import struct_of
from factorlake.session import path_exists
from factorlake.sources.partition_files import is_shared_folder, write_partitions

# Partition fields derived from a date column.
DERIVED_FIELDS = {
    "trade_year": ("trade_date", "year"),
    "trade_month": ("trade_date", "month"),
    "report_year": ("report_date", "year"),
}
DERIVED_TYPES = {"trade_year": "INT", "trade_month": "DATE", "report_year": "INT"}
#: Whether a write marks the table as complete.
SUCCESS_FILE = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _derived(name: str) -> Column:
    source, kind = DERIVED_FIELDS[name]
    if kind == "year":
        return F.year(source)
    return F.trunc(source, "month")


def with_partition_fields(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Adds any derived partition column (trade_year, trade_month, report_year)."""
    for c in partition_cols:
        if c not in df.columns and c in DERIVED_FIELDS:
            df = df.withColumn(c, _derived(c))
    return df


def writer_tasks(spark: SparkSession) -> int:
    """Tasks that write a clustered table.

    An explicit count, because adaptive execution would otherwise coalesce a
    small shuffle into one task that writes every partition's file in turn.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def write_table(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    fmt: str = "parquet",
    dynamic: bool = False,
    options: dict | None = None,
    max_records_per_file: int | None = None,
    cluster: bool = True,
    tasks: int | None = None,
) -> None:
    """Replace the table at ``path``, partitioned by ``partition_cols``.

    Rows are hash-partitioned by the partition columns first, so each table
    partition is written by one task into one file (or a few, when
    ``max_records_per_file`` caps file size) instead of one small file per
    task.  ``dynamic=True`` replaces only the partitions present in ``df``.
    ``cluster=False`` skips that shuffle: right for rows already
    hash-partitioned by the leading partition column (each partition is then
    still written by one task) or for a batch touching few partitions;
    otherwise each task writes its own file per partition (compact
    afterwards).  ``tasks`` write a table clustered by symbol, by default
    :func:`writer_tasks`.
    """
    spark, out = df.sparkSession, with_partition_fields(df, partition_cols)
    order = [c for c in ("symbol", "trade_date", "report_date") if c in out.columns and c not in partition_cols]
    exists = path_exists(spark, path)
    # Into a new path a dynamic overwrite equals a plain one, minus the staging moves.
    # Always explicit: the session's own mode must not decide which partitions survive.
    mode = "dynamic" if dynamic and exists else "static"
    if cluster and "symbol" in partition_cols:
        tasks = tasks or writer_tasks(spark)
        if fmt == "parquet" and not options and not max_records_per_file and is_shared_folder(path):
            if exists and mode == "static":
                nothing = spark.createDataFrame([], out.schema).write.mode("overwrite").partitionBy(*partition_cols)
                nothing.option("partitionOverwriteMode", mode).option(SUCCESS_FILE, "false").parquet(path)
            if write_partitions(out, path, partition_cols, order, tasks):
                return
        out = out.repartition(tasks, *partition_cols)
    elif cluster:  # a month or year of all symbols can be large: adaptive execution splits it over tasks by size
        out = out.hint("rebalance", *partition_cols)
    if order:
        out = out.sortWithinPartitions(*order)
    writer = out.write.format(fmt).mode("overwrite").partitionBy(*partition_cols).option("partitionOverwriteMode", mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)


def write_lookup_table(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    keys: list[str],
    row_group_bytes: int = 16 << 20,
    keys_per_group: int = 10_000,
) -> None:
    """Replace the table at ``path`` so that rows of single ``keys`` are found without a folder for each key.

    A folder per symbol and year makes hundreds of thousands of small files for a
    full universe.  Here only ``partition_cols`` make folders.  Within them rows are
    sorted by ``keys``, so the ranges that Parquet keeps for each row group are narrow,
    and each row group has a Bloom filter of its keys, which rules out absent keys within
    that range.  A filter on a key then skips all other row groups.
    ``keys_per_group`` is the number of different keys that a Bloom filter is sized for.
    """
    out = with_partition_fields(df, partition_cols)
    dates = [c for c in ("trade_date", "report_date") if c in out.columns and c not in keys]
    # Dates are part of the ranges, so a key with very many rows is spread over tasks as well.
    order = [*partition_cols, *keys, *dates]
    ordered = out.repartitionByRange(writer_tasks(df.sparkSession), *order).sortWithinPartitions(*order)
    writer = ordered.write.mode("overwrite").partitionBy(*partition_cols).option("partitionOverwriteMode", "static")
    writer = writer.option("parquet.block.size", row_group_bytes)
    for key in keys:
        writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true")
        writer = writer.option(f"parquet.bloom.filter.expected.ndv#{key}", keys_per_group)
        # Parquet leaves the filter out where a dictionary lists all values.
        writer = writer.option(f"parquet.enable.dictionary#{key}", "false")
    writer.parquet(path)


def table_ddl(ddl: str, partition_cols: list[str]) -> str:
    """Full read schema: the table's columns plus derived partition columns."""
    names = {f.name for f in struct_of(ddl).fields}
    extra = [f"{c} {DERIVED_TYPES[c]}" for c in partition_cols if c not in names]
    return ", ".join([ddl, *extra]) if extra else ddl


def read_lake_table(
    spark: SparkSession,
    path: str,
    ddl: str,
    partition_cols: list[str],
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Read a written table with its declared schema; returns the ``ddl`` columns."""
    cols = [f.name for f in struct_of(ddl).fields]
    return spark.read.format(fmt).options(**(options or {})).schema(table_ddl(ddl, partition_cols)).load(path).select(*cols)


def write_by_symbol(df: DataFrame, path: str, fmt: str = "parquet", cluster: bool = True) -> None:
    """Replace ``path`` with ``df`` partitioned by symbol only."""
    write_table(df, path, ["symbol"], fmt=fmt, cluster=cluster)


def object_store_options(environ: dict | None = None) -> dict:
    """S3A options from the standard AWS environment variables, when set.

    Reads ``AWS_ACCESS_KEY_ID``, ``AWS_SECRET_ACCESS_KEY`` and
    ``AWS_ENDPOINT_URL``; an endpoint implies path-style access, as object
    stores other than AWS usually need.
    """
    env = os.environ if environ is None else environ
    opts = {}
    if env.get("AWS_ACCESS_KEY_ID"):
        opts["fs.s3a.access.key"] = env["AWS_ACCESS_KEY_ID"]
    if env.get("AWS_SECRET_ACCESS_KEY"):
        opts["fs.s3a.secret.key"] = env["AWS_SECRET_ACCESS_KEY"]
    if env.get("AWS_ENDPOINT_URL"):
        opts["fs.s3a.endpoint"] = env["AWS_ENDPOINT_URL"]
        opts["fs.s3a.path.style.access"] = "true"
    return opts


def write_to_uri(
    df: DataFrame, uri: str, fmt: str = "parquet", environ: dict | None = None, cluster: bool = True
) -> None:
    """Write ``df`` partitioned by symbol to ``uri`` (``s3a://``, ``file://``...).

    Credentials and endpoint come from the environment and are passed as
    per-write Hadoop options, never logged.
    """
    write_table(df, uri, ["symbol"], fmt=fmt, options=object_store_options(environ), cluster=cluster)


def compact_table(
    spark: SparkSession,
    src: str,
    dst: str,
    ddl: str,
    partition_cols: list[str],
    fmt: str = "parquet",
    max_records_per_file: int | None = None,
) -> DataFrame:
    """Rewrite ``src`` into ``dst`` with one file per partition; rows unchanged.

    ``dst`` must differ from ``src``: the input is kept, so a failed
    compaction never loses data.  Returns the compacted table read back.
    """
    if os.path.normpath(src) == os.path.normpath(dst):
        raise ValueError("compaction writes to a new path, never over its input")
    table = read_lake_table(spark, src, ddl, partition_cols, fmt)
    write_table(table, dst, partition_cols, fmt=fmt, max_records_per_file=max_records_per_file)
    return read_lake_table(spark, dst, ddl, partition_cols, fmt)


#: Rows from which Z-ordering takes the ranges of its columns.
RANGE_SAMPLE = 20_000


def _range_ends(sample: DataFrame, partition_cols: list[str], cols: list[str], ranges: int) -> DataFrame:
    """For each partition the values that cut each of ``cols`` into ``ranges`` parts of about equal size."""

    def ends(values: Column) -> Column:
        every = F.sequence(F.lit(1), F.lit(ranges - 1))
        return F.array_distinct(F.transform(every, lambda i: F.get(values, (F.size(values) * i / ranges).cast("int"))))

    listed = sample.groupBy(*partition_cols).agg(*[F.sort_array(F.collect_list(c)).alias(f"_{c}") for c in cols])
    return listed.select(*partition_cols, *[ends(F.col(f"_{c}")).alias(f"_{c}") for c in cols])


def _range_of(value: Column, ends: Column) -> Column:
    """Number of the range that holds ``value``; 0 if it is null or there are none."""
    return F.coalesce(F.size(F.filter(ends, lambda end: end < value)), F.lit(0))


def z_value(bucket_cols: list[Column], bits: int) -> Column:
    """Interleave the low ``bits`` bits of each bucket index (Morton order), the first column's highest."""
    z = F.lit(0).cast("long")
    k = len(bucket_cols)
    for i in range(bits):
        for j, b in enumerate(reversed(bucket_cols)):
            bit = F.shiftright(b.cast("long"), i).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, i * k + j))
    return z


def table_layout(table: DataFrame, partition_cols: list[str]) -> tuple[int, int, int]:
    """Rows, partitions and data files of a written table."""
    files = with_partition_fields(table, partition_cols).groupBy(F.input_file_name().alias("_file"), *partition_cols).count()
    per_partition = files.groupBy(*partition_cols).agg(F.sum("count").alias("rows"), F.count("*").alias("files"))
    rows, partitions, written = per_partition.agg(F.sum("rows"), F.count("*"), F.sum("files")).first()
    return rows or 0, partitions, written or 0


def zorder_table(
    spark: SparkSession,
    src: str,
    dst: str,
    ddl: str,
    partition_cols: list[str],
    cluster_cols: list[str],
    fmt: str = "parquet",
    bits: int = 8,
    files: int | None = None,
) -> DataFrame:
    """Cluster ``src`` by an interleaved order of ``cluster_cols`` into ``dst``.

    In each partition the clustering columns are cut into ``2**bits`` ranges of about equal
    size, taken from a sample of about ``RANGE_SAMPLE`` rows.  Any type that can be ordered
    will do, also texts that begin alike.  The numbers of the ranges are bit-interleaved
    into a Z-value, and rows are range-partitioned and sorted by it, so each file covers a
    narrow range of every clustering column.  The result has about ``files`` files, by
    default no more than the input.  Partition columns are constant within a partition and
    cannot be clustered.
    """
    if not cluster_cols:
        raise ValueError("give at least one clustering column")
    bad = [c for c in cluster_cols if c in partition_cols]
    if bad:
        raise ValueError(f"cannot cluster by partition columns: {bad}")
    if os.path.normpath(src) == os.path.normpath(dst):
        raise ValueError("clustering writes to a new path, never over its input")
    table = read_lake_table(spark, src, ddl, partition_cols, fmt)
    rows, partitions, written = table_layout(table, partition_cols)
    table = with_partition_fields(table, partition_cols)
    sample = table.select(*partition_cols, *cluster_cols).sample(min(1.0, RANGE_SAMPLE / max(1, rows)), seed=1)
    ends = _range_ends(sample, partition_cols, cluster_cols, 2**bits)
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"e.{c}")) for c in partition_cols] or [F.lit(True)]
    joined = table.alias("t").join(F.broadcast(ends.alias("e")), same, "left")  # no larger than the sample
    buckets = [_range_of(F.col(f"t.{c}"), F.col(f"e._{c}")) for c in cluster_cols]
    # A range of rows that spans two partitions becomes two files.
    ranges = max(1, (files or written) - partitions + 1)
    ordered = (
        joined.select("t.*", z_value(buckets, bits).alias("_z"))
        .repartitionByRange(ranges, *[F.col(c) for c in partition_cols], F.col("_z"))
        .sortWithinPartitions(*partition_cols, "_z")
        .drop("_z")
    )
    ordered.write.format(fmt).mode("overwrite").partitionBy(*partition_cols).save(dst)
    return read_lake_table(spark, dst, ddl, partition_cols, fmt)


def factor_lookup(
    spark: SparkSession,
    path: str,
    ddl: str,
    symbols: list[str],
    start: str,
    end: str,
    partition_cols: tuple[str, ...] = ("symbol", "trade_year"),
    fmt: str = "parquet",
) -> DataFrame:
    """Rows of ``symbols`` with ``start <= trade_date <= end``, reading only their partitions.

    The symbol list and the year range become partition filters, which
    Spark applies to the file listing before any file is opened.  In a table of
    :func:`write_lookup_table` symbols are no partitions; the list then skips row groups.
    """
    table = spark.read.format(fmt).schema(table_ddl(ddl, list(partition_cols))).load(path)
    cols = [f.name for f in struct_of(ddl).fields]
    if not symbols:
        return table.where(F.lit(False)).select(*cols)
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    cond = F.col("symbol").isin(list(symbols)) & F.col("trade_date").between(lo, hi)
    if "trade_year" in partition_cols:
        cond = cond & F.col("trade_year").between(F.year(lo), F.year(hi))
    if "trade_month" in partition_cols:
        cond = cond & F.col("trade_month").between(F.trunc(lo, "month"), hi)
    return table.where(cond).select(*cols)


def factor_lookup_sql(table_sql: str, symbols: list[str], start: str, end: str) -> str:
    """Reference SQL (DuckDB) for a lookup over the rows ``table_sql`` returns."""
    if not symbols:
        return f"SELECT * FROM ({table_sql}) WHERE false"
    names = ", ".join("'" + s.replace("'", "''") + "'" for s in symbols)
    return f"""SELECT * FROM ({table_sql})
WHERE symbol IN ({names}) AND trade_date BETWEEN DATE '{start}' AND DATE '{end}'"""
