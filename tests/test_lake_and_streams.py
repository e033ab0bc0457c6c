"""Written tables, incremental and streaming refreshes, and plan shape."""

from __future__ import annotations

import datetime as dt
import glob
import os
import pickle
import tempfile

import pytest
from pyspark.sql import functions as F
from factorlake.operators.bars import dated_elements, dedupe_elements
from factorlake.operators.ticks import resample_daily
from factorlake.plans import lake
from factorlake.plans.factor_frame import factor_frame, price_factors
from factorlake.schemas import PRICE_FACTORS_DDL
from factorlake.sources import stores, tables
from factorlake.timeutil import utc_date
from tests.helpers import canonical


def _tmp():
    return tempfile.mkdtemp(prefix="factorlake-test-")


def _rows(df):
    return canonical([tuple(r) for r in df.collect()])


def _land_in_files(df, n, folder):
    """Split ``df`` into ``n`` Parquet files in ``folder`` (a landing zone)."""
    df.repartition(n).write.mode("overwrite").parquet(folder)


def _stopped_once(monkeypatch, module, name, at):
    """Make the ``at``-th call of ``module.name`` fail after it has done half its work."""
    original, calls = getattr(module, name), []

    def flaky(rows, *args, **kwargs):
        calls.append(name)
        if len(calls) == at:
            original(rows.where(F.pmod(F.xxhash64("symbol"), F.lit(2)) == 0), *args, **kwargs)
            raise OSError("stopped for this test")
        return original(rows, *args, **kwargs)

    monkeypatch.setattr(module, name, flaky)


def test_partitions_are_single_files_without_side_files(spark):
    # On a local disk Hadoop would add a checksum file to each, and start a process for either.
    path = f"{_tmp()}/t"
    # Symbols made up for this test: with characters that folder names cannot hold, and none at all.
    symbols = ["A/B=1%", "004213", "\u00e9", None]
    rows = spark.createDataFrame([(s, dt.date(y, 3, 1), float(y)) for s in symbols for y in (2023, 2024)], "symbol STRING, trade_date DATE, close DOUBLE")
    ddl, parts = "symbol STRING, trade_date DATE, close DOUBLE", ["symbol", "trade_year"]
    lake.write_table(rows, path, parts)
    assert _rows(lake.read_lake_table(spark, path, ddl, parts)) == _rows(rows)
    files = {os.path.join(d, f) for d, _, names in os.walk(path) for f in names}
    assert len(files - {f"{path}/_SUCCESS"}) == 8
    newer = rows.where("symbol = '004213' AND close = 2024").withColumn("close", F.lit(1.0))
    lake.write_table(newer, path, parts, dynamic=True, tasks=3)
    assert _rows(lake.read_lake_table(spark, path, ddl, parts)) == _rows(rows.where("NOT (symbol <=> '004213' AND close = 2024)").unionByName(newer))
    lake.write_table(newer, path, parts)
    assert _rows(lake.read_lake_table(spark, path, ddl, parts)) == _rows(newer)


def test_partitions_of_several_files_are_replaced_whole(spark):
    path, ddl, parts = f"{_tmp()}/t", "symbol STRING, trade_date DATE, close DOUBLE", ["symbol", "trade_year"]
    rows = spark.range(40).selectExpr("concat('S', id % 4) AS symbol", "date_add(DATE '2024-01-01', int(id)) AS trade_date", "double(id) AS close")
    lake.write_table(rows.repartition(4), path, parts, cluster=False)
    newer = rows.where("symbol IN ('S1', 'S2')").withColumn("close", -F.col("close"))
    lake.write_table(newer, path, parts, dynamic=True)
    assert _rows(lake.read_lake_table(spark, path, ddl, parts)) == _rows(rows.where("symbol NOT IN ('S1', 'S2')").unionByName(newer))


def _files_per_partition(path):
    counts = {}
    for root, _, files in os.walk(path):
        data = [f for f in files if f.endswith(".parquet")]
        if data:
            counts[root[len(path):]] = len(data)
    return counts


def test_compaction_keeps_rows_and_does_not_add_files(spark, small_dir):
    rows = price_factors(factor_frame(dedupe_elements(dated_elements(tables.snapshots(spark, small_dir)))))
    src, dst = _tmp() + "/t", _tmp() + "/t"
    lake.write_table(rows.repartition(8), src, ["symbol", "trade_year"], cluster=False)
    out = lake.compact_table(spark, src, dst, PRICE_FACTORS_DDL, ["symbol", "trade_year"])
    assert _rows(out) == _rows(rows)
    before, after = _files_per_partition(src), _files_per_partition(dst)
    assert set(before) == set(after)
    assert all(after[p] <= before[p] for p in after) and all(n == 1 for n in after.values())
    with pytest.raises(ValueError):
        lake.compact_table(spark, src, src, PRICE_FACTORS_DDL, ["symbol", "trade_year"])


def test_zorder_rejects_partition_columns_and_keeps_rows(spark, small_dir):
    rows = price_factors(factor_frame(dedupe_elements(dated_elements(tables.snapshots(spark, small_dir)))))
    src = _tmp() + "/t"
    lake.write_table(rows, src, ["symbol"])
    with pytest.raises(ValueError):
        lake.zorder_table(spark, src, _tmp() + "/z", PRICE_FACTORS_DDL, ["symbol"], ["symbol", "close"])
    out = lake.zorder_table(spark, src, _tmp() + "/z", PRICE_FACTORS_DDL, ["symbol"], ["trade_date", "close"])
    assert _rows(out) == _rows(rows)


def _files_in_range(table, column, low, high):
    """Data files whose smallest and largest ``column`` overlap the range."""
    spans = table.groupBy(F.input_file_name()).agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    return spans.where((F.col("lo") <= F.lit(high)) & (F.col("hi") >= F.lit(low))).count()


def test_zorder_narrows_files_for_each_column(spark, monkeypatch):
    from factorlake.jobs import lake_jobs

    layouts = []
    original = lake.zorder_table
    monkeypatch.setattr(lake, "zorder_table", lambda spark, src, *a, **k: layouts.append(src) or original(spark, src, *a, **k))
    after = lake_jobs.zorder_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    before = lake.read_lake_table(spark, layouts[0], PRICE_FACTORS_DDL, ["trade_year"])
    assert lake.table_layout(after, [])[2] <= lake.table_layout(before, [])[2]
    for column in lake_jobs.ZORDER_COLUMNS:
        values = sorted(r[0] for r in after.select(column).collect() if r[0] is not None)
        step = len(values) // 40
        for low, high in zip(values[:: 4 * step], values[step :: 4 * step]):
            assert _files_in_range(after, column, low, high) < _files_in_range(before, column, low, high), (column, low, high)


def test_zorder_separates_texts_that_begin_alike(spark):
    path = _tmp()
    ddl = "name STRING, size INT, part INT"
    rows = [(f"a common beginning {i % 300:05d}", (i * 7919) % 3000, i % 2) for i in range(3000)]
    spark.createDataFrame(rows, ddl).repartition(8, F.rand(1)).write.partitionBy("part").parquet(f"{path}/t")
    before = lake.read_lake_table(spark, f"{path}/t", ddl, ["part"])
    after = lake.zorder_table(spark, f"{path}/t", f"{path}/z", ddl, ["part"], ["name", "size"])
    assert _rows(after) == _rows(before)
    for column, value in [("name", rows[150][0]), ("name", rows[7][0]), ("size", 1500)]:
        assert _files_in_range(after, column, value, value) < _files_in_range(before, column, value, value), column


def test_full_overwrite_ignores_the_sessions_mode(spark):
    path = _tmp() + "/t"
    row = lambda symbol: spark.createDataFrame([(symbol, None, 1.0, None, None, None, None)], PRICE_FACTORS_DDL)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for symbol in ("OLD", "NEW"):
            lake.write_by_symbol(row(symbol), path)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r["symbol"] for r in lake.read_lake_table(spark, path, PRICE_FACTORS_DDL, ["symbol"]).collect()] == ["NEW"]


def test_numeric_looking_ticker_stays_text(spark):
    df = spark.createDataFrame([("004213", None, 1.0, None, None, None, None)], PRICE_FACTORS_DDL)
    path = _tmp() + "/t"
    lake.write_by_symbol(df, path)
    back = lake.read_lake_table(spark, path, PRICE_FACTORS_DDL, ["symbol"]).first()
    assert back["symbol"] == "004213"


def test_lookup_prunes_partitions(spark, small_dir):
    rows = price_factors(factor_frame(dedupe_elements(dated_elements(tables.snapshots(spark, small_dir)))))
    path = _tmp() + "/t"
    lake.write_table(rows, path, ["symbol", "trade_year"])
    out = lake.factor_lookup(spark, path, PRICE_FACTORS_DDL, ["QHTVX"], "2024-01-01", "2024-12-31")
    # Every file of other partitions is unreadable now, so a lookup that opened one would fail.
    for other in glob.glob(f"{path}/symbol=*/trade_year=*/*.parquet"):
        if "symbol=QHTVX/trade_year=2024" not in other:
            with open(other, "w") as fh:
                fh.write("no Parquet")
    assert out.count() > 0
    assert lake.factor_lookup(spark, path, PRICE_FACTORS_DDL, [], "2024-01-01", "2024-12-31").count() == 0


def _rows_scanned(df):
    """Rows that the scan of ``df`` gave to the rest of the plan, after row groups were skipped."""
    found = len(df.collect())
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return found, scan.metrics().apply("numOutputRows").value()


def test_lookup_by_symbol_skips_row_groups(spark):
    # Only even numbers are listed, so the names between them lie within the range of some row group.
    symbol = F.format_string("S%04d", (F.col("id") % 500 * 2).cast("int"))
    date = F.date_add(F.lit("2023-01-01").cast("date"), (F.col("id") / 500).cast("int"))
    ddl = "symbol STRING, trade_date DATE, close DOUBLE"
    rows = spark.range(500 * 600).select(symbol.alias("symbol"), date.alias("trade_date"), F.rand(1).alias("close"))
    path = _tmp() + "/t"
    lake.write_lookup_table(rows, path, ["trade_year"], ["symbol"], row_group_bytes=100_000)
    assert len(glob.glob(f"{path}/trade_year=*")) == 2 and len(glob.glob(f"{path}/*/*.parquet")) < 20

    def lookup(name):
        return lake.factor_lookup(spark, path, ddl, [name], "2023-01-01", "2023-12-31", ("trade_year",))

    found, scanned = _rows_scanned(lookup("S0500"))
    assert found == 365 and scanned < 365 * 500 / 10
    absent = [_rows_scanned(lookup(f"S{i:04d}")) for i in range(301, 321, 2)]
    assert sum(scanned == 0 for _, scanned in absent) >= 9 and not any(found for found, _ in absent)


def test_factor_frame_has_one_window_exchange_and_no_python(spark, small_dir):
    frame = factor_frame(dedupe_elements(dated_elements(tables.snapshots(spark, small_dir))))
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Python" not in plan


def test_object_store_addresses_resolve_with_their_settings(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    settings = {  # keys and hosts are made up for this test
        "fs.s3a.access.key": "general", "fs.s3a.secret.key": "hidden", "fs.s3a.endpoint": "http://store.invalid:9000",
        "fs.s3a.path.style.access": "true", "fs.s3a.endpoint.region": "eu-test-1", "fs.s3a.bucket.own.access.key": "special",
    }
    assert stores.s3_options("other", settings.get) == {
        "access_key": "general", "secret_key": "hidden", "endpoint_override": "store.invalid:9000", "region": "eu-test-1", "scheme": "http"}
    assert stores.s3_options("own", settings.get)["access_key"] == "special"
    assert stores.s3_options("b", {"fs.s3a.endpoint": "s3.example.invalid"}.get) == {
        "endpoint_override": "s3.example.invalid", "force_virtual_addressing": True}
    for k, v in settings.items():
        conf.set(k, v)
    try:
        store, path = stores.file_system(spark, "s3a://own/raw/zone/")
    finally:
        for k in settings:
            conf.unset(k)
    assert (type(store).__name__, store.region, path) == ("S3FileSystem", "eu-test-1", "own/raw/zone")
    assert pickle.loads(pickle.dumps(store)) == store
    assert stores.file_system(spark, "file:/tmp/x")[1] == stores.file_system(spark, "/tmp/x")[1] == "/tmp/x"


def test_approximate_counts_and_quantiles(spark):
    from factorlake.jobs import market

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    approx = {r["trade_date"]: r for r in market.approx_trades_daily(spark, folder).collect()}
    ticks = tables.ticks(spark, folder)
    exact = ticks.groupBy(utc_date(F.col("ts")).alias("d")).agg(
        F.count_distinct("trade_id").alias("t"), F.count_distinct("symbol").alias("s")
    ).collect()
    for r in exact:
        a = approx[r["d"]]
        assert abs(a["trades"] - r["t"]) <= 0.05 * r["t"] and abs(a["symbols"] - r["s"]) <= 0.05 * r["s"]

    q = market.approx_return_quantiles(spark, folder).collect()
    frame = factor_frame(dedupe_elements(dated_elements(tables.snapshots(spark, folder))))
    by_day = {}
    for r in frame.where(F.col("price_change_pct").isNotNull()).select("trade_date", "price_change_pct").collect():
        by_day.setdefault(r[0], []).append(r[1])
    for row in q:
        vals = sorted(by_day[row["trade_date"]])
        n = len(vals)
        for p, name in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            v = row[name]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert v in vals and lo - 1 <= p * n + 0.01 * n + 1 and hi + 1 >= p * n - 0.01 * n - 1


def test_daily_run_alerts_once_without_token_and_fails(spark, small_dir):
    from factorlake.plans.daily_run import daily_run

    alerts = []
    # A made-up failing input: a response log whose error text carries a made-up token.
    bad = spark.createDataFrame(
        [(1, 1, "X", "quote", None, 500, 1, None, "boom ?token=abc123")],
        "response_id BIGINT, attempt_id BIGINT, symbol STRING, endpoint STRING, requested_at TIMESTAMP, "
        "status INT, latency_ms INT, body STRING, error STRING",
    ).withColumn("requested_at", F.lit("https://x.invalid/?token=abc123&q=1").cast("timestamp"))
    broken_lake = "/proc/factorlake-cannot-write-here"
    with pytest.raises(RuntimeError) as failure:
        daily_run(spark, bad, tables.snapshots(spark, small_dir), _tmp(), _tmp(), broken_lake, alert=alerts.append)
    assert len(alerts) == 1 and "token=***" in alerts[0] and "abc123" not in alerts[0] + str(failure.value)
