"""Tables with very many small partitions in folders that all machines share.

For every file and folder on such storage Hadoop starts a process that sets its rights,
unless its native library is installed.  With a folder for each symbol and year that takes
far longer than the rows do, so here the tasks write the files with Arrow.

A partition is one file, which a later write replaces in one move.  A file appears under
its name only when complete, so a repeated task does no harm.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.sources.stores import file_system, resolve

#: Ends the name of a file that holds all rows of its partition.
WHOLE = "-whole.parquet"
#: Characters that Spark expects as ``%`` and two digits in the name of a partition's folder.
ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f-\xff{\[\]^]""")


def is_shared_folder(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def partition_folder(values: dict[str, str | None]) -> str:
    """The folder of a partition as Spark names it, below the table's own."""
    text = {c: ESCAPED.sub(lambda found: f"%{ord(found[0]):02X}", v or "") for c, v in values.items()}
    return "/".join(f"{c}={v or '__HIVE_DEFAULT_PARTITION__'}" for c, v in text.items())


def _whole_file(store: pyarrow.fs.FileSystem, folder: str, task: int) -> str | None:
    """The file to write for a partition; none if it has files that were not written here."""
    found = store.get_file_info(pyarrow.fs.FileSelector(folder, allow_not_found=True))
    names = [f.base_name for f in found if f.base_name[0] not in "._"]
    if not names:
        store.create_dir(folder)
        return f"{folder}/part-{task:05d}{WHOLE}"
    return f"{folder}/{names[0]}" if len(names) == 1 and names[0].endswith(WHOLE) else None


def write_partitions(rows: DataFrame, path: str, partition_cols: list[str], order: list[str], tasks: int) -> bool:
    """Replace the partitions of the Parquet table at ``path`` that ``rows`` hold, sorted by ``order``.

    False if some were left as they are, because they have files that were not written here.
    """
    store, root = file_system(rows.sparkSession, path)
    values = [c for c in rows.columns if c not in partition_cols]
    keys = [f"_partition_{c}" for c in partition_cols]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, current, file, own, left = TaskContext.get().partitionId(), None, None, None, 0

        def finish() -> None:
            if file:
                writer.close()
                out.close()
                store.move(own, file)

        for batch in batches:
            start = 0
            for end in sorted({e for k in keys for e in pc.run_end_encode(batch[k]).run_ends.to_pylist()}):
                partition = [batch[k][start].as_py() for k in keys]
                part = batch.select(values).slice(start, end - start)
                if partition != current:
                    finish()
                    current, folder = partition, f"{root}/{partition_folder(dict(zip(partition_cols, partition)))}"
                    file, own = _whole_file(store, folder, task), f"{folder}/.{uuid.uuid4().hex}"
                    left += file is None
                    if file:
                        out = store.open_output_stream(own)
                        writer = pa.parquet.ParquetWriter(out, part.schema)
                if file:
                    writer.write_batch(part)
                start = end
        finish()
        yield pa.RecordBatch.from_pydict({"left": pa.array([left], pa.int64())})

    # Functions of this module travel with the task: executors need not have the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    store.create_dir(root)
    named = rows.repartition(tasks, *partition_cols).sortWithinPartitions(*partition_cols, *order)
    texts = [F.col(c).cast("string").alias(k) for c, k in zip(partition_cols, keys)]
    left = named.select(*texts, *values).mapInArrow(write, "left long").agg(F.sum("left")).first()[0]
    if left:
        return False
    store.open_output_stream(f"{root}/_SUCCESS").close()
    rows.sparkSession.catalog.refreshByPath(path)
    return True


def move_partitions(spark: SparkSession, source: str, path: str) -> bool:
    """Replace partitions of the Parquet table at ``path`` by those that :func:`write_partitions` wrote to ``source``.

    Both are on the same storage.  Like Spark's own commit of a dynamic overwrite this only
    moves files.  False, with nothing moved, if files that were not written here are in the way.
    """
    if not (is_shared_folder(source) and is_shared_folder(path)):
        return False
    (store, made), (_, root) = resolve(source, {}), resolve(path, {})
    found = store.get_file_info(pyarrow.fs.FileSelector(made, allow_not_found=True, recursive=True))
    files = [f.path for f in found if f.is_file]
    if not all(f.endswith(WHOLE) for f in files):
        return False
    targets = [_whole_file(store, root + f[len(made) : f.rindex("/")], 0) for f in files]
    if None in targets:
        return False
    for file, target in zip(files, targets):
        store.move(file, target)
    if files:
        spark.catalog.refreshByPath(path)
    return True
