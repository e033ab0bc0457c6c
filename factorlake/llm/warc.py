"""Web pages in WARC archives that can be read record by record.

Archives often arrive as one gzip stream each, which only reads from the start.
The normaliser inflates such a stream once, writes every record as a gzip member of
its own and lists where each begins, so that readers can go straight to a record.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm.storage import read_columns, saved
from factorlake.session import fresh_dir
from factorlake.sources.stores import resolve, store_settings

#: Smaller payloads are always stored in full.
MIN_SHARED_BYTES = 1000
CHUNK = 1 << 20


def with_originals(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``page_id, url, html, digest, original``: the page that stores an equal payload for this one, or null.

    Of pages with equal payloads of at least ``min_bytes`` bytes the largest ``page_id`` stores it.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    large = hashed.where(F.octet_length("html") >= min_bytes)
    shared = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    return hashed.join(shared.drop("n"), "digest", "left").withColumn("original", F.nullif("original", "page_id"))


def warc_record(page_date: str) -> Column:
    """One WARC record as text, without its last line break."""
    revisit = F.col("original").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"), F.lit("\r\n\r\n"),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    uri = F.coalesce(F.regexp_replace("url", r"[\s\p{Cntrl}]+", "%20"), F.concat(F.lit("urn:page:"), "page_id"))
    fields = [
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "page_id", F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.lit(f"WARC-Date: {page_date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), "original", F.lit(">")),  # null, so left out, unless a revisit
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n"), block, F.lit("\r\n"))


def write_archives(pages: DataFrame, path: str, page_date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``pages(page_id, url, html)`` as WARC files, one gzip stream each."""
    records = with_originals(pages).select(warc_record(page_date).alias("value"))
    records.write.option("compression", "gzip").option("lineSep", "\r\n").text(path)


def _inflated(stream: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, piece by piece."""
    inflater = zlib.decompressobj(31)
    while data := stream.read(CHUNK):
        while data:
            yield inflater.decompress(data, CHUNK)
            data = inflater.unconsumed_tail
            if inflater.eof:
                data, inflater = inflater.unused_data, zlib.decompressobj(31)


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(header fields, whole record)`` for each record of an inflated archive."""
    held = bytearray()

    def fill(enough) -> bool:
        while not enough():
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while fill(lambda: b"\r\n\r\n" in held):
        start = held.index(b"\r\n\r\n") + 4
        fields = dict(re.findall(r"^([\w-]+): *(.*?)\r?$", held[:start].decode("utf-8", "replace"), re.M))
        end = start + int(fields["Content-Length"]) + 4
        if not fill(lambda: len(held) >= end):
            raise ValueError(f"the archive ends within record {fields.get('WARC-Record-ID')}")
        yield fields, bytes(held[:end])
        del held[:end]
    if held.strip():
        raise ValueError("the archive ends within a record header")


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite every archive in ``source`` to ``target`` with a gzip member per record; returns the offset index.

    Beside each archive lies its index, ``{archive}.index.csv``: offset and length
    of every member, the record's id and its type.  Files appear under their names
    only when complete, so a task that is run again does no harm.
    """

    settings = store_settings(spark)

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            (store, name), (_, folder) = resolve(path, settings), resolve(target, settings)
            final = f"{folder}/{re.sub(r'(\.txt)?\.gz$', '', name.rsplit('/', 1)[1])}.warc.gz"
            own = f"{folder}/.{uuid.uuid4().hex}"
            rows, offset = [], 0
            with store.open_input_stream(name, compression=None) as stream, store.open_output_stream(own, compression=None) as out:
                for fields, record in split_records(_inflated(stream)):
                    member = gzip.compress(record, mtime=0)
                    out.write(member)
                    rows.append((offset, len(member), fields["WARC-Record-ID"], fields["WARC-Type"]))
                    offset += len(member)
            with store.open_output_stream(f"{own}.csv") as out:
                out.write("".join(",".join(map(str, row)) + "\n" for row in rows).encode())
            store.move(own, final)
            store.move(f"{own}.csv", f"{final}.index.csv")
            yield pd.DataFrame({"archive": [final], "records": [len(rows)]})

    store, folder = resolve(target, settings)
    store.create_dir(folder)
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    # One task for each archive; without a number, small file lists would end up in a single task.
    saved(archives.repartition(max(1, archives.count())).mapInPandas(rewrite, "archive string, records long"), "archives")
    index = spark.read.schema("offset long, length long, record_id string, record_type string")
    return index.option("pathGlobFilter", "*.index.csv").csv(target).withColumn(
        "archive", F.regexp_replace(F.col("_metadata.file_path"), r"\.index\.csv$", "")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` lists, each by its offset.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``.  A revisit
    has no payload of its own and reports its header's size and digest.
    """
    settings = store_settings(index.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = lambda urn: int(urn.strip("<>").rsplit(":", 1)[1]) if urn else None
        for batch in batches:
            rows = []
            for archive, members in batch.groupby("archive", sort=False):
                store, name = resolve(archive, settings)
                with store.open_input_file(name) as file:
                    for offset, length in zip(members["offset"], members["length"]):
                        fields, record = next(split_records(iter([gzip.decompress(file.read_at(length, offset))])))
                        _, http, payload = record[:-4].split(b"\r\n\r\n", 2)
                        if fields["WARC-Type"] == "revisit":
                            size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        else:
                            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                        rows.append((number(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], number(fields.get("WARC-Refers-To"))))
            found = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
            yield found.astype({"refers_to": "Int64"})

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return index.select("archive", "offset", "length").mapInPandas(read, schema)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages(page_id, url, html)``, normalise the archives and read every record back.

    A null ``html`` is an empty payload and a null ``url`` is named by the page;
    repeated rows have a record each; an empty table gives an empty result.
    """
    spark = pages.sparkSession
    raw, normal = fresh_dir(spark, "warc-raw"), fresh_dir(spark, "warc")
    write_archives(pages, raw)
    return read_records(normalise_archives(spark, raw, normal))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All of ``pages``, as read back from their archives."""
    return archive_pages(read_columns(spark, tables_dir, "pages", "page_id", "url", "html"))
