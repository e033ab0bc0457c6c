"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found with equality joins only.  A
fingerprint is cut into so few segments that two linked ones agree in one
segment up to a single bit.  Each segment is indexed once for every position
of that bit, with the bit blanked out; linked fingerprints then share an index
key.  Fingerprints with a common key meet in one task, which verifies the
distance and reports enough links to keep them connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.llm.components import connected_components
from factorlake.llm.storage import read_columns, saved

WORDS = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints of one index key that meet in one task; larger groups are cut into blocks of this size.
BLOCK = 4096


def shingle_hashes(text: str, words: int = WORDS) -> np.ndarray:
    """XXH64 of each run of ``words`` words, repeats included; of the whole text if it has fewer."""
    w = text.encode().lower().split()
    runs = zip(*(w[i:] for i in range(words))) if len(w) >= words else [w] if w else []
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``; 0 for none."""
    if not len(hashes):
        return 0
    lanes, starts = np.uint64(0x0101010101010101), np.arange(0, len(hashes), 255)
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):  # eight counters of a byte each in one number, emptied before they overflow
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & lanes, starts)
        counts[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS) -> DataFrame:
    """``(doc_id, fp)``: one signed 64-bit fingerprint per row; null or blank text gives 0."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = [majority_bits(shingle_hashes(t, words)) if t else 0 for t in texts]
        return pd.Series(np.array(found, np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col)).alias("fp"))


def _index_keys(max_bits: int) -> list[tuple[int, int, bool]]:
    """``(segment mask, mask of the blanked bit, whether it is the segment's first)`` of every index key.

    ``max_bits`` differences fall into ``max_bits // 2 + 1`` segments so that one has at most one.
    """
    segments = max_bits // 2 + 1
    cuts = [round(64 * i / segments) for i in range(segments + 1)]
    return [((1 << b) - (1 << a), 1 << bit, bit == a) for a, b in zip(cuts, cuts[1:]) for bit in range(a, b)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _forest(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that keep connected what pairs at ``max_bits`` or fewer bits connect within ``members``."""
    links, left = [], members
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            x = queue.pop()
            near = np.bitwise_count((left ^ np.int64(x)).view(np.uint64)) <= max_bits
            found = left[near].tolist()
            links += zip(repeat(x), found)
            queue += found
            left = left[~near]
    return links


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """``(a, b)``: links between different fingerprints ``fp`` at ``max_bits`` or fewer differing bits.

    They connect the same fingerprints as all such pairs would.  Fingerprints
    that share an index key meet in one task; if they are more than ``block``,
    they are cut into blocks of about that size and every two blocks meet.
    """
    entries = [
        F.struct(
            F.lit(k).alias("k"),
            F.col("fp").bitwiseAND(F.lit(_signed(segment & ~bit))).alias("part"),
            (F.col("fp").bitwiseAND(F.lit(_signed(bit))) != 0).alias("bit"),
            F.lit(first).alias("first"),
        )
        for k, (segment, bit, first) in enumerate(_index_keys(max_bits))
    ]
    same_key = Window.partitionBy("k", "part")
    shared = (
        distinct.select("fp", F.inline(F.array(*entries)))
        .withColumn("n", F.count("*").over(same_key))
        .withColumn("varies", F.min("bit").over(same_key) != F.max("bit").over(same_key))
        .where("n > 1 and (varies or first)")  # equal segments share every key of the segment: one is enough
    )
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    met = (
        shared.select("k", "part", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("k", "part", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp")
        .select(F.xxhash64("k", "part", "i", "j").alias("key"), "fp")
        .repartition("key")
        .sortWithinPartitions("key", "fp")
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, fp = np.array([], np.int64), np.array([], np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                key, fp = np.append(key, batch["key"].to_numpy()), np.append(fp, batch["fp"].to_numpy())
            ends = np.flatnonzero(key[1:] != key[:-1]) + 1
            if batch is None:
                ends = np.append(ends, len(key))
            links = [x for s, e in zip([0, *ends], ends) for x in _forest(fp[s:e], max_bits)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)
            done = ends[-1] if len(ends) else 0
            key, fp = key[done:], fp[done:]

    return met.mapInPandas(solve, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in ``max_bits`` or fewer
    bits; ``component_id`` is the smallest ``doc_id`` that a document reaches
    over links, itself included.  Null and blank texts have fingerprint 0 and
    are linked like any other; repeated rows stay repeated.  An empty table
    gives an empty result.
    """
    prints = saved(fingerprints(docs, id_col, text_col, words), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc"))
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_doc", F.coalesce("root", "fp").alias("root")
    )
    components = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return prints.join(rooted.join(components, "root").select("fp", "component_id"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all rows of ``documents``."""
    return near_duplicate_groups(read_columns(spark, tables_dir, "documents", "doc_id", "text"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, with all columns.

    It is the one with the smallest ``doc_id``; a null counts as the largest.  Rows
    are told apart by a number of their own, so ``doc_id`` may repeat or be missing.
    """
    key = "_row"
    while key in docs.columns:
        key += "_"
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    rows = saved(docs.withColumn(key, order), "rows")
    groups = near_duplicate_groups(rows, id_col=key)
    kept = groups.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias("kept_row"))
    return rows.join(kept, rows[key]["row"] == kept["kept_row"], "left_semi").drop(key)
