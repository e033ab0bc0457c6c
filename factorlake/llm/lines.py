"""Removing lines that repeat, exactly or with a few words changed, across documents.

One word in ``WORDS_PER_EDIT`` may be changed, added or left out, and one in any line of
``LEAST_WORDS`` or more.  Lines within these edits always share an index key:

Lines under ``LONG`` words: cut the shorter of two lines into one segment more than the
edits between them, and one segment occurs unchanged in the longer line, near its old
place.  Every line is indexed by its own segments and by those of its parts that a line
of equal or smaller length could have as one.

Longer lines have far more segments than edits, so some ``INTACT`` words in a row are
unchanged, but they may have moved by any number of places.  Segments of ``SEGMENT``
words begin at four places in every 13, chosen so that whatever the move, two of them
meet: every number below 13 is a difference of two of the places.

Lines with a common key are compared by bit-parallel edit distance within a band.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.llm.components import connected_components
from factorlake.llm.storage import read_columns, saved

WORDS_PER_EDIT, LEAST_WORDS = 30, 7
LONG, INTACT = 120, 24
PLACES, CYCLE = (0, 1, 3, 9), 13
SEGMENT = INTACT - CYCLE + 1
#: Characters of lines whose keys are computed at a time.
CHUNK = 1 << 21
#: Shorter lines (headings, list items) repeat with good reason and always stay.
MIN_CHARS = 20
#: Lines of one index key that meet in one task; larger groups are cut into blocks of this size.
BLOCK = 1024


def edit_budget(n: int) -> int:
    """Words that may differ between a line of ``n`` words and one at least as long."""
    return max(int(n >= LEAST_WORDS), n // WORDS_PER_EDIT)


def within_edits(a: Sequence, b: Sequence, k: int) -> bool:
    """Whether ``a`` turns into ``b`` with at most ``k`` edits.

    Only places of ``a`` up to ``k`` from the current one of ``b`` matter.  Bits of ``up``
    and ``down`` say where, within this band, the distance grows or falls from one place
    to the next; the band moves along with ``b`` (Hyyrö's form of Myers' algorithm).
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > k:
        return False
    head = 0
    while head < len(b) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < len(b) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    a, b = a[head : len(a) - tail], b[head : len(b) - tail]
    if not b or k >= len(a):
        return True
    if not k:
        return False
    places: dict = defaultdict(int)
    for i, item in enumerate(a, k):
        places[item] |= 1 << i
    band, last = (1 << (2 * k + 1)) - 1, 2 * k
    up, down, distance = band & -(1 << k), 0, k
    diagonal = len(a) - k  # until then the distance is followed along the band's lower edge, then to its end
    for j, item in enumerate(b):
        same = places.get(item, 0) >> j & band
        level = ((same & up) + up ^ up) | same | down
        more, less = (down | ~(level | up)) & band, level & up
        if j < diagonal:
            distance += not level >> last & 1
            if distance > k + len(b) - diagonal:
                return False
        else:
            last -= 1
            distance += (more >> last & 1) - (less >> last & 1)
        level = (level & band) >> 1
        up, down = (less | ~(level | more)) & band, level & more
    return distance <= k


def _segments(n: int) -> np.ndarray:
    """Rows ``start, size, tag`` of the parts that index a line of ``n`` words among lines under ``LONG``."""
    found = set()
    for length in range(n, 0, -1):
        k = edit_budget(length)
        shorter = n - length
        if shorter > k:
            break
        for i in range(k + 1 if length < LONG else 0):
            start = length * i // (k + 1)
            size = length * (i + 1) // (k + 1) - start
            # i edits at most lie before the segment or k - i after it, else an earlier or later one is intact
            for shift in range(max(-i, shorter - (k - i)), min(i, shorter + (k - i)) + 1):
                found.add((start + shift, size, length * LONG + i + 1))
    return np.array(sorted(found), np.int64).reshape(-1, 3)


def _mixed(x: np.ndarray) -> np.ndarray:
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


def _word_hashes(words: list[str]) -> np.ndarray:
    """A number for every word: a polynomial of its bytes modulo 2**64."""
    if not words:
        return np.empty(0, np.uint64)
    text = np.frombuffer((" ".join(words) + " ").encode(), np.uint8)
    ends = np.flatnonzero(text == ord(" ")) + 1  # words hold no spaces; each counts the one after it
    sizes = np.diff(ends, prepend=0)
    starts = ends - sizes
    powers = np.cumprod(np.full(sizes.max(), 0x9E3779B97F4A7C15, np.uint64))
    return _mixed(np.add.reduceat(text * powers[np.arange(len(text)) - np.repeat(starts, sizes)], starts))


class LineKeys:
    """Index keys of lines; remembers the segments of each length."""

    def __init__(self):
        self.segments: dict[int, np.ndarray] = {}

    def __call__(self, lines: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``lines``, given as words, and index keys, each pair once."""
        words = _word_hashes(list(chain.from_iterable(lines)))
        sizes = np.array([len(x) for x in lines], np.int64)
        starts = np.cumsum(sizes) - sizes
        # A segment's hash is a polynomial of its words modulo 2**64, from differences of running sums.
        base = 0x9E3779B97F4A7C15
        power, inverse = (
            np.cumprod(np.r_[np.uint64(1), np.full(len(words), x, np.uint64)]) for x in (base, pow(base, -1, 1 << 64))
        )
        sums = np.r_[np.uint64(0), np.cumsum(words * power[:-1])]
        owners, keys = [], []
        for n in np.unique(sizes[(sizes > 0) & (sizes < LONG + edit_budget(LONG))]).tolist():
            if n not in self.segments:
                self.segments[n] = _segments(n)
            own, (start, size, tag) = np.flatnonzero(sizes == n), self.segments[n].T
            at = starts[own][:, None] + start
            keys.append(_mixed((sums[at + size] - sums[at]) * inverse[at] + _mixed(tag.astype(np.uint64))).ravel())
            owners.append(np.repeat(own, len(start)))
        places = np.arange(sizes.max(initial=0))
        places = places[np.isin(places % CYCLE, PLACES)]
        for i in np.flatnonzero(sizes >= LONG).tolist():
            at = starts[i] + places[: np.searchsorted(places, sizes[i] - SEGMENT, "right")]
            keys.append(_mixed((sums[at + SEGMENT] - sums[at]) * inverse[at]))
            owners.append(np.full(len(at), i))
        if not keys:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        owner, key = np.concatenate(owners), np.concatenate(keys).view(np.int64)
        order = np.lexsort((key, owner))
        owner, key = owner[order], key[order]
        new = np.r_[True, (owner[1:] != owner[:-1]) | (key[1:] != key[:-1])][: len(key)]
        return owner[new], key[new]


def _indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    keys = LineKeys()
    for batch in batches:
        lines = batch["line"]
        for _, part in lines.groupby(lines.str.len().cumsum() // CHUNK):
            owner, key = keys([line.split() for line in part])
            yield pd.DataFrame({"h": batch["h"].to_numpy()[part.index.to_numpy()[owner]], "key": key})


def _word_counts(words: list[str]) -> np.ndarray:
    """How often words occur, in 64 hashed bins.  An edit changes two bins by one at most."""
    return np.bincount([len(w) * 7 + ord(w[0]) * 5 + ord(w[-1]) & 63 for w in words], minlength=64)


def _forest(ids: list[int], lines: list[str]) -> list[tuple[int, int]]:
    """Links that keep connected what pairs of nearly equal lines connect."""
    if len(set(ids)) < 2:
        return []
    words = [x.split() for x in lines]
    sizes, counts = np.array([len(x) for x in words]), np.stack([_word_counts(x) for x in words]).astype(np.int32)
    budgets = np.maximum(sizes >= LEAST_WORDS, sizes // WORDS_PER_EDIT)
    links, left = [], np.arange(len(ids))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            k = np.minimum(budgets[left], budgets[x])
            near = np.abs(sizes[left] - sizes[x]) <= k
            near[near] = np.abs(counts[left[near]] - counts[x]).sum(axis=1) <= 2 * k[near]
            for i in np.flatnonzero(near):
                y = left[i]
                near[i] = ids[x] == ids[y] or within_edits(words[x], words[y], int(k[i]))
            links += [(ids[x], ids[y]) for y in left[near] if ids[x] != ids[y]]
            queue += left[near].tolist()
            left = left[~near]
    return links


def line_links(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(a, b)``: links between different, nearly equal ``lines(h, line)``.

    They connect the same lines as all such pairs would.
    """
    same_key = Window.partitionBy("key")
    # Near copies share many keys; those with the same lines count as one.
    shared = (
        lines.select("h", "line")
        .mapInPandas(_indexed, "h long, key long")
        .select("h", F.count("*").over(same_key).alias("n"), F.expr("bit_xor(xxhash64(h))").over(same_key).alias("key"))
        .where("n > 1")
        .distinct()
    )
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.col("h"), blocks).cast("int")
    met = (
        shared.select("key", "h", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "h")
        .join(lines, "h")
        .repartition("key")
        .sortWithinPartitions("key")
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in chain(batches, [None]):
            got = pd.concat([x for x in (rest, batch) if x is not None] or [pd.DataFrame({"key": [], "h": [], "line": []})])
            key, ids, texts = got["key"].to_numpy(), got["h"].tolist(), got["line"].tolist()
            ends = (np.flatnonzero(key[1:] != key[:-1]) + 1).tolist() + ([len(key)] if batch is None else [])
            links = {x for s, e in zip([0, *ends], ends) for x in _forest(ids[s:e], texts[s:e])}
            yield pd.DataFrame(list(links), columns=["a", "b"], dtype=np.int64)
            rest = got.iloc[ends[-1] if ends else 0 :]

    return met.select("key", "h", "line").mapInPandas(solve, "a long, b long").distinct()


#: Names a document's row: its id, and its text, as ids may repeat or be missing.
ROW = ("doc_id", "text_hash")


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc_id, text_hash, repeated)``: positions, from 0, of a document's lines that an earlier line equals or nearly equals.

    Nearly equal lines, directly or over other lines, form a class.  Its first line by
    ``doc_id`` (a null counts as the largest), text and position is not listed, nor are
    lines under ``min_chars``.  ``text_hash`` is Spark's ``xxhash64`` of the text.
    """
    named = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    placed = named.where(F.length("line") >= min_chars).withColumn("h", F.xxhash64("line"))
    distinct = placed.groupBy("h").agg(F.first("line").alias("line"))
    roots = connected_components(line_links(distinct))
    places = placed.select(*ROW, "at", "h").join(roots.withColumnRenamed("node", "h"), "h", "left")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW, "at")
    places = saved(places.select(order.alias("place"), F.coalesce("root", "h").alias("root")), "places")
    first = places.groupBy("root").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = places.join(first, "root").where(~F.col("place").eqNullSafe(F.col("first")))
    return later.groupBy(*[F.col(f"place.{c}").alias(c) for c in ROW]).agg(F.sort_array(F.collect_set("place.at")).alias("repeated"))


def _with_repeats(docs: DataFrame, min_chars: int) -> tuple[DataFrame, Column, Column, Column]:
    """``docs`` joined to what repeats in them; whether anything does, the lines that stay, and how many go."""
    found = repeated_lines(docs, min_chars).select(*[F.col(c).alias(f"_repeated_{c}") for c in (*ROW, "repeated")])
    same = docs["doc_id"].eqNullSafe(found["_repeated_doc_id"]) & (F.xxhash64(docs["text"]) == found["_repeated_text_hash"])
    at = found["_repeated_repeated"]
    kept = F.filter(F.split(docs["text"], "\n"), lambda line, i: ~F.array_contains(at, i))
    return docs.join(found, same, "left"), at.isNotNull(), kept, F.coalesce(F.size(at), F.lit(0))


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, text, n_lines, n_removed`` for every row of ``docs(doc_id, text)``, repeated lines removed.

    A text of which nothing is left is empty; a null text stays null with no
    lines.  Rows that repeat with the same ``doc_id`` and text lose the same lines; an
    empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    joined, repeats, kept, removed = _with_repeats(docs, min_chars)
    return joined.select(
        "doc_id",
        F.when(repeats, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
        removed.alias("n_removed"),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without repeated lines."""
    return without_repeated_lines(read_columns(spark, tables_dir, "documents", "doc_id", "text"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns and without repeated lines; documents that consist of nothing else go.

    ``doc_id`` may be null or repeat with different texts.  Of rows that repeat with the
    same ``doc_id`` and text, all stay or none.
    """
    joined, repeats, kept, _ = _with_repeats(docs, MIN_CHARS)
    text = F.when(repeats, F.array_join(kept, "\n")).otherwise(docs["text"]).alias("text")
    return joined.where(~repeats | (F.size(kept) > 0)).select([text if c == "text" else docs[c] for c in docs.columns])
