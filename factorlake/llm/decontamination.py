"""Finding benchmark passages in documents, also after small edits.

A passage of ``n`` characters with at most ``k`` edits still shares
``n + 1 - q * (k + 1)`` of its q-grams (runs of ``q`` characters) with the
original, all within ``k`` positions of one diagonal.  Shared q-grams are counted
in overlapping bands of diagonals; only regions that reach the bound are aligned.
"""

from __future__ import annotations

import pickle
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm.storage import read_columns
from factorlake.session import fresh_dir
from factorlake.sources.stores import file_system

Q = 10
#: Edits allowed per character of a benchmark fragment.
ERROR_RATE = 0.08
#: Benchmark texts are looked for in fragments of this many characters.
FRAGMENT = 80
#: Characters between the starts of overlapping fragments: any quote of ``FRAGMENT + STRIDE - 1`` characters holds a whole one.
STRIDE = 10
#: Benchmark characters whose index a task holds at a time (about 40 bytes each).
INDEX_CHARS = 2_000_000
SLOTS = 22


def plain(text: str) -> str:
    """Lower case, with every run of other characters than letters and digits as one space."""
    return re.sub(r"[\W_]+", " ", text.lower()).strip()


def grams(text: str, q: int = Q) -> np.ndarray:
    """A number for each q-gram, equal for equal ones; each character counts by six bits."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    codes = (codes ^ (codes >> 6)) & 63
    if len(codes) < q:
        return codes[:0]
    out = np.zeros(len(codes) - q + 1, np.int64)
    for i in range(q):
        out = (out << 6) | codes[i : i + len(out)]
    return out


def _slot(g: np.ndarray) -> np.ndarray:
    return ((g.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOTS)).astype(np.int64)


def aligned(fragment: str, region: str, edits: int) -> bool:
    """Whether ``fragment`` turns into some part of ``region`` with at most ``edits`` edits.

    Fills the table of edit distances row by row, only within the band of
    diagonals that the region allows.
    """
    a, b = (np.frombuffer(x.encode("utf-32-le"), np.uint32) for x in (fragment, region))
    band = len(b) - len(a) + 2 * edits + 1  # diagonals from -edits on
    if band <= 0:
        return False
    far, steps = 1 << 20, np.arange(band)
    padded = np.concatenate([np.zeros(edits + 1, np.uint32), b, np.zeros(band + edits + 1, np.uint32)])
    row = np.where((steps >= edits) & (steps - edits <= len(b)), 0, far)
    for i in range(1, len(a) + 1):
        column = steps - edits + i
        row = np.minimum(row + (padded[i : i + band] != a[i - 1]), np.append(row[1:], far) + 1)
        row[(column < 0) | (column > len(b))] = far
        row = np.minimum.accumulate(row - steps) + steps
        if row.min() > edits:
            return False
    return True


def fragments(length: int) -> np.ndarray:
    """Starts and ends of overlapping parts of a text, of which any long enough quote holds one.

    Longer parts that adjoin come on top: edits crowded into one place weigh less in them.
    """
    parts = max(1, length // FRAGMENT)
    cuts = [length * i // parts for i in range(parts + 1)]
    last = length - FRAGMENT
    starts = [*range(0, last, STRIDE), last] if last >= 0 else []
    return np.array(sorted({*zip(cuts, cuts[1:]), *((a, a + FRAGMENT) for a in starts)}), np.int64).T


class Fragments:
    """An index of benchmark texts by q-gram."""

    def __init__(self, items: list[tuple[int, str]], q: int = Q, error_rate: float = ERROR_RATE):
        self.q, self.error_rate = q, error_rate
        texts = [(item_id, plain(text or "")) for item_id, text in items]
        self.item, self.text = [i for i, t in texts if len(t) >= q], [t for _, t in texts if len(t) >= q]
        limits = [self.limits(*fragments(len(t))) for t in self.text]
        self.least = np.array([bound.min() for _, bound in limits], np.int64)
        found = [grams(t, q) for t in self.text]
        all_grams = np.concatenate(found) if found else np.array([], np.int64)
        order = np.argsort(all_grams, kind="stable")
        self.source = np.repeat(np.arange(len(found)), [len(g) for g in found])[order]
        self.at = np.concatenate([np.arange(len(g)) for g in found])[order] if found else order
        self.gram, self.first, self.count = np.unique(all_grams[order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << SLOTS, bool)
        self.known[_slot(self.gram)] = True
        self.width = max((int(edits.max()) for edits, _ in limits), default=0) + 1
        self.longest = max(map(len, self.text), default=0)

    def limits(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edits allowed in each fragment, and the q-grams that must be shared then."""
        lengths = ends - starts
        # few enough edits that some q-grams must survive them
        edits = np.minimum((self.error_rate * lengths).astype(np.int64), np.maximum(0, lengths // self.q - 1))
        return edits, np.maximum(1, lengths + 1 - self.q * (edits + 1))

    def found_in(self, text: str) -> list[int]:
        """Ids of the benchmark texts of which a fragment occurs in ``text``."""
        text = plain(text)
        own = grams(text, self.q)
        at = np.flatnonzero(self.known[_slot(own)])
        if not len(at) or not len(self.gram):
            return []
        entry = np.searchsorted(self.gram, own[at])
        entry[entry == len(self.gram)] = 0
        same = self.gram[entry] == own[at]
        at, entry = at[same], entry[same]
        if len(at) < self.least.min():
            return []
        times = self.count[entry]
        hit = np.repeat(self.first[entry] - np.cumsum(times) + times, times) + np.arange(times.sum())
        band = (np.repeat(at, times) - self.at[hit] + self.longest) // self.width
        key = (self.source[hit] << 40) | band
        order = np.argsort(key, kind="stable")
        keys, first, shared = np.unique(key[order], return_index=True, return_counts=True)
        # each band of diagonals counts together with the next, so any two neighbours are seen together
        ends = first + shared
        ends[:-1] = np.where(keys[1:] == keys[:-1] + 1, ends[1:], ends[:-1])
        leaks: set[int] = set()
        # a fragment shares no more than its whole text does
        for i in np.flatnonzero(ends - first >= self.least[keys >> 40]):
            source, start = int(keys[i]) >> 40, (int(keys[i]) & ((1 << 40) - 1)) * self.width - self.longest
            if self.item[source] not in leaks and self._occurs(source, text, start, self.at[hit[order[first[i] : ends[i]]]]):
                leaks.add(self.item[source])
        return list(leaks)

    def _occurs(self, source: int, text: str, start: int, shared: np.ndarray) -> bool:
        """Whether a fragment occurs in ``text`` if the benchmark text begins near ``start``, sharing q-grams at ``shared``."""
        length = len(self.text[source])
        starts, ends = fragments(length)
        edits, _ = self.limits(starts, ends)
        missing = np.arange(length + 1)
        missing[shared] = length
        missing = np.minimum.accumulate(missing[::-1])[::-1]  # the next q-gram that is not shared
        # an edit changes at most q q-grams in a row, which tells how many edits the missing ones take
        at, needed = starts, np.zeros(len(starts), np.int64)
        for _ in range(edits.max() + 1):
            at = missing[at]
            needed += at <= ends - self.q
            at = np.minimum(at + self.q, length)
        enough = needed <= edits
        for a, b, k in zip(starts[enough].tolist(), ends[enough].tolist(), edits[enough].tolist()):
            region = text[max(0, start + a - k) : max(0, start + b + 2 * self.width + k)]
            if aligned(self.text[source][a:b], region, k):
                return True
        return False


def write_indexes(benchmark: DataFrame, store, folder: str, index_chars: int) -> list[str]:
    """Index ``benchmark(item_id, text)`` in blocks of about ``index_chars`` characters; returns their files.

    Tasks build the indexes and write them to ``folder``, so neither the driver nor a
    single task sees the whole benchmark.
    """
    texts = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item"), "text").distinct()
    blocks = -(-(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // index_chars)

    def write(block: pd.DataFrame) -> pd.DataFrame:
        items = [(None if i is None else int(i), t) for i, t in zip(block["item"], block["text"])]
        path = f"{folder}/{uuid.uuid4().hex}"
        with store.open_output_stream(path) as out:
            pickle.dump(vars(Fragments(items)), out, protocol=5)
        return pd.DataFrame({"path": [path]})

    if not blocks:
        return []
    store.create_dir(folder)
    numbered = texts.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    return [r["path"] for r in numbered.groupBy("block").applyInPandas(write, "path string").collect()]


def _search(store, files: list[str]):
    """A function of texts that looks each batch up in one index after the other."""

    def read(path: str) -> Fragments:
        index = Fragments.__new__(Fragments)
        with store.open_input_file(path) as source:
            vars(index).update(pickle.load(source))
        return index

    @F.pandas_udf("array<long>")
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        held, index = None, None
        for texts in batches:
            found = [set() for _ in texts]
            for path in files:
                if path != held:
                    index = None  # frees the last one before the next is read
                    held, index = path, read(path)
                for own, text in zip(found, texts):
                    if text:
                        own.update(index.found_in(text))
            yield pd.Series([list(own) for own in found])

    return leaks


def with_leaks(docs: DataFrame, benchmark: DataFrame, column: str, index_chars: int = INDEX_CHARS) -> DataFrame:
    """``docs`` and an array of the ``item_id`` of every benchmark text found in ``text``.

    A task holds the index of one block of the benchmark at a time: a larger benchmark
    takes more passes over the texts, not more memory.
    Null texts, and benchmark texts that are null or shorter than a q-gram, match nothing.
    A benchmark text without an id counts, as a null in the array.  Repeated rows of
    either table change no other row's result; without documents the result is empty.
    """
    store, folder = file_system(docs.sparkSession, fresh_dir(docs.sparkSession, "benchmark_indexes"))
    files = write_indexes(benchmark, store, folder, index_chars)
    return docs.withColumn(column, _search(store, files)("text"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id`` and ``items``, the benchmark texts found in it, for every row of ``docs``; empty if clean."""
    return with_leaks(docs.select("doc_id", "text"), benchmark, "items").select("doc_id", F.array_sort("items").alias("items"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all of ``documents``."""
    return contamination(
        read_columns(spark, tables_dir, "documents", "doc_id", "text"),
        read_columns(spark, tables_dir, "benchmark", "item_id", "text"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs``, with all columns, that hold no benchmark passage."""
    column = "_leaks"
    while column in docs.columns:
        column += "_"
    return with_leaks(docs, benchmark, column).where(F.size(column) == 0).drop(column)
