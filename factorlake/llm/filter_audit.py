"""How document filters overlap, in every order they could run.

Each document fails some of the filters.  A decision diagram counts the documents of a
part of the corpus by what they fail: every level tests one filter, and every node
knows how many documents lie below it.  On the path of documents that pass everything,
the nodes beside it hold what each step removes.  Exchanging two adjacent levels turns
the diagram into that of another order, so all orders follow from one diagram.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm.storage import read_columns, saved

BLANKS = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Single-letter names of the filters, in the order of their bits.
TEXT_FILTERS = "ABCD"
REPEATS = "E"


class Diagram:
    """Counts by failure mask.  A node has two children: documents that pass its level's filter, and those that fail."""

    def __init__(self, filters: str, counts: dict[int, tuple[int, ...]]):
        """``counts`` has the measures of each mask, in which bit ``i`` stands for ``filters[i]``."""
        self.order = list(filters)
        self.levels: list[dict[tuple[int, int], int]] = [{} for _ in filters]
        self.children: dict[int, tuple[int, int]] = {}
        self.total: dict[int, tuple[int, ...]] = {}
        leaves: dict[tuple[int, ...], int] = {}
        none = (0,) * len(next(iter(counts.values())))
        below = []
        for path in range(1 << len(filters)):  # the first filter decides between the halves
            mask = int(f"{path:0{len(filters)}b}"[::-1], 2)
            leaf = leaves.setdefault(counts.get(mask, none), len(leaves))
            self.total[leaf] = counts.get(mask, none)
            below.append(leaf)
        self.made = len(leaves)
        for level in reversed(range(len(filters))):
            below = [self._node(level, *pair) for pair in zip(below[::2], below[1::2])]
        self.root = below[0]

    def _node(self, level: int, passed: int, failed: int) -> int:
        """The node with these children; equal nodes exist once."""
        node = self.levels[level].get((passed, failed))
        if node is None:
            node, self.made = self.made, self.made + 1
            self.levels[level][passed, failed] = node
            self.children[node] = passed, failed
            self.total[node] = tuple(map(sum, zip(self.total[passed], self.total[failed])))
        return node

    def swap(self, level: int) -> None:
        """Exchange a level with the next.  Nodes above and below stay as they are."""
        upper, lower = self.levels[level], self.levels[level + 1]
        self.levels[level], self.levels[level + 1] = {}, {}
        for (passed, failed), node in upper.items():
            (both, second), (first, neither) = self.children[passed], self.children[failed]
            pair = self._node(level + 1, both, first), self._node(level + 1, second, neither)
            self.levels[level][pair] = node
            self.children[node] = pair
        for node in lower.values():
            del self.children[node], self.total[node]
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Each filter in turn, with the measures of what it keeps and of what it removes."""
        node = self.root
        for name in self.order:
            node, failed = self.children[node]
            yield name, self.total[node], self.total[failed]


def adjacent_swaps(n: int) -> Iterator[int]:
    """Positions to exchange with the next one, so that ``n`` things come into every order once."""
    if n < 2:
        return
    others, forwards = adjacent_swaps(n - 1), False
    while True:  # the last thing walks through the others, which change places in between
        yield from range(n - 1) if forwards else reversed(range(n - 1))
        swap = next(others, None)
        if swap is None:
            return
        yield swap if forwards else swap + 1
        forwards = not forwards


def audit_orders(filters: str, counts: dict[int, tuple[int, int, int]]) -> list[tuple]:
    """Every step of every order: what the filter keeps, removes and would remove elsewhere."""
    diagram, orders = Diagram(filters, counts), {}
    orders["".join(diagram.order)] = list(diagram.steps())
    for level in adjacent_swaps(len(filters)):
        diagram.swap(level)
        orders["".join(diagram.order)] = list(diagram.steps())
    fails, alone, shared = {}, {}, dict.fromkeys(filters, 0)
    for steps in orders.values():
        fails[steps[0][0]], alone[steps[-1][0]] = steps[0][2][0], steps[-1][2][0]
        for name, _, removed in steps:
            shared[name] += removed[0]
    return [
        (order, step, kept[0], removed[0], fails[name] - removed[0], alone[name], removed[1], removed[2], shared[name])
        for order, steps in orders.items()
        for step, (name, kept, removed) in enumerate(steps, 1)
    ]


def filter_interactions(failures: DataFrame, filters: str) -> DataFrame:
    """Steps of all orders of ``filters`` for every part of ``failures(part, mask, good, toxic)``.

    Bit ``i`` of ``mask`` is set if the document fails ``filters[i]``; ``good`` and
    ``toxic`` say how a document is labelled.  The number of orders is the factorial of
    that of filters, so this is meant for a handful of them.  Documents are counted by
    mask before they move, so a part of any size is a few rows.
    """
    counts = failures.groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        measures = zip(*(part[c].tolist() for c in ("n", "good", "toxic")))
        found = pd.DataFrame(audit_orders(filters, dict(zip(part["mask"].tolist(), measures))), columns=names)
        found.insert(0, "part", part["part"].iloc[0])
        return found

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in names[2:])
    return counts.groupBy("part").applyInPandas(audit, schema)


def _text_mask(text: Column, words: Column) -> Column:
    """Bits of ``TEXT_FILTERS``: too short, repetitive, loud, or with signs of markup."""
    size = F.length(text)
    n = F.when(F.btrim(text, F.lit(BLANKS)) == "", 0).otherwise(F.size(words))
    fails = [
        n < 200,
        (n > 0) & (100 * F.size(F.array_distinct(words)) < 50 * n),
        100 * (size - F.length(F.translate(text, CAPITALS, ""))) > 3 * size,
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((f.cast("int") * (1 << i) for i, f in enumerate(fails)), F.lit(0))


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, good, toxic`` for every row of ``docs(doc_id, text, lang)``.

    A document fails ``A`` with under 200 words, ``B`` if under half of its words differ,
    ``C`` if over 3 % of its characters are capital letters, ``D`` if it holds any of
    ``#$%&*|``, and ``E`` if a document with a smaller ``doc_id`` has the same text.
    A null text is empty and a null ``lang`` is the part with the empty name.  A null
    ``doc_id`` is neither smaller nor larger than another, and has no label.  Rows that
    repeat are counted each; if labels repeat, one that applies is enough.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    split = texts.withColumn("words", F.split(F.btrim("text", F.lit(BLANKS)), r"[\x20\x09-\x0D]+"))
    rows = saved(
        split.select("doc_id", "part", F.unhex(F.md5("text")).alias("h"), _text_mask(F.col("text"), F.col("words")).alias("mask")),
        "failures",
    )
    # Joined by text and id together, so copies of one text spread over all tasks.
    first = rows.groupBy("h").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marked = labels.groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    repeats = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.join(first, ["h", "doc_id"], "left").join(marked, "doc_id", "left").select(
        "part", (F.col("mask") + repeats.cast("int") * (1 << len(TEXT_FILTERS))).alias("mask"), "good", "toxic"
    )


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All orders of the five filters over all of ``documents``, by language."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text", "lang")
    labels = read_columns(spark, tables_dir, "labels", "doc_id", "quality", "toxic")
    return filter_interactions(document_failures(docs, labels), TEXT_FILTERS + REPEATS)
