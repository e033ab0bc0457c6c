"""Scoring documents by masked pseudo-likelihood.

A small network predicts every token of a text from those before and after it, over
the whole byte-level vocabulary.  A token is written as one to four digits of base 37,
the fewer the more frequent it is in the corpus, and its probability is that of the
first digit times those of the others given the digits before them, so no token needs
all 50,000 scores.  Training passes over every
document; a small corpus is read several times.  A document's score sums the
log-probabilities of its tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm.packing import encoder, load_ranks
from factorlake.llm.storage import read_columns, saved

BASE = 37
IDS = BASE**3
#: Stands for what lies beyond a text; the vocabulary has no such id.
OUTSIDE = IDS - 1
#: How many tokens, from the most frequent, are told by one, two and three digits; all others have four.
#: Every sequence of digits leads to a token: these numbers leave room for exactly ``IDS``.
SHORT = (22, 370, 5639)
#: How many sequences of one, two and three digits go on.
LONGER = list(accumulate(SHORT, lambda before, ended: before * BASE - ended, initial=1))[1:]
STEPS = len(SHORT) + 1
SIDE = 3  # tokens seen on either side
NEAR = np.array([i for i in range(-SIDE, SIDE + 1) if i])
HIDDEN = 16
ROUNDS, BATCH, RATE = 3, 2048, 0.05
#: Tokens that training reads at least; a smaller corpus is read repeatedly, up to so many times.
LEAST_TOKENS, MOST_PASSES = 6_000_000, 60
#: Tokens held at a time.
CHUNK = 1 << 16
#: Weights in one row of the tables that learners hand over.
PART = 1 << 14


def tokenised(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, ids`` (two bytes for each token; null if there are none) and ``n_chars`` for every row of ``docs(doc_id, text)``."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = encoder(ranks)
        for batch in batches:
            ids = [np.frombuffer(ids_of(t), "<u4").astype("<u2").tobytes() if t else None for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids, "n_chars": [len(t or "") for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary, n_chars long")


def token_chunks(texts: Iterator[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of successive texts with ``OUTSIDE`` around each text, and for each token the text's number or -1."""
    gap, none = np.full(SIDE, OUTSIDE, np.uint16), np.full(SIDE, -1)
    tokens, owners, held = [gap], [none], 0
    for i, ids in enumerate(texts):
        if ids:
            tokens += [np.frombuffer(ids, "<u2"), gap]
            owners += [np.full(len(ids) // 2, i), none]
            held += len(ids) // 2
        if held >= CHUNK:
            yield np.concatenate(tokens), np.concatenate(owners)
            tokens, owners, held = [gap], [none], 0
    if held:
        yield np.concatenate(tokens), np.concatenate(owners)


def batches_of(owners: np.ndarray) -> list[tuple[slice, slice]]:
    """Successive runs of a chunk's tokens: with their neighbours, and without."""
    ends = range(SIDE, len(owners) - SIDE, BATCH)
    return [(slice(i - SIDE, min(i + BATCH + SIDE, len(owners))), slice(i, min(i + BATCH, len(owners) - SIDE))) for i in ends]


def _first_of_each(ordered: np.ndarray) -> np.ndarray:
    """Where each different number of ``ordered`` begins."""
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])


def _cross_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b``, a thousand rows at a time: BLAS is twice as fast on products of that size."""
    return sum(a[i : i + 1024].T @ b[i : i + 1024] for i in range(0, len(a), 1024))


def _digits(ranks: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each step the first of the ascending ``ranks`` that has a digit there, the number of the digits before, and the digit."""
    steps, start = [], np.searchsorted(ranks, np.cumsum((0, *SHORT)))
    for step, first in enumerate(start):
        steps.append((first, ranks[first:] - sum(SHORT[:step])))
    # a place at one depth hangs from a place at the depth above, after the tokens that end there
    for step in range(len(steps) - 1, 0, -1):
        first, place = steps[step]
        above = steps[step - 1][1]
        above[first - steps[step - 1][0] :] = SHORT[step - 1] + place // BASE
    return [(first, place // BASE, place % BASE) for first, place in steps]


class Network:
    """Token embeddings weighted by place, one hidden layer, and a prediction of each digit.

    The digits already known scale the hidden layer and shift the scores of the next one.
    ``ranks`` numbers the tokens from the most frequent; by default they are in order.
    """

    SHAPES = [(IDS, HIDDEN), (2 * SIDE, HIDDEN)] + [(HIDDEN + 1, BASE)] * STEPS + [
        shape for known in LONGER for shape in ((known, HIDDEN + 1), (known, BASE))
    ]

    def __init__(self, weights: list[np.ndarray] | None = None, ranks: np.ndarray | None = None):
        self.ranks = np.arange(IDS, dtype=np.uint16) if ranks is None else ranks
        random = np.random.default_rng(3)
        # scales begin near one, shifts at zero
        starts = [(0, 0.1), (0, 1)] + STEPS * [(0, 0.1)] + len(LONGER) * [(1, 0.1), (0, 0)]
        self.weights = weights or [random.normal(*s, shape).astype(np.float32) for s, shape in zip(starts, self.SHAPES)]

    @classmethod
    def from_flat(cls, flat: np.ndarray, ranks: np.ndarray) -> Network:
        ends = np.cumsum([np.prod(shape) for shape in cls.SHAPES])[:-1]
        return cls([part.reshape(shape).copy() for part, shape in zip(np.split(flat, ends), cls.SHAPES)], ranks)

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights])

    def log_probability(self, tokens: np.ndarray, wanted: np.ndarray, learn=None) -> np.ndarray:
        """Of each ``wanted`` token between its neighbours.

        ``tokens`` are successive ones, with ``SIDE`` more at either end than ``wanted``
        has marks.  ``learn`` gets the gradient of each weight array's touched rows.
        """
        tokens, (embedding, place) = np.take(self.ranks, tokens), self.weights[:2]
        # a row for each feature of the neighbours, so that numpy works on long rows
        size, seen = len(wanted), np.ascontiguousarray(np.take(embedding, tokens, axis=0).T)
        inner = np.zeros((HIDDEN, size), np.float32)
        for at, p in zip(NEAR + SIDE, place):
            inner += seen[:, at : at + size] * p[:, None]
        np.tanh(inner, out=inner)
        # in order of the targets: those with the same first digits lie together
        rows = np.flatnonzero(wanted)
        target = tokens[rows + SIDE]
        by_target = np.argsort(target, kind="stable")
        rows, target = rows[by_target], target[by_target].astype(np.int32)
        hidden = np.ones((len(rows), HIDDEN + 1), np.float32)
        hidden[:, :-1] = np.take(np.ascontiguousarray(inner.T), rows, axis=0)
        places, ones = np.arange(len(rows)) * BASE, np.ones(BASE, np.float32)
        found, back = np.zeros(len(rows), np.float32), np.zeros_like(hidden)
        for step, (start, known, digit) in enumerate(_digits(target)):
            if start == len(rows):
                break
            scores, scaled = self.weights[2 + step], hidden[start:]
            digit += places[: len(digit)]  # its place among all scores
            if step:
                table = 2 * step + STEPS
                scale = np.take(self.weights[table], known, axis=0)
                scaled = scaled * scale
            x = scaled @ scores
            if step:
                x += np.take(self.weights[table + 1], known, axis=0)
            found[start:] += np.take(x, digit)
            np.exp(x, out=x)
            total = x @ ones
            found[start:] -= np.log(total)
            if learn:
                x *= (1 / total)[:, None]
                x.reshape(-1)[digit] -= 1  # probabilities less 1 at the target: the gradient of the scores
                learn(2 + step, slice(None), _cross_product(scaled, x))
                wrong = x @ scores.T
                if step:
                    first = _first_of_each(known)
                    learn(table, known[first], np.add.reduceat(wrong * hidden[start:], first))
                    learn(table + 1, known[first], np.add.reduceat(x, first))
                    wrong *= scale
                back[start:] += wrong
        if learn:
            pushed = np.zeros((size, HIDDEN), np.float32)
            pushed[rows] = back[:, :-1] * (1 - hidden[:, :-1] ** 2)
            pushed, by_feature = np.ascontiguousarray(pushed.T), np.zeros((HIDDEN, 2 * SIDE + 1), place.dtype)
            by_feature[:, NEAR + SIDE] = place.T
            own = np.stack([np.convolve(p, weights) for p, weights in zip(pushed, by_feature)], axis=1)
            learn(1, slice(None), np.stack([np.vecdot(pushed, seen[:, at : at + size]) for at in NEAR + SIDE]))
            order = np.argsort(tokens, kind="stable")
            first = _first_of_each(tokens[order])
            learn(0, tokens[order[first]], np.add.reduceat(np.take(own, order, axis=0), first))
        logs = np.empty_like(found)
        logs[by_target] = found
        return logs

    def learner(self):
        """A function that takes Adagrad steps on this network."""
        squares = [np.full_like(w, 1e-6) for w in self.weights]

        def learn(i: int, rows, gradient: np.ndarray) -> None:
            seen = squares[i][rows] + gradient**2
            squares[i][rows] = seen
            self.weights[i][rows] -= RATE * gradient / np.sqrt(seen)

        return learn


def frequency_ranks(texts: DataFrame) -> tuple[np.ndarray, int]:
    """The place of every token by its frequency in all of ``texts(ids)``, ties by id, and the number of tokens."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(IDS, np.int64)
        for batch in batches:
            tokens = np.frombuffer(b"".join(filter(None, batch["ids"])), "<u2")
            for start in range(0, len(tokens), CHUNK):
                counts += np.bincount(tokens[start : start + CHUNK], minlength=IDS)
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"token": found, "n": counts[found]})

    counts = np.zeros(IDS, np.int64)
    for token, n in texts.select("ids").mapInPandas(count, "token int, n long").groupBy("token").agg(F.sum("n")).collect():
        counts[token] = n
    ranks = np.empty(IDS, np.uint16)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(IDS)
    return ranks, int(counts.sum())


def fit(texts: DataFrame, rounds: int = ROUNDS) -> Network:
    """Train on all of ``texts(ids)``, each in one of the rounds.

    In each round every task starts from the common weights and trains on the round's
    texts in its part of the table, so learners grow with the corpus.  The new common
    weights are the learners' mean, weighted by tokens and taken by Spark in small
    parts; one set of weights reaches the driver.
    """
    ranks, size = frequency_ranks(texts)
    passes = max(1, min(MOST_PASSES, LEAST_TOKENS // max(1, size)))
    spark, flat = texts.sparkSession, Network().flat()
    for round_ in range(rounds):
        common = spark.sparkContext.broadcast(flat)

        def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, random, n = Network.from_flat(common.value, ranks), np.random.default_rng(round_), 0
            learn = own.learner()
            for tokens, owners in token_chunks(x for batch in batches for x in batch["ids"]):
                n += int((owners >= 0).sum())
                for _ in range(passes):
                    runs = batches_of(owners)
                    random.shuffle(runs)
                    for window, owner in runs:
                        own.log_probability(tokens[window], owners[owner] >= 0, learn)
            if n:
                parts = np.split(own.flat(), range(PART, len(flat), PART))
                yield pd.DataFrame({"part": range(len(parts)), "n": n, "weights": [p.tobytes() for p in parts]})

        def average(parts: pd.DataFrame) -> pd.DataFrame:
            weights = np.stack([np.frombuffer(w, np.float32) for w in parts["weights"]])
            mean = np.average(weights, axis=0, weights=parts["n"]).astype(np.float32)
            return pd.DataFrame({"part": parts["part"].iloc[:1], "weights": [mean.tobytes()]})

        share = texts.select("ids").where(F.pmod(F.xxhash64("ids"), F.lit(rounds)) == round_)
        learnt = share.mapInPandas(train, "part int, n long, weights binary").groupBy("part")
        found = learnt.applyInPandas(average, "part int, weights binary").orderBy("part").collect()
        if found:
            flat = np.frombuffer(b"".join(r["weights"] for r in found), np.float32)
        common.destroy()
    return Network.from_flat(flat, ranks)


def score(texts: DataFrame, network: Network) -> DataFrame:
    """``doc_id, n_chars, log_likelihood, mean_log_likelihood`` for every row of ``texts(doc_id, ids, n_chars)``.

    The mean is per character.  Null and empty texts have no characters,
    log-likelihood 0 and a null mean.  Repeated rows have the same score; an empty
    table gives an empty result.
    """
    common, ranks = texts.sparkSession.sparkContext.broadcast(network.flat()), network.ranks

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Network.from_flat(common.value, ranks)
        for batch in batches:
            sums = np.zeros(len(batch))
            for tokens, owners in token_chunks(iter(batch["ids"])):
                for window, owner in batches_of(owners):
                    text = owners[owner]
                    logs = own.log_probability(tokens[window], text >= 0)
                    sums += np.bincount(text[text >= 0], logs, len(batch))
            yield batch[["doc_id", "n_chars"]].assign(log_likelihood=sums)

    scored = texts.select("doc_id", "n_chars", "ids").mapInPandas(add_up, "doc_id long, n_chars long, log_likelihood double")
    return scored.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_chars"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on all documents and score each of them."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    texts = saved(tokenised(docs, load_ranks(os.environ["TOKENIZER_DIR"])), "token-ids")
    return score(texts, fit(texts))
