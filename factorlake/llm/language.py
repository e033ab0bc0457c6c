"""Language identification by unigram pieces, summed over every way to segment a word.

Each language has a probability for every piece of a public vocabulary.  The
probability of a word is the sum over all its segmentations into pieces, which a
forward pass over the word's positions yields without listing them.  Expected
piece counts from the same sums, forwards and backwards, train the probabilities.
"""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.llm.storage import read_columns

VOCABULARY = "piece_bpe_32k.model"
UNKNOWN = "und"
#: Labelled documents to learn from, for each language at most.
SAMPLE = 400
ROUNDS = 4
#: Letters scored at a time, so that products of probabilities stay within double precision.
STRETCH = 32
#: Log-likelihood per letter that a text in a known language may lack against the labelled ones, and what
#: every text is granted in all, as a few rare words say little.
LEAST_FIT, GRANTED = -1.3, 20.0
LETTERS = re.compile(r"[^\W\d_]+")
#: The same without parts of numbers, keys and identifiers, which fit no language.
WHOLE_WORDS = re.compile(r"\b[^\W\d_]++\b")
WORD_START = "▁"
#: Odd multipliers of the hash for pieces.
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def words_of(text: str, pattern: re.Pattern = LETTERS) -> list[str]:
    """Runs of letters in lower case, longer ones in stretches of 32.  Signs such as ½ or ² alone are numbers."""
    words = [w for w in pattern.findall(text.lower()) if not w.isnumeric()]
    if max(map(len, words), default=0) <= STRETCH:
        return words
    return [w[i : i + STRETCH] for w in words for i in range(0, len(w), STRETCH)]


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) * MIX


class Vocabulary:
    """Pieces by a hash that grows letter by letter, so that all substrings of many words are looked up at once."""

    def __init__(self, pieces: list[str]):
        self.size, self.longest = len(pieces), max(map(len, pieces), default=0)
        hashes, self.begins = np.zeros(len(pieces), np.uint64), np.zeros(1 << 20, bool)
        for i, piece in enumerate(pieces):
            h = 0
            for code in _codes(piece).tolist():
                h = (h * int(BASE) + code) % (1 << 64)
                self.begins[h >> 44] = True
            hashes[i] = h
        self.pieces = np.argsort(hashes)
        self.hashes = hashes[self.pieces]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece of each hash, or -1."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), self.size - 1)
        return np.where(self.hashes[at] == hashes, self.pieces[at], -1)


def load_vocabulary(tokenizer_dir: str) -> Vocabulary:
    """The vocabulary's lower-case pieces of letters; a leading mark stands for the start of a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, VOCABULARY))
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    fit = (p for p in pieces if p == p.lower() and re.fullmatch(rf"{WORD_START}?[^\W\d_]*", p) and p)
    return Vocabulary(list(dict.fromkeys(fit)))


class Segmentations:
    """All pieces that fit into some words: ``(word, start, end, piece)``, grouped by end."""

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        self.lengths = np.array([len(w) + 1 for w in words], np.int64)
        codes = _codes("".join(WORD_START + w for w in words))
        word = np.repeat(np.arange(len(words)), self.lengths)
        ends = np.cumsum(self.lengths)
        begin, left = np.arange(len(codes)) - (ends - self.lengths)[word], ends[word] - np.arange(len(codes))
        at, h, rows = np.arange(len(codes)), np.zeros(len(codes), np.uint64), []
        for length in range(1, vocabulary.longest + 1):
            h = h * BASE + codes[at + length - 1]
            piece = vocabulary.find(h)
            if length == 1:  # any single letter can stand alone
                piece[piece < 0] = vocabulary.size
            hit = piece >= 0
            rows.append(np.stack([word[at[hit]], begin[at[hit]], begin[at[hit]] + length, piece[hit]], axis=1))
            more = (left[at] > length) & vocabulary.begins[(h >> np.uint64(44)).astype(np.int64)]
            at, h = at[more], h[more]
        table = np.concatenate(rows) if rows else np.zeros((0, 4), np.int64)
        self.table = table[np.lexsort((table[:, 0], table[:, 2]))]
        self.by_end = np.searchsorted(self.table[:, 2], np.arange(1, self.lengths.max(initial=0) + 2))

    def forward(self, p: np.ndarray) -> np.ndarray:
        """``[position, word, language]``: probability of each word's beginning up to a position."""
        sums = np.zeros((len(self.by_end), len(self.lengths), p.shape[1]))
        sums[0] = 1
        for end in range(1, len(self.by_end)):
            word, start, _, piece = self.table[self.by_end[end - 1] : self.by_end[end]].T
            own = sums[start, word] * p[piece]
            first = np.flatnonzero(np.diff(word, prepend=-1))
            if len(first):
                sums[end, word[first]] = np.add.reduceat(own, first)
        return sums

    def expected(self, p: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of every piece if word ``k`` occurs ``counts[k]`` times (one language)."""
        ahead, everyone = self.forward(p), np.arange(len(self.lengths))
        back = np.zeros_like(ahead)
        back[self.lengths, everyone] = 1
        total, uses = ahead[self.lengths, everyone], np.zeros(len(p))
        for end in range(len(self.by_end) - 1, 0, -1):
            word, start, _, piece = self.table[self.by_end[end - 1] : self.by_end[end]].T
            rest = p[piece] * back[end, word]
            np.add.at(back, (start, word), rest)
            np.add.at(uses, piece, (ahead[start, word] * rest / total[word] * counts[word, None])[:, 0])
        return uses


def learn(samples: dict[str, list[str]], vocabulary: Vocabulary, rounds: int = ROUNDS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages in order, the probability of each piece (and of an unknown letter, last) in each, and how well they fit.

    The last is the mean log-likelihood per letter of each language's own sample; the start of a word counts as a letter.
    """
    languages, columns, typical = sorted(samples), [], []
    for language in languages:
        counts = Counter(w for text in samples[language] for w in words_of(text))
        size = vocabulary.size + 1
        seen, p = Segmentations(list(counts), vocabulary), np.full((size, 1), 1 / size)
        for _ in range(rounds if counts else 0):
            uses = seen.expected(p, np.array(list(counts.values()), float)) + 0.01
            p = (uses / uses.sum())[:, None]
        columns.append(p)
        logs, times = np.log(seen.forward(p)[seen.lengths, np.arange(len(counts)), 0]), np.array(list(counts.values()), float)
        typical.append(logs @ times / max(1.0, seen.lengths @ times))
    return languages, np.hstack(columns) if columns else np.ones((vocabulary.size + 1, 0)), np.array(typical)


def predictor(languages: list[str], p: np.ndarray, typical: np.ndarray, vocabulary: Vocabulary):
    """A column function from text to ``struct(lang_pred, score, fit)``.

    ``score`` compares the known languages only; ``fit`` is by how much the text's mean
    log-likelihood per letter exceeds that of the language's own sample.
    """

    @F.pandas_udf("lang_pred string, score double, fit double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        number: dict[str, int] = {}
        numbered = lambda words: [number.setdefault(w, len(number)) for w in words]
        docs = [numbered(words_of(t)) if t else [] for t in texts]
        whole = [numbered(words_of(t, WHOLE_WORDS)) if t else [] for t in texts]
        words = list(number)
        letters = np.array([len(w) + 1 for w in words], np.int64)
        logs = np.empty((len(words), len(languages)))
        for i in range(0, len(words), 20_000):
            part = Segmentations(words[i : i + 20_000], vocabulary)
            logs[i : i + 20_000] = np.log(part.forward(p)[part.lengths, np.arange(len(part.lengths))])
        out = []
        for doc, fitting in zip(docs, whole):
            if not doc or not languages:
                out.append((UNKNOWN, 0.0, None))
                continue
            total = logs[doc].sum(axis=0)
            best = int(total.argmax())
            fitting = fitting or doc
            fit = float((logs[fitting, best].sum() + GRANTED) / letters[fitting].sum() - typical[best])
            out.append((languages[best], float(1 / np.exp(total - total[best]).sum()), fit))
        return pd.DataFrame(out, columns=["lang_pred", "score", "fit"]).astype({"fit": float})

    return predict


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing and never learned from: a fixed quarter."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def smallest_hashes(labelled: DataFrame, sample: int) -> DataFrame:
    """``doc_id, lang`` of the ``sample`` rows of each language with the smallest hash of ``doc_id``.

    Rows are first counted by the leading 16 bits of the hash, which tells how far
    to look: only rows up to there are ranked, however common a language is.
    """
    hashed = labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("h"))
    hashed = hashed.withColumn("step", F.shiftright("h", 48))
    earlier = Window.partitionBy("lang").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = hashed.groupBy("lang", "step").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    # at most ``sample`` steps of a language come before its sample is full
    near = hashed.join(F.broadcast(steps.where(F.col("before") < sample).select("lang", "step")), ["lang", "step"])
    order = F.row_number().over(Window.partitionBy("lang").orderBy("h", "doc_id"))
    return near.withColumn("nth", order).where(F.col("nth") <= sample).select("doc_id", "lang")


def train(docs: DataFrame, tokenizer_dir: str, sample: int = SAMPLE):
    """Learn from ``sample`` labelled documents of each language at most; returns a ``predictor``.

    They are those with the smallest hash of ``doc_id`` outside the held-out
    quarter, so every run picks the same.
    """
    labelled = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = smallest_hashes(labelled, sample).distinct()
    # the sample is bounded, so it can be sent to every task that looks for its texts
    texts = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
    samples: dict[str, list[str]] = {}
    for row in texts.where("text is not null").toLocalIterator():
        samples.setdefault(row["lang"], []).append(row["text"])
    vocabulary = load_vocabulary(tokenizer_dir)
    return predictor(*learn(samples, vocabulary), vocabulary)


def identify_languages(docs: DataFrame, tokenizer_dir: str, sample: int = SAMPLE) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs(doc_id, text, lang)``.

    ``lang_pred`` is a language seen in ``lang``, or ``und`` with score 0 if the
    text is null or has no letters, or if no row has a language to learn from.
    ``score`` is the language's probability given the text.  Repeated rows are
    predicted alike; an empty table gives an empty result.
    """
    predict = train(docs, tokenizer_dir, sample)
    found = docs.select("doc_id", predict("text").alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.lang_pred", "found.score")


def document_languages(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The predicted language of every document."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text", "lang")
    return identify_languages(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])


def drop_unidentified(docs: DataFrame, tokenizer_dir: str, least: float = 0.5, least_fit: float = LEAST_FIT) -> DataFrame:
    """Rows of ``docs``, with all columns, whose text is in a known language.

    That language has probability ``least`` or more among the known ones, and the text
    fits it about as well as the labelled texts do, which one in another language does not.
    """
    found = train(docs, tokenizer_dir)("text")
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= least) & (found["fit"] >= least_fit))
