"""Packing tokenised documents into sequences of fixed length with little padding.

Only the histogram of piece lengths decides how sequences are composed.  It has
at most one entry per length, so the driver plans the packing for any number of
documents; pieces then find their place by their rank among those of equal length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.llm.storage import read_columns, saved

MAX_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Byte-level BPE ranks, and how the vocabulary's tokenizer splits text before merging.
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = {"<|endoftext|>": 50256}
#: Words whose ids a task remembers at a time.
REMEMBERED = 300_000


def load_ranks(tokenizer_dir: str) -> dict[bytes, int]:
    with open(os.path.join(tokenizer_dir, VOCABULARY), "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def encoder(ranks: dict[bytes, int]) -> Callable[[str], bytes]:
    """A function from text to its token ids as little-endian unsigned 32-bit numbers.

    Only the first character of a token can be a space that stands alone, so words
    are encoded with the space before them and remembered.  A text's new words are
    encoded at once and told apart by those spaces.  Texts with runs of spaces (also
    non-breaking ones) or special tokens, where that does not hold, are encoded as a whole.
    """
    bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
    whole = lambda text: bpe.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
    spaced = np.zeros(max([*ranks.values(), *SPECIAL.values()]) + 1, bool)
    spaced[[rank for piece, rank in ranks.items() if piece.startswith(b" ")]] = True
    known: dict[str, bytes] = {"": b""}

    def remember(words: list[str]) -> None:
        """Words of one text in their order; only the first may lack its space."""
        if len(known) > REMEMBERED:
            known.clear()
            known[""] = b""
        ids = whole("".join(words))
        starts = (4 * np.flatnonzero(spaced[ids])).tolist()
        if words[0][0] != " ":
            starts.insert(0, 0)
        ids = ids.tobytes()
        known.update((word, ids[a:b]) for word, a, b in zip(words, starts, [*starts[1:], len(ids)], strict=True))

    def encode(text: str) -> bytes:
        if "  " in text or " \u00a0" in text or "\0" in text or any(s in text for s in SPECIAL):
            return whole(text).tobytes()
        words = text.replace(" ", "\0 ").split("\0")
        ids = list(map(known.get, words))
        if None in ids:
            new = [i for i, got in enumerate(ids) if got is None]
            remember(list(dict.fromkeys(words[i] for i in new)))
            for i in new:
                ids[i] = known[words[i]]
        return b"".join(ids)

    return encode


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Each document's ids, ended by id 1 and cut every ``max_tokens``: one row per piece.

    ``part`` names the task that made the row and ``nth`` counts its earlier
    pieces of equal length; write the rows before using them.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, seen = encoder(ranks), Counter()
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text or "") + end
                total = len(ids) // 4
                for start in range(0, total, max_tokens):
                    length = min(max_tokens, total - start)
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((doc_id, start, length, crc, total, part, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "nth"])

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, nth long"
    return docs.mapInPandas(cut, schema)


def pack_histogram(counts: dict[int, int], max_tokens: int = MAX_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Compositions of sequences and how many of each: shortest pack first.

    Lengths are placed from the longest to the shortest.  Each goes to the pack that is
    shortest so far, again and again, as long as any has room; what is left opens new packs.
    """
    packs: dict[int, list] = defaultdict(list)  # by tokens used
    for length in sorted(counts, reverse=True):
        left = counts[length]
        shortest = sorted(used for used in packs if packs[used] and used + length <= max_tokens)
        while left and shortest:
            used = heappop(shortest)
            if not packs[used]:
                continue
            pattern, n = packs[used].pop()
            # as many at once as keep these packs no longer than the next
            level = shortest[0] if shortest else max_tokens
            each = min(max(1, (level - used) // length), left)
            take = min(n, left // each)
            if n > take:
                packs[used].append((pattern, n - take))
            left -= take * each
            total = used + each * length
            packs[total].append((pattern + (length,) * each, take))
            if total + length <= max_tokens:
                heappush(shortest, total)
            if packs[used]:
                heappush(shortest, used)
        while left:  # as many of this length as fit share a new pack
            each = min(max_tokens // length, left)
            packs[each * length].append(((length,) * each, left // each))
            left %= each
    return [pack for used in sorted(packs) for pack in packs[used]]


def slots(packs: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length, rows ``(first rank, first sequence, offset)`` ordered by rank."""
    found, placed, sequence = defaultdict(list), Counter(), 0
    for pattern, n in packs:
        offset = 0
        for length in pattern:
            found[length].append((placed[length], sequence, offset))
            placed[length] += n
            offset += length
        sequence += n
    return {length: np.array(rows, np.int64) for length, rows in found.items()}


def pack_documents(docs: DataFrame, tokenizer_dir: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    ``start`` and ``length`` give the piece's place among its document's ids,
    ``sequence_id`` and ``offset`` its place in the sequences, which are filled
    from 0 without gaps.  Ids are those of the vocabulary's tokenizer file, taken from its
    merge ranks, which is several times faster.  ``docs`` needs ``doc_id`` and ``text``.  A null or
    empty text is the end token alone; repeated rows are packed as often as they
    occur; an empty table gives no sequences.
    """
    pieces = saved(token_pieces(docs.select("doc_id", "text"), load_ranks(tokenizer_dir), max_tokens), "pieces")
    per_task = pieces.groupBy("length", "part").count()
    histogram = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = slots(pack_histogram(histogram, max_tokens))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.empty((len(lengths), 2), np.int64)
        for length, rows in lengths.groupby(lengths).indices.items():
            table, rank = places[length], ranks.to_numpy()[rows]
            at = np.searchsorted(table[:, 0], rank, side="right") - 1
            out[rows, 0] = table[at, 1] + rank - table[at, 0]
            out[rows, 1] = table[at, 2]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = pieces.join(before, ["length", "part"]).withColumn("at", place("length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "at.sequence_id", "at.offset")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All of ``documents`` packed into sequences of 2048 tokens."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    return pack_documents(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])
