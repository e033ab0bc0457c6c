"""Secrets in texts: known formats, and strings that look random.

Known formats are patterns.  Other secrets are told from ordinary identifiers by
two Markov models of characters, one of random strings and one of identifiers:
every stretch of a longer string that the first explains much better is reported, so
ordinary words joined to a secret do not hide it.  All of it runs as built-in column functions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm.storage import read_columns

#: By kind: the pattern, the group whose length counts, and the least length.
FORMATS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Shorter strings are too short to tell a random one from a name.
CANDIDATE = r"[A-Za-z0-9+/_=-]{12,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Documents that the labelled strings are drawn from.
SAMPLE = 2000
#: Least log-likelihood ratio of a stretch in all, and for each of its characters.
LEAST_TOTAL, LEAST_MEAN = 15.0, 0.6

SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def _spans(text: Column, pattern: str, kind: int, group: int) -> Column:
    """Every match as ``(start, kind, end, value)`` in code points, ``value`` being the group's text.

    Texts between matches and the matches themselves take turns, so their lengths add up to the positions.
    """
    regex = F.lit(pattern)
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("value"),
    )

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).cast(SPAN).alias("spans"))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    spans = F.aggregate(parts, zero, step, lambda done: F.filter(done["spans"], lambda s: s["value"].isNotNull()))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def labelled_strings(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``(value, is_random)``: digests in the usual encodings, and identifiers made of words and numbers.

    Both come from the ``sample`` documents with the smallest hash of ``doc_id``.
    """
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    digest = F.sha2(F.col("doc_id").cast("string"), 512)
    encoded = F.base64(F.unhex(digest))
    random = ids.select(F.explode(F.array(encoded, F.translate(encoded, "+/", "-_"), F.upper(encoded), digest)).alias("value"))
    # the sample is bounded, so it can be sent to every task that looks for its texts
    words = docs.join(F.broadcast(ids), "doc_id", "left_semi").select(
        F.filter(F.split("text", rf"[^{ALPHABET}]+"), lambda w: ~w.rlike("[0-9+/=]") & (w != "")).alias("w")
    )
    threes = words.where(F.size("w") > 0).select(
        F.posexplode(F.transform(F.sequence(F.lit(1), F.size("w"), F.lit(3)), lambda i: F.slice("w", i, F.lit(3)))).alias("nth", "w")
    )
    styles = [F.array_join("w", s) for s in ("_", "-", "/", "")]
    styles += [F.upper(F.array_join("w", "_")), F.array_join(F.transform("w", F.initcap), "")]
    number = F.pmod(F.xxhash64("w"), F.lit(10**14)).cast("string")
    styles += [F.concat_ws("=", F.array_join(F.slice("w", 1, 2), "="), number)]
    styles += [F.concat(F.regexp_replace(number, r"^(\d{4})(\d\d)", "$1-$2-"), F.lit("_"), F.get("w", F.lit(0)))]
    ordinary = threes.select(F.get(F.array(*styles), F.col("nth") % len(styles)).alias("value"))
    return random.select("value", F.lit(True).alias("is_random")).unionAll(ordinary.select("value", F.lit(False)))


def learn(labelled: DataFrame) -> list[float]:
    """For each pair of characters of ``ALPHABET``, how much likelier the second follows in a random string (log)."""
    pairs = labelled.where(F.length("value") > 1).select(
        "is_random",
        F.explode(F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring("value", i, F.lit(2)))).alias("pair"),
    )
    counts = {(r["is_random"], r["pair"]): r["count"] for r in pairs.where(F.col("pair").rlike(f"^[{ALPHABET}]{{2}}$")).groupBy("is_random", "pair").count().collect()}
    weights = []
    for a in ALPHABET:
        logs = []
        for label in (True, False):
            row = [counts.get((label, a + b), 0) + 0.5 for b in ALPHABET]
            logs.append([math.log(n / sum(row)) for n in row])
        weights += [round(r - o, 4) for r, o in zip(*logs)]
    return weights


def _random_stretches(value: Column, weights: list[float]) -> Column:
    """``(start, end)`` in ``value`` of every stretch that looks random.

    A stretch grows as long as its summed ratio stays above zero and near its
    highest; it ends where the sum was highest.
    """
    table = F.from_json(F.lit(json.dumps(weights)), "array<double>")
    code = lambda i: F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1)))
    ratio = lambda i: F.get(table, (code(i) - 1) * len(ALPHABET) + code(i + 1) - 1)
    kind = "struct<at:int,sum:double,start:int,best:double,end:int,found:array<struct<start:int,end:int>>>"

    def found(done: Column) -> Column:
        enough = done["best"] >= F.greatest(F.lit(LEAST_TOTAL), LEAST_MEAN * (done["end"] - done["start"]))
        return F.when(enough, F.concat(done["found"], F.array(F.struct(done["start"], done["end"])))).otherwise(done["found"])

    def step(done: Column, x: Column) -> Column:
        total = done["sum"] + x
        over = (total <= 0) | (done["best"] - total >= LEAST_TOTAL)
        ended = F.struct(done["at"] + 1, F.lit(0.0), done["at"] + 1, F.lit(0.0), done["at"] + 1, found(done))
        end = F.when(total > done["best"], done["at"] + 2).otherwise(done["end"])
        longer = F.struct(done["at"] + 1, total, done["start"], F.greatest(done["best"], total), end, done["found"])
        return F.when(over, ended.cast(kind)).otherwise(longer.cast(kind))

    zero = F.struct(F.lit(0), F.lit(0.0), F.lit(0), F.lit(0.0), F.lit(0), F.array()).cast(kind)
    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(value) - 1), ratio), zero, step, found)


def find_secrets(docs: DataFrame, weights: list[float]) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` for every row of ``docs(doc_id, text)``.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by start;
    ``base_sha256`` is the digest of the same list without the kind ``random``, which the
    character models add where no known format matched.  Null and empty texts have no spans.
    """
    text = F.coalesce("text", F.lit(""))
    long_enough = lambda least: lambda span: F.length(span["value"]) >= least
    known = [
        F.filter(_spans(text, pattern, kind, group), long_enough(least))
        for kind, (pattern, group, least) in enumerate(FORMATS.values())
    ]
    found = docs.select(
        "doc_id", *(k.alias(name) for k, name in zip(known, FORMATS)), _spans(text, CANDIDATE, len(FORMATS), 0).alias("candidates")
    ).withColumn("base", F.array_sort(F.concat(*FORMATS)))

    def random_parts(c: Column) -> Column:
        at = lambda offset: (c["start"] + offset).cast("int")
        return F.transform(
            _random_stretches(c["value"], weights),
            lambda s: F.struct(
                at(s["start"]).alias("start"), c["kind"].alias("kind"), at(s["end"]).alias("end"), F.lit("").alias("value")
            ),
        )

    apart = lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
    names = F.array(*map(F.lit, [*FORMATS, "random"]))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    every = F.array_sort(F.concat("base", F.filter(F.flatten(F.transform("candidates", random_parts)), apart)))
    return found.select(
        "doc_id",
        *(F.size(name).cast("long").alias(f"n_{name}") for name in FORMATS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(every).alias("spans"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, with character models learned from the same documents."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    return find_secrets(docs, learn(labelled_strings(docs)))
