"""Filter interactions, exact largest products and whitening against direct computations on small made-up rows."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from factorlake.llm import filter_audit, top_products, vectors, whitening


@given(st.dictionaries(st.integers(0, 15), st.tuples(*[st.integers(0, 9)] * 3), min_size=1))
def test_diagrams_agree_with_counting_masks(counts):
    rows = filter_audit.audit_orders("ABCD", counts)
    assert sorted({r[0] for r in rows}) == ["".join(p) for p in permutations("ABCD")] and len(rows) == 24 * 4
    for order, step, kept, removed, redundant, alone, good, toxic, _ in rows:
        bits = [1 << "ABCD".index(f) for f in order]
        before, own = sum(bits[: step - 1]), bits[step - 1]
        gone = [c for m, c in counts.items() if not m & before and m & own]
        assert kept == sum(c[0] for m, c in counts.items() if not m & (before | own))
        assert (removed, good, toxic) == tuple(sum(c[i] for c in gone) for i in range(3))
        assert redundant == sum(c[0] for m, c in counts.items() if m & before and m & own)
        assert alone == sum(c[0] for m, c in counts.items() if m == own)
    for name in "ABCD":
        assert {r[8] for r in rows if r[0][r[1] - 1] == name} == {sum(r[3] for r in rows if r[0][r[1] - 1] == name)}


def failed(docs, doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(f for f, fails in zip("ABCDE", [
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        bool(re.search(r"[#$%&*|]", text)), any(i is not None and doc_id is not None and i < doc_id and (t or "") == text for i, t, _ in docs),
    ]) if fails)


def test_document_filters_match_their_definitions(spark):
    long = " ".join(f"w{i}é" for i in range(220))
    docs = [(1, None, "en"), (2, "", None), (3, " \t\r\n", "en"), (4, long, "en"), (5, long, "de"), (5, long, "de"), (None, long, None),
            (6, long + " #", "en"), (7, "a b " * 150, "de"), (8, "LOUD " + "x y " * 200, "en"), (9, "\x0b" + long.upper(), ""), (10, "one two " * 40_000, "de")]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("mask", F.lit("extra")).withColumn("words", F.lit(1))
    labels = spark.createDataFrame([(4, 1, 0), (5, None, 1), (5, 1, 1), (7, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = filter_audit.document_failures(table, labels)
    masks = sorted((r["part"], "".join(f for i, f in enumerate("ABCDE") if r["mask"] >> i & 1)) for r in rows.collect())
    assert masks == sorted((lang or "", failed(docs, i, t)) for i, t, lang in docs)
    got = filter_audit.filter_interactions(rows, "ABCDE")
    assert got.count() == 3 * 120 * 5
    last = got.where("part = 'de' and filter_order = 'EDCBA' and step = 1").first()
    assert (last["removed"], last["good_lost"], last["toxic_lost"], last["kept"]) == (2, 2, 2, 2)
    assert filter_audit.filter_interactions(filter_audit.document_failures(table.limit(0), labels), "ABCDE").count() == 0


def products(rows, asked, k):
    found = []
    for i, (query_id, query) in enumerate(rows):
        if asked(query_id):
            scores = sorted((-sum(a * b for a, b in zip(query, v)), vec_id) for j, (vec_id, v) in enumerate(rows) if j != i)
            found += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_values", [1 << 20, 700])
def test_largest_products_match_all_pairs(spark, block_values):
    random = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate((random.normal(size=(300, 12)) * random.lognormal(2, 1, (300, 1))).astype(int))]
    rows[40:70] = [(i, rows[40][1]) for i in range(40, 70)]  # a group of copies, so scores tie
    rows += [(400, [0] * 12), (420, [5, -3]), (440, []), (rows[60])]
    table = spark.createDataFrame(rows, "vec_id long, v array<long>").withColumn("length", F.lit("extra"))
    got = top_products.largest_products(table, F.col("vec_id") % 20 == 0, 7, block_values)
    assert sorted(map(tuple, got.collect())) == products(rows, lambda i: i % 20 == 0, 7)
    few = table.where("vec_id < 3")
    assert sorted(map(tuple, top_products.largest_products(few, F.col("vec_id") < 2, 7).collect())) == products(rows[:3], lambda i: i < 2, 7)
    assert top_products.largest_products(table.limit(0), F.col("vec_id") < 2).count() == 0


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [1.0, None]), (4, [float("nan")]), (5, [float("inf")]), (6, [])]
    got = vectors.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 64, "vec_id")
    assert [tuple(r) for r in got.orderBy("vec_id").collect()] == [(1, [32, -1]), (6, [])]


def test_product_sums_are_exact(spark):
    rows = [[3, -(10**12)], [10**12 + 1, 7], [5]]
    n, sums, total = vectors.product_sums(spark.createDataFrame([(r,) for r in rows], "v array<long>"), 2, [1, 0])
    moved = [[r[0] - 1, r[1] if len(r) > 1 else 0] for r in rows]
    assert n == 3 and sums == [sum(r[i] for r in moved) for i in range(2)]
    assert total.tolist() == [[sum(r[i] * r[j] for r in moved) for j in range(2)] for i in range(2)]


@pytest.mark.parametrize("rank", [6, 9])
def test_components_are_those_of_the_covariance(rank):
    random = np.random.default_rng(rank)
    rows = random.normal(size=(200, rank)) @ random.normal(size=(rank, 9)) * np.logspace(0, -3, 9)
    covariance = np.cov(rows.T)
    factor = whitening.pivoted_cholesky(covariance)
    assert factor.shape[1] == rank and np.allclose(factor @ factor.T, covariance, rtol=0, atol=1e-12 * covariance.max())
    values, directions = whitening.principal_components(covariance)
    expected = np.linalg.eigvalsh(covariance)[::-1]
    assert np.allclose(values, expected, rtol=1e-10, atol=1e-14 * expected[0])
    assert np.allclose(covariance @ directions, directions * values, atol=1e-13 * expected[0])
    assert np.allclose(np.linalg.norm(directions[:, :rank], axis=0), 1)


def test_whitened_vectors(spark):
    random = np.random.default_rng(8)
    x = (random.normal(size=(400, 6)) @ random.normal(size=(6, 6)) * 90 + 700).astype(int)
    x[100:250] = x[100]  # copies count once
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, v array<long>").withColumn("n", F.lit("extra"))).collect()
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * len(rows)
    for r in got:
        value, direction = values[-r["component"]], directions[:, -r["component"]]
        assert r["n"] == n and r["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r["vec_id"]], sums))
        assert abs(abs(r["whitened"]) - abs((x[r["vec_id"]] - sums / n) @ direction) / np.sqrt(value)) < 1e-9
        assert abs(r["explained"] / (value / values.sum()) - 1) < 1e-9 and r["identity_error"] < 1e-9


def test_vectors_without_variance_have_no_whitened_values(spark):
    table = spark.createDataFrame([(1, [4, 4, 4]), (2, [4, 4, 4]), (3, [8, 8, 8])], "vec_id long, v array<long>")
    got = {(r["vec_id"], r["component"]): r for r in whitening.whiten(table).collect()}
    assert len(got) == 9 and abs(abs(got[1, 1]["whitened"]) - 1) < 1e-12 and got[1, 2]["whitened"] is None and got[3, 2]["explained"] == 0
    one = whitening.whiten(table.where("vec_id < 3")).collect()
    assert len(one) == 6 and all(r["whitened"] is r["identity_error"] is r["explained"] is None and r["deviation"] == 0 for r in one)
    assert whitening.whiten(table.limit(0)).count() == 0
