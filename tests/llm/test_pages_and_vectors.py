"""WARC archives as an exact round trip, and nearest neighbours against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from factorlake.llm import neighbours, warc


def test_pages_survive_their_archives(spark):
    long, other = "<p>ä\r\n\r\nWARC/1.0</p>" * 80, "<p>other</p>" * 120
    html = [None, "", "small", "small", long, long, other, long]
    pages = spark.createDataFrame([(i, f"http://x.example/{i} \n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in warc.archive_pages(pages).collect()}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", 7) if i in (4, 5) else ("response", None))
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_neighbours_reach_their_recall(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(3000, 24)) * random.uniform(0.5, 2, (3000, 1))
    vectors[10:14] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24), (5080, [])]
    got = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, block=1000)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        assert abs(r["score"] - vectors[r["query_id"]] @ vectors[r["vec_id"]]) < 1e-9
        found.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    hits = 0
    for query, near in found.items():
        assert near == sorted(near) and len(near) == 20 and query not in {v for _, v in near}
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20].tolist()) & {v for _, v in near})
    assert set(found) == set(range(0, 3000, 100)) and hits / (20 * len(found)) >= 0.9
