"""Grid nearest-neighbour search against brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from cairn.functions import geometry as G
from cairn.plans import nearby


def _brute(spark, root, k=10):
    req, points, cand = nearby._origins_and_candidates(spark, root)
    pairs = req.crossJoin(cand).withColumn("distance", G.haversine(
        F.col("lon"), F.col("lat"), F.col("centroid_lon"), F.col("centroid_lat")))
    want = {}
    for r in pairs.select("request_id", "feature_id", "distance").collect():
        want.setdefault(r["request_id"], []).append((r["distance"], r["feature_id"]))
    return {q: sorted(v, key=lambda x: (x[0], x[1]))[:k] for q, v in want.items()}


def test_exact_matches_brute_force(spark, sf0001):
    want = _brute(spark, sf0001)
    got = {}
    for r in nearby.nearest_trails_per_request(spark, sf0001).collect():
        got.setdefault(r["request_id"], []).append((r["rank"], r["distance"]))
    assert set(got) == set(want)
    for q, rows in want.items():
        g = [d for _, d in sorted(got[q])]
        assert [round(d, 6) for d in g] == [round(d, 6) for d, _ in rows]


def test_approx_rows_are_true_neighbours(spark, sf001):
    want = _brute(spark, sf001)
    rows = nearby.approx_nearest_trails(spark, sf001).collect()
    hit = 0
    for r in rows:
        exact = want[r["request_id"]]
        assert r["distance"] <= exact[-1][0] * 1.01 + 1e-6
        hit += 1
    assert hit >= 0.9 * sum(len(v) for v in want.values())
