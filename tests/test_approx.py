"""Sketch estimates within their stated error of the exact answers."""

from __future__ import annotations

import math

from cairn.plans import approx
from tests.oracle import duck


def test_distinct_names(spark, data_root):
    for scale in ("sf0.01", "odd"):
        root = f"{data_root}/{scale}"
        got = approx.approx_distinct_names(spark, root).first()
        con = duck(root)
        exact = con.execute("SELECT count(DISTINCT n) FROM (SELECT unnest([name, name_1, "
                            "name_2, name_3]) AS n FROM trail_features)").fetchall()[0][0]
        rows = con.execute("SELECT count(*) FROM trail_features").fetchall()[0][0]
        assert abs(got["distinct_names"] - exact) <= 0.05 * exact
        assert got["rows"] == rows


def test_length_quantiles(spark, sf001):
    got = approx.approx_length_quantiles(spark, sf001).collect()
    vals = sorted(r[0] for r in duck(sf001).execute(
        "SELECT length_mi_ FROM trail_features WHERE length_mi_ IS NOT NULL").fetchall())
    n = len(vals)
    for r in got:
        target = math.ceil(r["p"] * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["length_mi_"]]
        assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n


def test_top_requested_names(spark, sf001):
    got = {r["name"]: r["requests"] for r in approx.approx_top_requested_names(spark, sf001).collect()}
    con = duck(sf001)
    n = con.execute("SELECT count(DISTINCT request_id) FROM trail_requests").fetchall()[0][0]
    exact = dict(con.execute(
        "SELECT name, count(*) FROM (SELECT DISTINCT request_id, unnest(names) AS name FROM "
        "(SELECT DISTINCT ON (request_id) * FROM trail_requests)) WHERE name IS NOT NULL "
        "GROUP BY name").fetchall())
    for name, c in exact.items():
        if c >= 0.02 * n:
            assert name in got
    for name, est in got.items():
        assert exact[name] >= 0.01 * n
        assert abs(est - exact[name]) <= 0.005 * n
