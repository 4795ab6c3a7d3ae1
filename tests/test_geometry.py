"""Geometry expressions against hand-worked answers, plus plan checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cairn.functions import geometry as G
from cairn.functions.flat_geometry import with_centroids

UTM = [((500000, 0), (-105.0, 0.0)), ((500000, 4500000), (-105.0, 40.65085652)),
       ((485000, 4487000), (-105.17711324, 40.53360537)),
       ((200000, 4100000), (-108.37107792, 36.99831451)),
       ((750000, 4540000), (-102.02880869, 40.97288997))]


def test_reprojection_known_points(spark):
    rows = [(str(i), '{"type": "Point", "coordinates": [%s, %s]}' % xy)
            for i, (xy, _) in enumerate(UTM)]
    df = G.reproject(G.decode(spark.createDataFrame(rows, "id string, geometry string")))
    got = {r["id"]: r["p"] for r in df.select("id", F.col("_rings")[0]["pts"][0].alias("p"))
           .collect()}
    for i, (_, (lon, lat)) in enumerate(UTM):
        assert got[str(i)][0] == pytest.approx(lon, abs=1e-8)
        assert got[str(i)][1] == pytest.approx(lat, abs=1e-8)


# Made-up geometries: valid shapes, truncated text, wrong nesting, null ordinates.
CASES = [
    ("line", '{"type":"LineString","coordinates":[[0,0],[4,0],[4,2]]}', "ok", (8 / 3, 1 / 3)),
    ("two", '{"type":"MultiLineString","coordinates":[[[0,0],[2,0]],[[10,0],[10,6]]]}', "ok",
     (7.75, 2.25)),
    ("zero", '{"type":"LineString","coordinates":[[3,3],[3,3]]}', "ok", (3.0, 3.0)),
    ("points", '{"type":"MultiPoint","coordinates":[[0,0],[2,4]]}', "ok", (1.0, 2.0)),
    ("hole", '{"type":"Polygon","coordinates":[[[0,0],[4,0],[4,4],[0,4],[0,0]],'
             '[[1,1],[1,2],[2,2],[2,1],[1,1]]]}', "ok", (61 / 30, 61 / 30)),
    ("cut", '{"type":"LineString","coordinates":[[0,0],[4', "unreadable", None),
    ("flat", '{"type":"LineString","coordinates":[0,0]}', "unreadable", None),
    ("deep", '{"type":"LineString","coordinates":[[[0,0],[1,1]]]}', "unreadable", None),
    ("nullxy", '{"type":"LineString","coordinates":[[null,0],[1,1]]}', "null_ordinate", None),
    ("coll", '{"type":"GeometryCollection","geometries":[]}', "unsupported", None),
    ("none", None, "missing", None),
]


def test_decode_and_planar_centroid(spark):
    df = spark.createDataFrame([(c[0], c[1]) for c in CASES], "id string, geometry string")
    out = {r["id"]: r for r in G.centroid(G.decode(df)).collect()}
    for name, _, status, centre in CASES:
        assert out[name][G.STATUS] == status, name
        assert (out[name][G.TYPE] is None) == (status in ("missing", "unreadable"))
        if centre:
            assert out[name]["centroid_lon"] == pytest.approx(centre[0], abs=1e-12)
            assert out[name]["centroid_lat"] == pytest.approx(centre[1], abs=1e-12)
        else:
            assert out[name]["centroid_lon"] is None


def test_centroids_in_batches_equal_those_by_row(spark, sf001):
    made = spark.createDataFrame([(c[0], c[1]) for c in CASES] + [
        ("empty", '{"type":"MultiLineString","coordinates":[]}'), ("hollow", '{"type":"LineString","coordinates":[]}'),
        ("reversed", '{"type":"Polygon","coordinates":[[[0,0],[0,400],[400,400],[0,0]],[[1,1],[2,2],[1,2],[1,1]]]}'),
        ("high", '{"type":"MultiPoint","coordinates":[[0,0,7],[2,4,7],[9,9,7]]}')], "feature_id string, geometry string")
    rows = made.unionAll(spark.read.parquet(f"{sf001}/trail_features.parquet").select("feature_id", "geometry"))
    for found in (G.with_lonlat_centroid(rows), G.with_lonlat_centroid(rows.limit(0))):
        want = sorted(found.select("feature_id", "centroid_lon", "centroid_lat").collect(), key=str)
        source = rows if want else rows.limit(0)
        got = sorted(with_centroids(source).select("feature_id", "centroid_lon", "centroid_lat").collect(), key=str)
        assert len(got) == len(want)
        where = {}
        for name, *place in want:
            where.setdefault(name, []).append(place)
        for name, lon, lat in got:
            assert any((lon is None) == (x is None) and (lon is None or abs(lon - x) < 1e-10 and abs(lat - y) < 1e-10)
                       for x, y in where[name]), name


def test_haversine_known(spark):
    rows = [(0.0, 0.0, 0.0, 1.0, 111195.066), (-105.0, 40.0, -106.0, 40.0, 85179.916),
            (-105.084648, 40.575405, -105.0, 40.0, 64383.777),
            (0.0, 0.0, 180.0, 0.0, 20015111.929)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, m double")
    for r in df.select(G.haversine(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("x"),
                       "m").collect():
        assert r["x"] == pytest.approx(r["m"], abs=1e-3)
    nul = spark.createDataFrame([(None, None)], "a double, b double")
    assert nul.select(G.haversine(F.col("a"), F.col("b"), 0.0, 0.0)).first()[0] is None


def test_flagship_plan_has_no_python_udf(spark, sf001):
    from cairn.plans.recommend import recommend_trails
    plan = recommend_trails(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
