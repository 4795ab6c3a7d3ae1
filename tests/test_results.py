"""Flagship results: known funnel answers and a JSON Lines round trip."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cairn.plans import recommend as R
from cairn.schema import CATEGORICAL
from cairn.sources import results
from tests.oracle import as_multiset, rows_of


def _known(spark):
    # The six rows of the hand-worked scoring example (A to F), with every
    # other attribute null; geometry is a point placed at the given distance.
    rows = [("A", "Ridge", None, "dirt", "yes", "no", 2.0, 100.0, 300.0, 900),
            ("B", "Spur", "Ridge", "dirt", None, "yes", 4.0, 100.0, 500.0, 800),
            ("C", "Creek", None, "dirt", "yes", "yes", 3.0, 200.0, 480.0, 300),
            ("D", "ridge", None, "paved", "yes", "no", 3.0, 0.0, 300.0, 100),
            ("E", "Mesa", None, "dirt", "no", "no", None, 100.0, 400.0, 200),
            ("F", None, None, None, None, None, 3.0, 0.0, 300.0, 50)]
    out = []
    for fid, n, n1, surface, dogs, bike, length, lo, hi, north in rows:
        geom = '{"type": "Point", "coordinates": [500000.0, %s]}' % (4400000.0 + north)
        out.append((fid, n, n1, surface, dogs, bike, length, lo, hi, geom))
    df = spark.createDataFrame(out, "feature_id string, name string, name_1 string, "
                                    "surface string, dogs string, bike string, length_mi_ double, "
                                    "min_elevat double, max_elevat double, geometry string")
    for c in CATEGORICAL:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return (df.withColumn("name_2", F.lit(None).cast("string"))
            .withColumn("name_3", F.lit(None).cast("string"))
            .withColumn("place_id", F.lit(1).cast("bigint")))


def test_known_funnel(spark):
    df = _known(spark)
    origin = (-105.0, 39.7)  # south of every point, so distance follows northing
    t1, t2, t3, t4 = R.funnel_stages(df, ["Ridge"], origin, cuts=(4, 3, 2, 1))
    assert [r.feature_id for r in t1.collect()] == ["A", "C", "B", "E"]
    assert sorted(r.feature_id for r in t2.collect()) == ["A", "C", "E"]
    assert sorted(r.feature_id for r in t3.collect()) == ["C", "E"]
    last = R.recommend(df, ["Ridge"], origin, cuts=(4, 3, 2, 1), nulls_last=True).collect()
    assert [r.feature_id for r in last] == ["C"]
    scores = {r.feature_id: r.similarity for r in t1.collect()}
    assert scores == {"A": 4.0, "C": 4.0, "B": 3.0, "E": 3.0}


def test_results_round_trip(spark, sf001):
    df = R.recommend_trails(spark, sf001)
    path = tempfile.mkdtemp(prefix="results-") + "/out"
    results.write_results(df, path)
    results.write_results(df, path)
    back = results.read_results(spark, path, results.result_schema(df))
    assert as_multiset(rows_of(back, df.columns)) == as_multiset(rows_of(df, df.columns))


def test_score_floor_path_gives_same_first_cut(spark, sf001):
    from cairn.operators import funnel
    scored, _ = R.scored_candidates(spark.read.parquet(f"{sf001}/trail_features.parquet"),
                                    ["Bristlecone Divide Trail", "Granite Ridge Trail"])
    plain = scored.orderBy(F.col("similarity").desc(), F.col("feature_id").asc_nulls_last()).limit(1000)
    floored = funnel.top_by_similarity(scored, 1000)
    cols = ["feature_id", "similarity"]
    assert as_multiset(rows_of(plain, cols)) == as_multiset(rows_of(floored, cols))
