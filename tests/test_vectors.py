"""Spark ML vectors: their dot product with the seeds' sum is the similarity."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cairn.operators.seeds import match_seeds, seed_profile, with_geometry
from cairn.operators.similarity import similarity
from cairn.operators.vectors import fit_pipeline
from cairn.schema import DEFAULT_NAMES
from cairn.sources.results import shape_results


def test_vector_dot_equals_similarity(spark, sf0001):
    cand = with_geometry(spark.read.parquet(f"{sf0001}/trail_features.parquet")).withColumn(
        "_row", F.monotonically_increasing_id()).cache()
    model = fit_pipeline(cand)
    vec = model.transform(cand).select("_row", vector_to_array("features").alias("v"))
    seeds = match_seeds(cand, DEFAULT_NAMES).select("_row")
    seed_vecs = [r["v"] for r in vec.join(seeds, "_row").collect()]
    total = [sum(col) for col in zip(*seed_vecs)]
    dots = {r["_row"]: sum(a * b for a, b in zip(r["v"], total)) for r in vec.collect()}
    scored = similarity(cand, seed_profile(match_seeds(cand, DEFAULT_NAMES)))
    for r in scored.select("_row", "similarity").collect():
        assert dots[r["_row"]] == r["similarity"]


def test_shape_results(spark):
    df = spark.createDataFrame([(1, "A", 7, 1.0, 2.0, 10.0, 30.0)],
                               "rank int, name string, place_id bigint, centroid_lon double, "
                               "centroid_lat double, min_elevat double, max_elevat double")
    r = shape_results(df).first()
    assert r["_name"] == "A" and r["_place_id"] == 7
    assert r["centroid"] == [1.0, 2.0] and r["elevationGain"] == 20.0
