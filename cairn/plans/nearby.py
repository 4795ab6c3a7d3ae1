"""Nearest catalogue features to every request's origin."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.batch import distinct_requests
from cairn.operators.knn import nearest_k
from cairn.plans.geo import centroids
from cairn.session import read_table, shared_dir


def _origins_and_candidates(spark: SparkSession, root: str):
    req = distinct_requests(read_table(spark, root, "trail_requests")).select(
        "request_id", "lon", "lat").withColumn("_pid", F.struct("lon", "lat"))
    cand = centroids(read_table(spark, root, "trail_features").select("feature_id", "geometry"))
    # The narrow centroid table is searched at several grid levels: write it
    # once to the shared checkpoint folder instead of decoding geometry again.
    shared_dir(spark)
    cand = cand.filter(F.col("centroid_lon").isNotNull()).select(
        "feature_id", "centroid_lon", "centroid_lat").checkpoint(eager=True)
    # Requests sharing an origin share the answer: search once per origin.
    points = req.select("_pid", "lon", "lat").distinct()
    return req, points, cand


def nearest_trails_per_request(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k features nearest every request's origin (exact)."""
    req, points, cand = _origins_and_candidates(spark, root)
    # The first grid level follows the density, so most origins are certified
    # there with a few dozen candidates each; coarser levels catch the rest.
    g = cell_for_density(cand, k, per_circle=3.0)
    near = nearest_k(points, cand, k, levels=(g, 10 * g, 100 * g))
    return req.select("request_id", "_pid").join(near, "_pid").select(
        "request_id", F.col("rank").cast("int"), "feature_id", "distance")


def cell_for_density(cand: DataFrame, k: int, per_circle: float = 5.0) -> float:
    """A cell edge whose certified circle holds about ``per_circle * k`` candidates.

    One small aggregate (count and extent) over the candidates.
    """
    s = cand.agg(F.count(F.lit(1)).alias("n"),
                 (F.max("centroid_lon") - F.min("centroid_lon")).alias("w"),
                 (F.max("centroid_lat") - F.min("centroid_lat")).alias("h")).first()
    if not s["n"]:
        return 1.0
    area = max(s["w"] or 0.0, 1e-6) * max(s["h"] or 0.0, 1e-6)
    return max(1e-4, math.sqrt(per_circle * k * area / (math.pi * s["n"])))


def approx_nearest_trails(spark: SparkSession, root: str, k: int = 10,
                          cell_deg: float | None = None) -> DataFrame:
    """Nearest features from one grid pass, reporting only certified rows.

    Every reported row is among the true k nearest of its request; a request
    in a sparse area may get fewer than k rows.  The cell edge follows the
    candidates' density unless given.
    """
    req, points, cand = _origins_and_candidates(spark, root)
    cell_deg = cell_deg or cell_for_density(cand, k)
    near = nearest_k(points, cand, k, levels=(cell_deg,), exact=False)
    return req.select("request_id", "_pid").join(near, "_pid").select(
        "request_id", F.col("rank").cast("int"), "feature_id", "distance")
