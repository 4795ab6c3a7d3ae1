"""The flagship recommender for one request.

Given liked trail names and a location, return up to ten similar trails near
it, nearest first.  One lazy plan:

1. candidates: catalogue rows with geometry;
2. seeds: candidates whose name columns hold a liked name;
3. profile and targets: aggregates over the seeds (a one-row broadcast each);
4. similarity of every candidate, scored in place;
5. the funnel: 1000 most similar, 100 closest in length, 50 closest in
   elevation gain, 10 nearest;
6. geometry is decoded, reprojected and reduced to a centroid only for the
   50 rows that reach the distance cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions import geometry as G
from cairn.operators import funnel
from cairn.operators.seeds import match_seeds, seed_profile, seed_targets, with_geometry
from cairn.operators.similarity import similarity
from cairn.schema import (DEFAULT_CUTS, DEFAULT_NAMES, DEFAULT_ORIGIN, EARTH_RADIUS_M,
                          RESULT_COLUMNS)
from cairn.session import read_table

RESULT_ORDER = ("rank",) + RESULT_COLUMNS + ("similarity", "centroid_lon", "centroid_lat",
                                             "distance")


def scored_candidates(trails: DataFrame, names: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(candidates with ``similarity``, one-row targets) for one request.

    The targets row exists only when some seed matched, so joining it drops
    every candidate of a request without seeds.
    """
    cand = with_geometry(trails)
    seeds = match_seeds(cand, names)
    targets = seed_targets(seeds).filter(F.col("seeds") > 0)
    scored = similarity(cand, seed_profile(seeds))
    return scored, targets


def add_centroid_distance(df: DataFrame, origin: tuple[float, float] | None = None,
                          origin_cols: tuple[str, str] | None = None,
                          radius: float = EARTH_RADIUS_M) -> DataFrame:
    """Decode and reproject ``geometry``, add the centroid and its distance."""
    out = G.with_lonlat_centroid(df).drop(G.STATUS, G.TYPE, G.PARTS, G.VERTICES, G.HAS_Z)
    if origin_cols:
        lon, lat = F.col(origin_cols[0]), F.col(origin_cols[1])
    else:
        lon, lat = F.lit(origin[0]), F.lit(origin[1])
    return out.withColumn("distance", G.haversine(lon, lat, F.col("centroid_lon"),
                                                  F.col("centroid_lat"), radius))


def funnel_stages(trails: DataFrame, names: Sequence[str] = DEFAULT_NAMES,
                  origin: tuple[float, float] = DEFAULT_ORIGIN,
                  cuts: Sequence[int] = DEFAULT_CUTS, nulls_last: bool = False,
                  radius: float = EARTH_RADIUS_M) -> tuple[DataFrame, ...]:
    """The survivors of each cut: (top similarity, length, gain, nearest)."""
    k1, k2, k3, k4 = cuts
    scored, targets = scored_candidates(trails, names)
    t1 = funnel.top_by_similarity(scored, k1)
    t1 = t1.crossJoin(F.broadcast(targets.select("target_length", "target_gain")))
    t2 = funnel.closest_by_length(t1, k2, nulls_last)
    t3 = funnel.closest_by_gain(t2, k3, nulls_last)
    t4 = funnel.nearest(add_centroid_distance(t3, origin, radius=radius), k4)
    return t1, t2, t3, t4


def recommend(trails: DataFrame, names: Sequence[str] = DEFAULT_NAMES,
              origin: tuple[float, float] = DEFAULT_ORIGIN,
              cuts: Sequence[int] = DEFAULT_CUTS, nulls_last: bool = False,
              radius: float = EARTH_RADIUS_M) -> DataFrame:
    """Up to ``cuts[3]`` recommended rows with ``rank`` 1..n by distance."""
    t4 = funnel_stages(trails, names, origin, cuts, nulls_last, radius)[3]
    out = funnel.ranked(t4, [F.col("distance").asc(), funnel.tie()])
    return out.select(*RESULT_ORDER).withColumn("rank", F.col("rank").cast("int"))


def funnel_trace(trails: DataFrame, names: Sequence[str] = DEFAULT_NAMES,
                 origin: tuple[float, float] = DEFAULT_ORIGIN,
                 cuts: Sequence[int] = DEFAULT_CUTS, nulls_last: bool = False,
                 radius: float = EARTH_RADIUS_M) -> DataFrame:
    """How far each first-cut survivor got: the last cut it survived, and its place in
    the order of the last cut it entered.

    Only the 1000 first-cut survivors are traced, so the stages are joined on
    a position number assigned inside that bounded set.
    """
    k1, k2, k3, k4 = cuts
    scored, targets = scored_candidates(trails, names)
    t1 = funnel.top_by_similarity(scored, k1)
    t1 = t1.crossJoin(F.broadcast(targets.select("target_length", "target_gain")))
    t1 = t1.withColumn("length_gap", funnel.length_gap()).withColumn(
        "gain_gap", funnel.gain_gap())
    t1 = add_centroid_distance(t1, origin, radius=radius).drop("geometry")
    order2 = (F.col("length_gap").asc_nulls_last() if nulls_last
              else F.col("length_gap").asc_nulls_first())
    order3 = (F.col("gain_gap").asc_nulls_last() if nulls_last
              else F.col("gain_gap").asc_nulls_first())
    # A row's place at a cut counts those that entered the cut; the others come after them.
    t1 = funnel.ranked(t1, [order2, funnel.tie()], out="_p2").withColumn(
        "_out2", F.col("_p2") > k2)
    t1 = funnel.ranked(t1, [F.col("_out2"), order3, funnel.tie()], out="_p3").withColumn(
        "_out3", F.col("_out2") | (F.col("_p3") > k3))
    t1 = funnel.ranked(t1, [F.col("_out3"), F.col("distance").asc_nulls_last(), funnel.tie()],
                       out="_p4")
    chosen = ~F.col("_out3") & F.col("distance").isNotNull() & (F.col("_p4") <= k4)
    stage = F.when(F.col("_out2"), 1).when(F.col("_out3"), 2).when(~chosen, 3).otherwise(4)
    position = F.when(F.col("_out2"), F.col("_p2")).when(F.col("_out3"), F.col("_p3")).otherwise(
        F.col("_p4"))
    return t1.select("feature_id", stage.cast("int").alias("stage"),
                     position.cast("int").alias("position"), "similarity",
                     "length_gap", "gain_gap", "distance")


def recommend_trails(spark: SparkSession, root: str) -> DataFrame:
    """The flagship with its default request, over ``root``'s catalogue."""
    return recommend(read_table(spark, root, "trail_features"))


def recommend_trails_nulls_last(spark: SparkSession, root: str) -> DataFrame:
    """The flagship with missing length or gain gaps ranked last at those cuts."""
    return recommend(read_table(spark, root, "trail_features"), nulls_last=True).select(
        "rank", "feature_id", "name", "length_mi_", "min_elevat", "max_elevat", "similarity",
        "centroid_lon", "centroid_lat", "distance")


def recommend_funnel_trace(spark: SparkSession, root: str) -> DataFrame:
    """Stage and position of every first-cut survivor of the default request."""
    return funnel_trace(read_table(spark, root, "trail_features"))
