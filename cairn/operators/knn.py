"""Nearest catalogue features to many points, through a grid of cells.

Each point is joined only with the candidates of its 3x3 block of cells.
The block's certified radius is the great-circle distance from the point to
the nearest block edge: any candidate closer than that lies inside the
block.  When at least k block candidates fall within it, the block's k
nearest are the exact answer.  Points that are not certified move on to a
coarser grid; the few left after the last level (origins far from every
candidate) are compared with all candidates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions import geometry as G
from cairn.operators import funnel
from cairn.schema import EARTH_RADIUS_M

DEFAULT_LEVELS = (0.05, 0.5, 5.0)


def _cells(df: DataFrame, lon: str, lat: str, g: float) -> DataFrame:
    return (df.withColumn("_cx", F.floor(F.col(lon) / g))
            .withColumn("_cy", F.floor(F.col(lat) / g)))


def certified_radius(lon: Column, lat: Column, cx: Column, cy: Column, g: float,
                     radius: float = EARTH_RADIUS_M) -> Column:
    """Distance from the point to the nearest edge of its 3x3 cell block."""
    south = F.radians(lat - (cy - 1) * g)
    north = F.radians((cy + 2) * g - lat)
    west = F.radians(lon - (cx - 1) * g)
    east = F.radians((cx + 2) * g - lon)
    cosphi = F.cos(F.radians(lat))
    ew = F.asin(cosphi * F.sin(F.least(west, east, F.lit(math.pi / 2))))
    return F.lit(radius * (1 - 1e-9)) * F.least(south, north, ew)


def nearest_k(points: DataFrame, cand: DataFrame, k: int, key: str = "_pid",
              levels: Sequence[float] = DEFAULT_LEVELS, exact: bool = True,
              radius: float = EARTH_RADIUS_M) -> DataFrame:
    """(key, candidate columns..., distance, rank) for every point.

    ``points`` has ``key``, ``lon``, ``lat``; ``cand`` has ``feature_id``,
    ``centroid_lon`` and ``centroid_lat``.  With ``exact=False`` only the
    first level runs and only certified rows are reported, which may give
    fewer than k rows for a point in a sparse area.
    """
    out = []
    todo = points.select(key, "lon", "lat")
    use = levels if exact else levels[:1]
    for g in use:
        p = _cells(todo, "lon", "lat", g)
        p = p.withColumn("_r", certified_radius(F.col("lon"), F.col("lat"), F.col("_cx"),
                                                F.col("_cy"), g, radius))
        offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                            for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
        p = p.select(key, "lon", "lat", "_r", F.inline(F.transform(offsets, lambda o: F.struct(
            (F.col("_cx") + o["dx"]).alias("_nx"), (F.col("_cy") + o["dy"]).alias("_ny")))))
        c = _cells(cand, "centroid_lon", "centroid_lat", g).withColumnRenamed(
            "_cx", "_nx").withColumnRenamed("_cy", "_ny")
        pairs = p.join(c, ["_nx", "_ny"]).withColumn("distance", G.haversine(
            F.col("lon"), F.col("lat"), F.col("centroid_lon"), F.col("centroid_lat"), radius))
        inside = pairs.filter(F.col("distance") <= F.col("_r"))
        top = funnel.keep_top(inside if not exact else pairs, [key],
                              [F.col("distance").asc(), funnel.tie()], k, out="rank")
        if exact:
            certified = inside.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(
                F.col("_n") >= k).select(key)
            certified = certified.checkpoint(eager=True)
            out.append(top.join(certified, key, "left_semi"))
            todo = todo.join(certified, key, "left_anti")
        else:
            out.append(top)
    if exact:
        # Points certified at no level: far from every candidate.
        rest = todo.crossJoin(cand).withColumn("distance", G.haversine(
            F.col("lon"), F.col("lat"), F.col("centroid_lon"), F.col("centroid_lat"), radius))
        out.append(funnel.keep_top(rest, [key], [F.col("distance").asc(), funnel.tie()], k,
                                   out="rank"))
    cols = [key, *[c for c in cand.columns], "distance", "rank"]
    res = out[0].select(*cols)
    for o in out[1:]:
        res = res.unionByName(o.select(*cols))
    return res
