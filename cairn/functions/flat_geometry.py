"""Centroids of whole catalogues, computed over flat coordinate arrays.

``cairn.functions.geometry`` works on one vertex after the other, which suits the few rows of
a single answer. Here the vertices of a whole Arrow batch lie end to end, with offsets for
their rings and rows, so that each step is one array operation and each sum a segmented one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions import geometry as G


def lonlat(x: np.ndarray, y: np.ndarray, zone: int = 13) -> tuple[np.ndarray, np.ndarray]:
    """Longitudes and latitudes, in degrees, of UTM metres in a northern zone."""
    big_a, beta, delta = G._tm_constants()
    u, v = y / (G.UTM_K0 * big_a), (x - G.UTM_FALSE_EASTING) / (G.UTM_K0 * big_a)
    up, vp = u.copy(), v.copy()
    for j, b in enumerate(beta, 1):
        up -= b * np.sin(2 * j * u) * np.cosh(2 * j * v)
        vp -= b * np.cos(2 * j * u) * np.sinh(2 * j * v)
    chi = np.arcsin(np.sin(up) / np.cosh(vp))
    lat = chi + sum(d * np.sin(2 * j * chi) for j, d in enumerate(delta, 1))
    lon = math.radians(G.utm_zone_meridian(zone)) + np.arctan2(np.sinh(vp), np.cos(up))
    return np.degrees(lon), np.degrees(lat)


def centroids(x: np.ndarray, y: np.ndarray, ring_of: np.ndarray, row_of_ring: np.ndarray,
              hole: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Planar centroid of each row, by the rules of ``geometry.centroid``.

    ``ring_of`` has the ring of each vertex; ``row_of_ring`` and ``hole`` describe the rings.
    ``kind`` is 0 for points, 1 for lines and 2 for polygons. A row without vertices gets NaN.
    """
    rows, row = len(kind), row_of_ring[ring_of]
    count = np.bincount(row, minlength=rows)
    first = np.minimum(np.cumsum(count) - count, max(len(x) - 1, 0))
    x0, y0 = (v[first] if len(x) else np.zeros(rows) for v in (x, y))
    x, y = x - x0[row], y - y0[row]

    joined = np.flatnonzero(ring_of[1:] == ring_of[:-1])
    ax, ay, bx, by = x[joined], y[joined], x[joined + 1], y[joined + 1]
    of, ring = row[joined], ring_of[joined]
    length = np.hypot(bx - ax, by - ay)
    cross = ax * by - bx * ay
    sums = [np.bincount(ring, v, len(row_of_ring)) for v in (cross / 2, cross * (ax + bx) / 6, cross * (ay + by) / 6)]
    sign = np.where(sums[0] < 0, -1.0, 1.0) * np.where(hole, -1.0, 1.0)
    area = [np.bincount(row_of_ring, sign * s, rows) for s in sums]
    line = [np.bincount(of, v, rows) for v in (length, length * (ax + bx) / 2, length * (ay + by) / 2)]
    mean = [count, np.bincount(row, x, rows), np.bincount(row, y, rows)]
    use = [(kind == 2) & (area[0] != 0), (kind >= 1) & (line[0] > 0)]
    w, sx, sy = (np.select(use, [a, b], m) for a, b, m in zip(area, line, mean))
    w = np.where(count > 0, w, np.nan)
    return sx / w + x0, sy / w + y0


def with_centroids(df: DataFrame, col: str = "geometry", zone: int = 13) -> DataFrame:
    """Add ``centroid_lon`` and ``centroid_lat`` in degrees; null unless the geometry is usable."""
    @F.arrow_udf("struct<lon: double, lat: double>")
    def place(rings: pa.Array, types: pa.Array) -> pa.Array:
        ring, points = rings.values, rings.values.field("pts")
        row_of_ring = np.repeat(np.arange(len(rings)), np.diff(rings.offsets))
        ring_of = np.repeat(np.arange(len(ring)), np.diff(points.offsets))
        at, ordinates = points.values.offsets.to_numpy()[:-1], points.values.values.to_numpy()
        lon, lat = lonlat(ordinates[at], ordinates[at + 1], zone)
        name = np.array(types.to_pylist(), object)
        kind = np.where(np.isin(name, G.POLYGON_TYPES), 2, np.isin(name, G.LINE_TYPES))
        found = centroids(lon, lat, ring_of, row_of_ring, ring.field("ring").to_numpy() != 0, kind)
        return pa.StructArray.from_arrays([pa.array(v, from_pandas=True) for v in found], ["lon", "lat"])

    out = G.decode(df, col)
    out = out.withColumn("_place", place(F.coalesce(G.RINGS, F.array().cast(out.schema[G.RINGS].dataType)), G.TYPE))
    return (out.withColumns({"centroid_lon": F.col("_place.lon"), "centroid_lat": F.col("_place.lat")})
            .drop("_place", G.RINGS))
