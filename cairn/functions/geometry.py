"""GeoJSON geometry as Spark column expressions.

A geometry text is parsed once per row into a VARIANT, then read at the
nesting depth its ``type`` requires.  All six simple and multi types are
brought to one shape, an array of rings:

    array<struct<part:int, ring:int, pts:array<array<double>>>>

``part`` is the point, line or polygon the ring belongs to and ``ring`` its
position inside a polygon (0 is the shell).  Lines and points have ring 0.

Every step is a DataFrame transform that adds columns, so intermediate
values are bound once and Catalyst never copies a large expression tree.
All arithmetic stays in built-in functions; there is no Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.schema import EARTH_RADIUS_M

SUPPORTED_TYPES = ("Point", "MultiPoint", "LineString", "MultiLineString",
                   "Polygon", "MultiPolygon")
POINT_TYPES = ("Point", "MultiPoint")
LINE_TYPES = ("LineString", "MultiLineString")
POLYGON_TYPES = ("Polygon", "MultiPolygon")

# Decoded geometry columns added by ``decode``.
STATUS = "geom_status"
TYPE = "geometry_type"
PARTS = "geom_parts"
VERTICES = "geom_vertices"
HAS_Z = "geom_has_z"
RINGS = "_rings"

_ARRAY = {1: "array<double>", 2: "array<array<double>>",
          3: "array<array<array<double>>>", 4: "array<array<array<array<double>>>>"}
_VARIANT_ARRAY = {1: "array<variant>", 2: "array<array<variant>>",
                  3: "array<array<array<variant>>>",
                  4: "array<array<array<array<variant>>>>"}
# Nesting depth of ``coordinates`` for each geometry type.
_DEPTH = {"Point": 1, "MultiPoint": 2, "LineString": 2, "MultiLineString": 3,
          "Polygon": 3, "MultiPolygon": 4}


def bind(df: DataFrame, cols: list[str]) -> DataFrame:
    """Materialise computed columns behind an optimisation barrier.

    The columns are re-emitted through a one-element ``inline`` generator.
    A filter on them then stays above the generator instead of being pushed
    down with every intermediate column substituted into its condition,
    which would copy (and re-evaluate) the whole geometry pipeline.
    """
    others = [c for c in df.columns if c not in cols]
    return df.select(*others, F.inline(F.array(F.struct(*[F.col(c) for c in cols]))))


def _ring(part, ring, pts) -> Column:
    return F.struct(F.lit(part).cast("int").alias("part") if not isinstance(part, Column)
                    else part.cast("int").alias("part"),
                    F.lit(ring).cast("int").alias("ring") if not isinstance(ring, Column)
                    else ring.cast("int").alias("ring"),
                    pts.alias("pts"))


def _rings_for(gtype: str, coords: Column) -> Column:
    """Bring coordinates of one geometry type to the common ring array."""
    if gtype == "Point":
        return F.array(_ring(0, 0, F.array(coords)))
    if gtype == "MultiPoint":
        return F.transform(coords, lambda p, i: _ring(i, 0, F.array(p)))
    if gtype == "LineString":
        return F.array(_ring(0, 0, coords))
    if gtype == "MultiLineString":
        return F.transform(coords, lambda line, i: _ring(i, 0, line))
    if gtype == "Polygon":
        return F.transform(coords, lambda r, j: _ring(0, j, r))
    return F.flatten(F.transform(
        coords, lambda poly, i: F.transform(poly, lambda r, j: _ring(i, j, r))))


def _by_type(type_col: Column, build) -> Column:
    expr = None
    for gtype in SUPPORTED_TYPES:
        branch = build(gtype)
        expr = (F.when(type_col == gtype, branch) if expr is None
                else expr.when(type_col == gtype, branch))
    return expr


def _bad_leaf(v: Column, type_col: Column) -> Column:
    """True when a first or second ordinate is present but not a number.

    Catches text ordinates and arrays nested deeper than the type allows.
    Only evaluated for the few rows whose fast decode found a null ordinate.
    """
    def check(gtype):
        depth = _DEPTH[gtype]
        leaves = F.try_variant_get(v, "$.coordinates", _VARIANT_ARRAY[depth])
        rings = _rings_for(gtype, leaves)
        return F.exists(rings, lambda r: F.exists(r["pts"], lambda p: (
            (~F.is_variant_null(F.get(p, 0))
             & F.try_variant_get(F.get(p, 0), "$", "double").isNull())
            | (~F.is_variant_null(F.get(p, 1))
               & F.try_variant_get(F.get(p, 1), "$", "double").isNull()))))
    return _by_type(type_col, check)


def decode(df: DataFrame, col: str = "geometry") -> DataFrame:
    """Parse GeoJSON geometry text and classify it.

    Adds ``geom_status`` ('missing', 'unreadable', 'unsupported',
    'null_ordinate' or 'ok'), ``geometry_type``, ``geom_parts``,
    ``geom_vertices``, ``geom_has_z`` and the ring array ``_rings`` (source
    coordinates).  Sizes and rings are null unless the status is 'ok', and the type
    is null for text that is missing or unreadable, wrong nesting included.
    """
    v = "_geom_variant"
    out = df.withColumn(v, F.try_parse_json(F.col(col)))
    out = out.withColumn("_geom_type", F.try_variant_get(F.col(v), "$.type", "string"))
    t = F.col("_geom_type")
    coords = _by_type(t, lambda g: _rings_for(
        g, F.try_variant_get(F.col(v), "$.coordinates", _ARRAY[_DEPTH[g]])))
    out = out.withColumn("_geom_rings", coords)
    rings = F.col("_geom_rings")
    # A null ring or position, or a position with fewer than two ordinates,
    # means the coordinates are not nested as the type requires.
    misnested = F.exists(rings, lambda r: r.isNull() | r["pts"].isNull() | F.exists(
        r["pts"], lambda p: p.isNull() | (F.size(p) < 2)))
    null_ord = F.exists(rings, lambda r: F.exists(
        r["pts"], lambda p: F.exists(p, lambda ordinate: ordinate.isNull())))
    status = (F.when(F.col(col).isNull(), "missing")
              .when(F.col(v).isNull(), "unreadable")
              .when(~t.isin(*SUPPORTED_TYPES) | t.isNull(), "unsupported")
              .when(rings.isNull() | misnested, "unreadable")
              .when(null_ord & _bad_leaf(F.col(v), t), "unreadable")
              .when(null_ord, "null_ordinate")
              .otherwise("ok"))
    out = out.withColumn(STATUS, status)
    ok = F.col(STATUS) == "ok"
    n_top = F.when(t.isin("Point", "LineString"), F.lit(1)).otherwise(
        F.when(t == "MultiPolygon", F.size(F.array_distinct(
            F.transform(rings, lambda r: r["part"])))).otherwise(F.size(rings)))
    out = (out
           .withColumn(TYPE, F.when(~F.col(STATUS).isin("missing", "unreadable"), t))
           .withColumn(PARTS, F.when(ok, n_top.cast("int")))
           .withColumn(VERTICES, F.when(ok, F.aggregate(
               rings, F.lit(0), lambda acc, r: acc + F.size(r["pts"])).cast("int")))
           .withColumn(HAS_Z, F.when(ok, F.exists(rings, lambda r: F.exists(
               r["pts"], lambda p: F.size(p) >= 3))))
           .withColumn(RINGS, F.when(ok, rings))
           .drop(v, "_geom_type", "_geom_rings"))
    return bind(out, [STATUS, TYPE, PARTS, VERTICES, HAS_Z, RINGS])


# --- Inverse transverse Mercator (Krueger series, GRS80) -------------------

GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0


def _tm_constants(a: float = GRS80_A, f: float = GRS80_F):
    n = f / (2 - f)
    big_a = a / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    # Series coefficients beta_j (grid to conformal sphere) and delta_j
    # (conformal to geodetic latitude), to fourth order in n.
    beta = (n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96 - n ** 4 / 360,
            n ** 2 / 48 + n ** 3 / 15 - 437 * n ** 4 / 1440,
            17 * n ** 3 / 480 - 37 * n ** 4 / 840,
            4397 * n ** 4 / 161280)
    delta = (2 * n - 2 * n ** 2 / 3 - 2 * n ** 3 + 116 * n ** 4 / 45,
             7 * n ** 2 / 3 - 8 * n ** 3 / 5 - 227 * n ** 4 / 45,
             56 * n ** 3 / 15 - 136 * n ** 4 / 35,
             4279 * n ** 4 / 630)
    return big_a, beta, delta


def utm_zone_meridian(zone: int) -> float:
    """Central meridian, in degrees, of a UTM zone."""
    return -183.0 + 6.0 * zone


def _map_pts(rings: Column, fn) -> Column:
    return F.transform(rings, lambda r: F.struct(
        r["part"].alias("part"), r["ring"].alias("ring"),
        F.transform(r["pts"], fn).alias("pts")))


def reproject(df: DataFrame, rings: str = RINGS, zone: int = 13,
              false_northing: float = 0.0) -> DataFrame:
    """Move ring vertices from UTM metres (northern zone) to lon/lat degrees.

    Each vertex becomes ``[lon, lat]``; a third ordinate is dropped.  The
    series is staged through structs so every intermediate is computed once.
    """
    big_a, beta, delta = _tm_constants()
    scale = UTM_K0 * big_a
    lon0 = math.radians(utm_zone_meridian(zone))
    r = F.col(rings)
    # Stage 1: normalised grid coordinates and the angles the series needs.
    s1 = _map_pts(r, lambda p: F.struct(
        ((F.get(p, 1) - false_northing) / scale).alias("u"),
        ((F.get(p, 0) - UTM_FALSE_EASTING) / scale).alias("v")))
    s2 = _map_pts(F.col("_tm"), lambda q: F.struct(
        q["u"].alias("u"), q["v"].alias("v"),
        *[F.sin(q["u"] * (2 * j)).alias(f"s{j}") for j in range(1, 5)],
        *[F.cos(q["u"] * (2 * j)).alias(f"c{j}") for j in range(1, 5)],
        *[F.sinh(q["v"] * (2 * j)).alias(f"sh{j}") for j in range(1, 5)],
        *[F.cosh(q["v"] * (2 * j)).alias(f"ch{j}") for j in range(1, 5)]))
    # Stage 2: remove the series to reach the conformal sphere.
    def primed(q):
        up = q["u"]
        vp = q["v"]
        for j in range(1, 5):
            up = up - F.lit(beta[j - 1]) * q[f"s{j}"] * q[f"ch{j}"]
            vp = vp - F.lit(beta[j - 1]) * q[f"c{j}"] * q[f"sh{j}"]
        return F.struct(up.alias("up"), vp.alias("vp"))
    s3 = _map_pts(F.col("_tm"), primed)
    s4 = _map_pts(F.col("_tm"), lambda q: F.struct(
        F.asin(F.sin(q["up"]) / F.cosh(q["vp"])).alias("chi"),
        (F.lit(lon0) + F.atan2(F.sinh(q["vp"]), F.cos(q["up"]))).alias("lam")))

    def geodetic(q):
        lat = q["chi"]
        for j in range(1, 5):
            lat = lat + F.lit(delta[j - 1]) * F.sin(q["chi"] * (2 * j))
        return F.array(F.degrees(q["lam"]), F.degrees(lat))
    s5 = _map_pts(F.col("_tm"), geodetic)
    out = (df.withColumn("_tm", s1).withColumn("_tm", s2).withColumn("_tm", s3)
           .withColumn("_tm", s4).withColumn(rings, s5).drop("_tm"))
    return bind(out, [rings])


# --- Planar measures over the ring array ------------------------------------

def _segments(pts: Column, fn) -> Column:
    n = F.size(pts)
    return F.zip_with(F.slice(pts, 1, F.greatest(n - 1, F.lit(0))),
                      F.slice(pts, 2, F.greatest(n - 1, F.lit(0))), fn)


def centroid(df: DataFrame, rings: str = RINGS, type_col: str = TYPE,
             lon: str = "centroid_lon", lat: str = "centroid_lat") -> DataFrame:
    """Planar centroid of the ring array, as two columns.

    Points: vertex mean.  Lines: segment midpoints weighted by length, with
    no segment between parts; zero length falls back to the vertex mean.
    Polygons: area weighted, shells positive and holes negative whatever the
    ring orientation; zero area falls back to the line rule on the rings.
    Coordinates are shifted to the first vertex for numerical stability.
    """
    r = F.col(rings)
    first = F.get(F.get(F.get(r, 0)["pts"], 0), 0), F.get(F.get(F.get(r, 0)["pts"], 0), 1)
    zero = F.lit(0.0).cast("double")
    acc0 = F.struct(zero.alias("w"), zero.alias("x"), zero.alias("y"))

    def add(acc, s):
        return F.struct((acc["w"] + s["w"]).alias("w"), (acc["x"] + s["x"]).alias("x"),
                        (acc["y"] + s["y"]).alias("y"))

    # Vertex sums (weight 1 each), relative to the first vertex.
    vsum = F.aggregate(F.flatten(F.transform(r, lambda g: F.transform(
        g["pts"], lambda p: F.struct(F.lit(1.0).alias("w"),
                                     (F.get(p, 0) - F.col("_c_x0")).alias("x"),
                                     (F.get(p, 1) - F.col("_c_y0")).alias("y"))))),
        acc0, add)

    def seg(a, b):
        ax, ay = F.get(a, 0) - F.col("_c_x0"), F.get(a, 1) - F.col("_c_y0")
        bx, by = F.get(b, 0) - F.col("_c_x0"), F.get(b, 1) - F.col("_c_y0")
        length = F.sqrt((bx - ax) * (bx - ax) + (by - ay) * (by - ay))
        return F.struct(length.alias("w"), (length * (ax + bx) / 2).alias("x"),
                        (length * (ay + by) / 2).alias("y"))
    lsum = F.aggregate(F.flatten(F.transform(r, lambda g: _segments(g["pts"], seg))),
                       acc0, add)

    def ring_area(g):
        def tri(a, b):
            ax, ay = F.get(a, 0) - F.col("_c_x0"), F.get(a, 1) - F.col("_c_y0")
            bx, by = F.get(b, 0) - F.col("_c_x0"), F.get(b, 1) - F.col("_c_y0")
            cross = ax * by - bx * ay
            return F.struct((cross / 2).alias("w"), (cross * (ax + bx) / 6).alias("x"),
                            (cross * (ay + by) / 6).alias("y"))
        s = F.aggregate(_segments(g["pts"], tri), acc0, add)
        return F.struct(g["ring"].alias("ring"), s.alias("s"))
    ring_sums = F.transform(r, ring_area)

    def signed(acc, q):
        sign = F.when(q["s"]["w"] < 0, -1.0).otherwise(1.0) * F.when(
            q["ring"] == 0, 1.0).otherwise(-1.0)
        return F.struct((acc["w"] + sign * q["s"]["w"]).alias("w"),
                        (acc["x"] + sign * q["s"]["x"]).alias("x"),
                        (acc["y"] + sign * q["s"]["y"]).alias("y"))
    asum = F.aggregate(ring_sums, acc0, signed)

    out = (df.withColumn("_c_x0", first[0]).withColumn("_c_y0", first[1])
           .withColumn("_c_l", F.when(F.col(type_col).isin(*(LINE_TYPES + POLYGON_TYPES)), lsum))
           .withColumn("_c_a", F.when(F.col(type_col).isin(*POLYGON_TYPES), asum)))
    # The vertex mean is a fallback, evaluated only for rows that need it.
    chosen = (F.when(F.col("_c_a")["w"] != 0, F.col("_c_a"))
              .when(F.col("_c_l")["w"] > 0, F.col("_c_l"))
              .when(r.isNotNull() & (F.aggregate(r, F.lit(0), lambda a, g: a + F.size(g["pts"]))
                                     > 0), vsum))
    out = out.withColumn("_c", chosen)
    out = (out.withColumn(lon, F.col("_c")["x"] / F.col("_c")["w"] + F.col("_c_x0"))
           .withColumn(lat, F.col("_c")["y"] / F.col("_c")["w"] + F.col("_c_y0"))
           .drop("_c_x0", "_c_y0", "_c_l", "_c_a", "_c"))
    return bind(out, [lon, lat])


def bounding_box(df: DataFrame, rings: str = RINGS) -> DataFrame:
    """Adds min_lon, min_lat, max_lon, max_lat over all ring vertices."""
    pts = F.flatten(F.transform(F.col(rings), lambda g: g["pts"]))
    out = df.withColumn("_bb_x", F.transform(pts, lambda p: F.get(p, 0))).withColumn(
        "_bb_y", F.transform(pts, lambda p: F.get(p, 1)))
    return (out.withColumn("min_lon", F.array_min("_bb_x"))
            .withColumn("min_lat", F.array_min("_bb_y"))
            .withColumn("max_lon", F.array_max("_bb_x"))
            .withColumn("max_lat", F.array_max("_bb_y"))
            .drop("_bb_x", "_bb_y"))


def haversine(lon1, lat1, lon2, lat2, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two lon/lat points (degrees).

    Null in, null out: the argument of asin is clamped with CASE, not
    ``least``, so a null point stays null.
    """
    def c(x):
        return x if isinstance(x, Column) else F.lit(x)
    p1, p2 = F.radians(c(lat1)), F.radians(c(lat2))
    dphi = p2 - p1
    dlam = F.radians(c(lon2)) - F.radians(c(lon1))
    h = (F.pow(F.sin(dphi / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2))
    root = F.sqrt(h)
    root = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2.0 * radius) * F.asin(root)


def ground_length_m(df: DataFrame, rings: str = RINGS, out: str = "measured_m",
                    radius: float = EARTH_RADIUS_M) -> DataFrame:
    """Sum of great-circle segment lengths within each ring (lon/lat rings)."""
    def seg(a, b):
        return haversine(F.get(a, 0), F.get(a, 1), F.get(b, 0), F.get(b, 1), radius)
    total = F.aggregate(F.flatten(F.transform(F.col(rings), lambda g: _segments(g["pts"], seg))),
                        F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return df.withColumn(out, F.when(F.col(rings).isNotNull(), total))


def point_geojson(lon: Column, lat: Column) -> Column:
    """GeoJSON Point text for a longitude/latitude pair; null stays null."""
    return F.when(lon.isNotNull() & lat.isNotNull(), F.to_json(F.struct(
        F.lit("Point").alias("type"), F.array(lon, lat).alias("coordinates"))))


def with_lonlat_centroid(df: DataFrame, col: str = "geometry", zone: int = 13,
                         keep_rings: bool = False) -> DataFrame:
    """Decode, reproject and take the centroid in one call.

    Adds the decode columns (minus the ring array unless ``keep_rings``)
    plus ``centroid_lon`` and ``centroid_lat``, null unless the status is 'ok'.
    """
    out = centroid(reproject(decode(df, col), zone=zone))
    return out if keep_rings else out.drop(RINGS)
