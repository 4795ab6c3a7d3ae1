"""Catalogue quality, deduplication and summary jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions import geometry as G
from cairn.functions.text import is_blank, normal_form
from cairn.operators.sizing import spread
from cairn.schema import CATEGORICAL, NAME_COLUMNS, PROPERTY_NAMES
from cairn.session import read_table

ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"


def _catalogue(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trail_features")


def edit_time(col: Column) -> Column:
    """EDIT_DATE text as a timestamp: ISO with 'Z', or 'YYYY/MM/DD' at 00:00 UTC.

    Empty, null or other text gives null, which orders before every time.
    """
    iso = F.regexp_replace(col, r"^(\d{4})/(\d{2})/(\d{2})$", "$1-$2-$3T00:00:00Z")
    return F.try_to_timestamp(iso, F.lit(ISO_PATTERN))


def latest_versions(trails: DataFrame) -> DataFrame:
    """One row per non-null feature_id: its most recently edited version.

    Order: edit time, then INPUT_DATE text, then geometry text (null lowest);
    rows still tied are ordered by their remaining columns, so the choice is
    deterministic.  The greatest row by these columns is the version itself, so
    each column is carried once, and rows are reduced before the shuffle.
    """
    cols = trails.columns
    skip = ("feature_id", "EDIT_DATE", "INPUT_DATE", "geometry")
    rest = [c for c in PROPERTY_NAMES if c in cols and c not in skip]
    rest += [c for c in cols if c not in PROPERTY_NAMES and c not in skip]
    version = F.struct(edit_time(F.col("EDIT_DATE")).alias("_edited"), F.col("INPUT_DATE"),
                       F.col("geometry"), *[F.col(c) for c in rest], F.col("EDIT_DATE"))
    return (trails.filter(F.col("feature_id").isNotNull()).groupBy("feature_id").agg(F.max(version).alias("_v"))
            .select(*[F.col(c) if c == "feature_id" else F.col(f"_v.{c}").alias(c) for c in cols]))


def latest_trail_versions(spark: SparkSession, root: str) -> DataFrame:
    return latest_versions(_catalogue(spark, root)).select(
        "feature_id", "EDIT_DATE", "name", "surface", "dogs", "length_mi_", "geometry")


def write_latest_versions(spark: SparkSession, root: str, path: str) -> None:
    """Write the deduplicated catalogue table."""
    latest_versions(_catalogue(spark, root)).write.mode("overwrite").parquet(path)


def duplicate_feature_report(spark: SparkSession, root: str) -> DataFrame:
    """Ids delivered more than once; versions counts distinct whole rows."""
    df = _catalogue(spark, root)
    whole = F.struct(*[F.col(c) for c in df.columns])
    return (df.filter(F.col("feature_id").isNotNull()).groupBy("feature_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(whole).alias("versions"))
            .filter(F.col("copies") > 1)
            .withColumn("conflicting", F.col("versions") > 1))


def audit_null_geometry(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose geometry is missing or holds the token null."""
    df = _catalogue(spark, root).select("feature_id", "name", "geometry")
    reason = (F.when(F.col("geometry").isNull(), "missing")
              .when(F.col("geometry").rlike(r"\bnull\b"), "null_value"))
    return df.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "feature_id", "name", "reason", "geometry")


def _all_blank(cols) -> Column:
    cond = None
    for c in cols:
        term = F.col(c).isNull() | is_blank(F.col(c))
        cond = term if cond is None else cond & term
    return cond


def with_rules(trails: DataFrame) -> DataFrame:
    """Adds ``rules``: the basic rules each row breaks (empty when clean)."""
    df = G.decode(trails)
    bad_geom = F.col("geometry").isNotNull() & (F.col(G.STATUS) != "ok")
    rules = F.array(
        F.when(F.col("feature_id").isNull() | is_blank(F.col("feature_id")), "no_feature_id"),
        F.when(F.col("geometry").isNull(), "no_geometry"),
        F.when(bad_geom, "bad_geometry"),
        F.when(F.col("length_mi_") < 0, "bad_length"),
        F.when(F.col("min_elevat") > F.col("max_elevat"), "elevation_order"),
        F.when(_all_blank(NAME_COLUMNS), "no_name"))
    return df.withColumn("rules", F.filter(rules, lambda r: r.isNotNull())).drop(
        G.STATUS, G.TYPE, G.PARTS, G.VERTICES, G.HAS_Z, G.RINGS)


def validate_trail_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per input row and broken rule."""
    df = with_rules(spread(_catalogue(spark, root)))
    return df.select("feature_id", F.explode("rules").alias("rule"))


def write_validated(spark: SparkSession, root: str, quarantine_path: str,
                    clean_path: str) -> None:
    """Failing rows with their rules to quarantine; passing rows to the clean table."""
    df = with_rules(spread(_catalogue(spark, root)))
    df.filter(F.size("rules") > 0).write.mode("overwrite").parquet(quarantine_path)
    df.filter(F.size("rules") == 0).drop("rules").write.mode("overwrite").parquet(clean_path)


def category_value_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw values whose trimmed lower-case form has several spellings."""
    df = _catalogue(spark, root).select(*CATEGORICAL)
    counts = (df.unpivot([], list(CATEGORICAL), "attribute", "value")
              .filter(F.col("value").isNotNull())
              .groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("normal_value", normal_form(F.col("value"))))
    spellings = counts.groupBy("attribute", "normal_value").agg(
        F.count(F.lit(1)).alias("_spellings"))
    return (counts.join(spellings, ["attribute", "normal_value"])
            .filter(F.col("_spellings") >= 2)
            .select("attribute", "normal_value", "value", "rows"))


def catalogue_null_report(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, blanks and null share of every column, in one pass."""
    df = _catalogue(spark, root)
    strings = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    aggs = [F.count(F.lit(1)).alias("_total")]
    for c in df.columns:
        aggs.append(F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"n_{c}"))
        blank = (F.sum(F.when(is_blank(F.col(c)), 1).otherwise(0)) if c in strings
                 else F.lit(0))
        aggs.append(blank.alias(f"b_{c}"))
    one = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.col(f"n_{c}").cast("bigint").alias("nulls"),
                                 F.col(f"b_{c}").cast("bigint").alias("blanks"))
                        for c in df.columns])
    out = one.select("_total", F.inline(entries))
    return out.select("column_name", "nulls", "blanks",
                      (F.col("nulls") / F.col("_total")).alias("null_share"))


def _group_key(col: str) -> Column:
    norm = normal_form(F.col(col))
    return F.when(norm == "", F.lit(None)).otherwise(norm)


def miles_by_manager(spark: SparkSession, root: str) -> DataFrame:
    """Recorded miles per managing agency over the current catalogue."""
    df = latest_versions(_catalogue(spark, root))
    ok = F.col("length_mi_").isNotNull() & (F.col("length_mi_") >= 0)
    return df.groupBy(_group_key("manager").alias("manager")).agg(
        F.count(F.lit(1)).alias("features"),
        F.coalesce(F.sum(F.when(ok, F.col("length_mi_"))), F.lit(0.0)).alias("miles"),
        F.avg(F.when(ok, F.col("length_mi_"))).alias("mean_miles"))


def elevation_profile_by_surface(spark: SparkSession, root: str) -> DataFrame:
    """Elevation gain and length statistics per surface."""
    df = latest_versions(_catalogue(spark, root))
    g = F.col("max_elevat") - F.col("min_elevat")
    usable = F.when(g >= 0, g)
    okl = F.when(F.col("length_mi_") >= 0, F.col("length_mi_"))
    return df.groupBy(_group_key("surface").alias("surface")).agg(
        F.count(F.lit(1)).alias("features"), F.avg(usable).alias("mean_gain"),
        F.max(usable).alias("max_gain"), F.avg(okl).alias("mean_length"))


def lonlat_features(trails: DataFrame) -> DataFrame:
    """Current catalogue rows as GeoJSON Feature text in lon/lat degrees."""
    df = G.reproject(G.decode(spread(latest_versions(trails))).filter(F.col(G.STATUS) == "ok"))
    t = F.col(G.TYPE)
    pts = F.transform(F.col(G.RINGS), lambda r: r["pts"])
    parts = F.transform(F.array_distinct(F.transform(F.col(G.RINGS), lambda r: r["part"])),
                        lambda p: F.transform(F.filter(F.col(G.RINGS),
                                                       lambda r: r["part"] == p),
                                              lambda r: r["pts"]))
    coords = (F.when(t == "Point", F.to_json(F.get(F.get(pts, 0), 0)))
              .when(t == "MultiPoint", F.to_json(F.transform(pts, lambda q: F.get(q, 0))))
              .when(t == "LineString", F.to_json(F.get(pts, 0)))
              .when(t.isin("MultiLineString", "Polygon"), F.to_json(pts))
              .otherwise(F.to_json(parts)))
    props = F.to_json(F.struct(*[F.col(c) for c in trails.columns if c != "geometry"]))
    feature = F.format_string('{"type": "Feature", "properties": %s, "geometry": '
                              '{"type": "%s", "coordinates": %s}}', props, t, coords)
    return df.select("feature_id", feature.alias("feature"))


def export_lonlat_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The current catalogue as lon/lat GeoJSON features, one per row."""
    return lonlat_features(_catalogue(spark, root))


def write_lonlat_catalogue(spark: SparkSession, root: str, path: str) -> None:
    """Write newline-delimited GeoJSON features for web maps."""
    export_lonlat_catalogue(spark, root).select("feature").write.mode("overwrite").text(path)


# Reference SQL: feature ids delivered more than once.
DUPLICATE_FEATURE_REPORT_SQL = """
SELECT feature_id, count(*) AS copies, count(DISTINCT t) AS versions,
       count(DISTINCT t) > 1 AS conflicting
FROM (SELECT feature_id, t FROM trail_features t) WHERE feature_id IS NOT NULL
GROUP BY feature_id HAVING count(*) > 1
"""

# Reference SQL: rows with missing geometry or a null token in it.
AUDIT_NULL_GEOMETRY_SQL = """
SELECT feature_id, name,
  CASE WHEN geometry IS NULL THEN 'missing' ELSE 'null_value' END AS reason, geometry
FROM trail_features WHERE geometry IS NULL OR regexp_matches(geometry, '\\bnull\\b')
"""

# Reference SQL: spelling variants of categorical values.
CATEGORY_VALUE_VARIANTS_SQL = "WITH v AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS attribute, {c} AS value, count(*) AS rows FROM trail_features "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in CATEGORICAL) + """),
n AS (SELECT *, lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS normal_value FROM v)
SELECT attribute, normal_value, value, rows FROM n
WHERE (attribute, normal_value) IN (SELECT attribute, normal_value FROM n
  GROUP BY attribute, normal_value HAVING count(*) >= 2)
"""

_LATEST_SQL = """
WITH t AS (SELECT *, try_strptime(regexp_replace(EDIT_DATE, '^(\\d{4})/(\\d{2})/(\\d{2})$',
             '\\1-\\2-\\3T00:00:00Z'), '%Y-%m-%dT%H:%M:%SZ') AS et FROM trail_features
           WHERE feature_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY feature_id ORDER BY et DESC NULLS LAST,
        INPUT_DATE DESC NULLS LAST, geometry DESC NULLS LAST, {rest}) AS rn FROM t)
SELECT * EXCLUDE (et, rn) FROM r WHERE rn = 1
""".replace("{rest}", ", ".join(
    f"{c} DESC NULLS LAST" for c in PROPERTY_NAMES
    if c not in ("feature_id", "EDIT_DATE", "INPUT_DATE")))

# Reference SQL: one current row per feature id.
LATEST_TRAIL_VERSIONS_SQL = ("WITH l AS (" + _LATEST_SQL + ") SELECT feature_id, EDIT_DATE, "
                             "name, surface, dogs, length_mi_, geometry FROM l")

# Reference SQL: recorded miles per managing agency.
MILES_BY_MANAGER_SQL = ("WITH l AS (" + _LATEST_SQL + "),\n"
                        "g AS (SELECT nullif(lower(regexp_replace(manager, '^\\s+|\\s+$', '', 'g')), '')"
                        " AS manager, length_mi_ FROM l)\n"
                        "SELECT manager, count(*) AS features, coalesce(sum(CASE WHEN length_mi_ >= 0 "
                        "THEN length_mi_ END), 0) AS miles, avg(CASE WHEN length_mi_ >= 0 THEN "
                        "length_mi_ END) AS mean_miles FROM g GROUP BY manager")

# Reference SQL: elevation and length statistics per surface.
ELEVATION_PROFILE_BY_SURFACE_SQL = (
    "WITH l AS (" + _LATEST_SQL + "),\n"
    "g AS (SELECT nullif(lower(regexp_replace(surface, '^\\s+|\\s+$', '', 'g')), '') AS surface,"
    " CASE WHEN max_elevat - min_elevat >= 0 THEN max_elevat - min_elevat END AS gain,"
    " CASE WHEN length_mi_ >= 0 THEN length_mi_ END AS len FROM l)\n"
    "SELECT surface, count(*) AS features, avg(gain) AS mean_gain, max(gain) AS max_gain,"
    " avg(len) AS mean_length FROM g GROUP BY surface")
