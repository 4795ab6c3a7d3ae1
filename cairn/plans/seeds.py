"""Seed and similarity reports for one set of liked trail names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators.seeds import match_seeds, seed_profile, seed_targets, with_geometry
from cairn.operators.similarity import similarity
from cairn.schema import CATEGORICAL, DEFAULT_NAMES, NAME_COLUMNS
from cairn.session import read_table


def _catalogue(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trail_features")


def seeds_of(trails: DataFrame, names: Sequence[str] = DEFAULT_NAMES) -> DataFrame:
    return match_seeds(with_geometry(trails), names)


def match_seeds_query(spark: SparkSession, root: str,
                      names: Sequence[str] = DEFAULT_NAMES) -> DataFrame:
    """Catalogue rows the liked names refer to, with the first matching column."""
    return seeds_of(_catalogue(spark, root), names).select(
        "feature_id", "name", "matched_column")


def seed_profile_query(spark: SparkSession, root: str,
                       names: Sequence[str] = DEFAULT_NAMES) -> DataFrame:
    """How often each attribute value occurs among the seeds."""
    return seed_profile(seeds_of(_catalogue(spark, root), names))


def seed_targets_query(spark: SparkSession, root: str,
                       names: Sequence[str] = DEFAULT_NAMES) -> DataFrame:
    """Seed count and the length and gain targets of the funnel."""
    return seed_targets(seeds_of(_catalogue(spark, root), names))


def similarity_scores(trails: DataFrame, names: Sequence[str] = DEFAULT_NAMES) -> DataFrame:
    """(feature_id, similarity) for every candidate; no rows without seeds."""
    cand = with_geometry(trails)
    seeds = match_seeds(cand, names)
    has_seeds = seed_targets(seeds).filter(F.col("seeds") > 0).select()
    scored = similarity(cand, seed_profile(seeds))
    return scored.crossJoin(F.broadcast(has_seeds)).select("feature_id", "similarity")


def similarity_scores_query(spark: SparkSession, root: str,
                            names: Sequence[str] = DEFAULT_NAMES) -> DataFrame:
    return similarity_scores(_catalogue(spark, root), names)


def similarity_histogram_query(spark: SparkSession, root: str,
                               names: Sequence[str] = DEFAULT_NAMES) -> DataFrame:
    """Rows per score and rows at or above it, to tune the first cut.

    The cumulative count runs over the small histogram, not the catalogue.
    """
    hist = (similarity_scores(_catalogue(spark, root), names)
            .groupBy("similarity").agg(F.count(F.lit(1)).alias("rows")))
    w = Window.orderBy(F.col("similarity").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return hist.withColumn("rows_at_or_above", F.sum("rows").over(w))


def name_match_counts(trails: DataFrame) -> DataFrame:
    """Rows each distinct name would pull in as seeds, and their share."""
    cand = with_geometry(trails)
    names = F.array_distinct(F.filter(F.array(*[F.col(c) for c in NAME_COLUMNS]),
                                      lambda x: x.isNotNull()))
    total = cand.agg(F.count(F.lit(1)).alias("_total"))
    counts = (cand.select(F.explode(names).alias("name"))
              .groupBy("name").agg(F.count(F.lit(1)).alias("seed_rows")))
    return (counts.crossJoin(F.broadcast(total))
            .withColumn("share", F.col("seed_rows") / F.col("_total")).drop("_total"))


def name_match_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return name_match_counts(_catalogue(spark, root))


_SEEDS_SQL = """
  FROM trail_features
  WHERE geometry IS NOT NULL
    AND (name IN ('Bristlecone Divide Trail', 'Granite Ridge Trail')
      OR name_1 IN ('Bristlecone Divide Trail', 'Granite Ridge Trail')
      OR name_2 IN ('Bristlecone Divide Trail', 'Granite Ridge Trail')
      OR name_3 IN ('Bristlecone Divide Trail', 'Granite Ridge Trail'))
"""

# Reference SQL: mean length and gain of the default seeds.
SEED_TARGETS_SQL = ("SELECT count(*) AS seeds, avg(length_mi_) AS target_length, "
                    "avg(max_elevat - min_elevat) AS target_gain" + _SEEDS_SQL)

# Reference SQL: rows per distinct name over the four name columns.
NAME_MATCH_COUNTS_SQL = """
WITH c AS (SELECT * FROM trail_features WHERE geometry IS NOT NULL),
n AS (SELECT DISTINCT rid, nm FROM (
  SELECT row_number() OVER () AS rid, name, name_1, name_2, name_3 FROM c)
  CROSS JOIN LATERAL (VALUES (name), (name_1), (name_2), (name_3)) AS t(nm)
  WHERE nm IS NOT NULL)
SELECT nm AS name, count(*) AS seed_rows,
       count(*)::DOUBLE / (SELECT count(*) FROM c) AS share
FROM n GROUP BY nm
"""

# Reference SQL: the default seeds' profile (attribute, value, weight).
SEED_PROFILE_SQL = ("WITH s AS (SELECT *" + _SEEDS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS attribute, {c} AS value, count(*) AS weight FROM s "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in CATEGORICAL))

# Reference SQL: similarity of every candidate to the default seeds.
SIMILARITY_SCORES_SQL = (
    "WITH s AS (SELECT *" + _SEEDS_SQL + "),\n"
    "c AS (SELECT * FROM trail_features WHERE geometry IS NOT NULL)\n"
    "SELECT c.feature_id, (" + " + ".join(
        f"(SELECT count(*) FROM s WHERE s.{a} = c.{a})" for a in CATEGORICAL)
    + ")::DOUBLE AS similarity FROM c")

# Reference SQL: the default seeds with their first matching name column.
MATCH_SEEDS_SQL = """
SELECT feature_id, name,
  CASE WHEN name IN ('Bristlecone Divide Trail', 'Granite Ridge Trail') THEN 'name'
       WHEN name_1 IN ('Bristlecone Divide Trail', 'Granite Ridge Trail') THEN 'name_1'
       WHEN name_2 IN ('Bristlecone Divide Trail', 'Granite Ridge Trail') THEN 'name_2'
       ELSE 'name_3' END AS matched_column""" + _SEEDS_SQL

# Reference SQL: rows per similarity score and rows at or above it.
SIMILARITY_HISTOGRAM_SQL = (
    "WITH s AS (" + SIMILARITY_SCORES_SQL + "),\n"
    "h AS (SELECT similarity, count(*) AS rows FROM s GROUP BY similarity)\n"
    "SELECT similarity, rows, sum(rows) OVER (ORDER BY similarity DESC ROWS BETWEEN "
    "UNBOUNDED PRECEDING AND CURRENT ROW) AS rows_at_or_above FROM h")
