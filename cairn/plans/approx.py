"""Sketch-based estimates: distinct names, length quantiles, frequent names.

Each estimate is a mergeable sketch aggregated per task and combined, so
it needs one pass and bounded memory however large the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.schema import NAME_COLUMNS
from cairn.session import read_table

QUANTILE_PROBS = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def name_sketch(trails: DataFrame, lg_k: int = 14) -> DataFrame:
    """One HLL sketch of the distinct non-null names; sketches of deliveries
    can be stored and unioned with ``hll_union_agg``."""
    names = trails.select(F.explode(F.array(*[F.col(c) for c in NAME_COLUMNS])).alias("n"))
    return names.agg(F.hll_sketch_agg("n", lg_k).alias("sketch"))


def approx_distinct_names(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct names (HLL, about 1% error) and the exact row count."""
    trails = read_table(spark, root, "trail_features")
    names = trails.select(F.explode(F.array(*[F.col(c) for c in NAME_COLUMNS])).alias("n"))
    est = names.agg(F.hll_sketch_estimate(F.hll_sketch_agg("n", 14)).alias("distinct_names"))
    rows = trails.agg(F.count(F.lit(1)).alias("rows"))
    return est.crossJoin(rows).select(F.col("distinct_names").cast("bigint"), "rows")


def approx_length_quantiles(spark: SparkSession, root: str,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of length_mi_; rank error at most n / accuracy."""
    df = read_table(spark, root, "trail_features")
    q = df.agg(F.percentile_approx("length_mi_", list(QUANTILE_PROBS), accuracy).alias("q"))
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    return q.select(F.inline(F.arrays_zip(probs.alias("p"), F.col("q").alias("length_mi_"))))


def approx_top_requested_names(spark: SparkSession, root: str, share: float = 0.015,
                               max_tracked: int = 10000) -> DataFrame:
    """Names asked for by a large share of requests, from a frequent-items sketch.

    The sketch tracks ``max_tracked`` items, so an estimate is off by at most
    (names listed) / max_tracked; all names estimated at ``share`` of requests or
    more are reported.
    """
    reqs = read_table(spark, root, "trail_requests").dropDuplicates(["request_id"])
    names = reqs.select(F.explode(F.array_distinct("names")).alias("name")).filter(
        F.col("name").isNotNull())
    n = reqs.agg(F.count(F.lit(1)).alias("_n"))
    top = names.agg(F.expr(f"approx_top_k(name, {max_tracked}, {max_tracked})").alias("t"))
    out = top.select(F.inline("t")).crossJoin(n)
    return out.filter(F.col("count") >= F.col("_n") * share).select(
        F.col("item").alias("name"), F.col("count").cast("bigint").alias("requests"))
