"""Seed matching, profile, targets and similarity against DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import functions as F

from cairn.plans import seeds as S
from tests.oracle import assert_same


def test_seed_targets(spark, sf001):
    assert_same(S.seed_targets_query(spark, sf001), S.SEED_TARGETS_SQL, sf001)


def test_seed_profile(spark, sf001):
    df = S.seed_profile_query(spark, sf001)
    assert_same(df, S.SEED_PROFILE_SQL, sf001)


def test_similarity_scores(spark, sf001):
    assert_same(S.similarity_scores_query(spark, sf001), S.SIMILARITY_SCORES_SQL, sf001)


def test_name_match_counts(spark, sf001):
    assert_same(S.name_match_counts_query(spark, sf001), S.NAME_MATCH_COUNTS_SQL, sf001)


def test_profile_law(spark, sf001):
    # For each attribute the weights sum to the seeds holding a value there.
    prof = S.seed_profile_query(spark, sf001).groupBy("attribute").agg(F.sum("weight").alias("w"))
    seeds = S.seeds_of(spark.read.parquet(f"{sf001}/trail_features.parquet"))
    for row in prof.collect():
        assert row["w"] == seeds.filter(F.col(row["attribute"]).isNotNull()).count()


def test_no_seeds_no_rows(spark, sf001):
    df = S.similarity_scores(spark.read.parquet(f"{sf001}/trail_features.parquet"),
                             ["No Such Trail Anywhere"])
    assert df.count() == 0
