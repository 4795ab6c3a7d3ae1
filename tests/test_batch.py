"""The batch recommender against single requests and reference SQL."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from cairn.plans import encoding as E
from cairn.plans.recommend import recommend
from tests.oracle import assert_same


def test_index_categories(spark, sf001):
    assert_same(E.index_categories(spark, sf001), E.INDEX_CATEGORIES_SQL, sf001)


def test_one_hot_dot_product_is_similarity(spark, sf0001):
    # The dot product of each row's one-hot vector with the summed seed vectors.
    from cairn.plans import seeds as S
    trails = spark.read.parquet(f"{sf0001}/trail_features.parquet")
    cand = trails.filter(F.col("geometry").isNotNull()).withColumn(
        "_row", F.monotonically_increasing_id()).cache()
    vocab = E.fit_vocabulary(cand)
    pos = E.positions_long(cand, vocab, keep=["_row"])
    seeds = S.seeds_of(cand).select("_row")
    profile = pos.join(seeds, "_row").groupBy("position").agg(F.count(F.lit(1)).alias("w"))
    dots = (pos.join(profile, "position", "left").groupBy("_row")
            .agg(F.sum(F.coalesce("w", F.lit(0))).alias("dot")))
    from cairn.operators.seeds import match_seeds, seed_profile
    from cairn.operators.similarity import similarity
    scored = similarity(cand, seed_profile(match_seeds(cand, S.DEFAULT_NAMES)))
    joined = scored.join(dots, "_row", "left").select(
        "similarity", F.coalesce("dot", F.lit(0)).alias("dot"))
    assert joined.filter(F.col("similarity") != F.col("dot")).count() == 0
