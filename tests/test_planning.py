"""Asking for a result must not read the tables before an action does."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cairn.operators.seeds import match_seeds, seed_profile
from cairn.operators.similarity import similarity, similarity_by_join
from cairn.plans import recommend
from cairn.schema import DEFAULT_NAMES


@pytest.mark.parametrize("job, tables", [(recommend.recommend_trails, 1)])
def test_planning_reads_only_schemas(spark, sf0001, job, tables):
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "planning")
    try:
        job(spark, sf0001)
        started = spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(started) <= tables


def test_large_profiles_are_refused_or_joined(spark, sf0001):
    trails = spark.read.parquet(f"{sf0001}/trail_features.parquet")
    profile = seed_profile(match_seeds(trails, DEFAULT_NAMES))
    with pytest.raises(PySparkException, match="similarity_by_join"):
        similarity(trails, profile, max_entries=1).collect()
    total = F.sum("similarity")
    assert similarity(trails, profile).agg(total).first() == similarity_by_join(trails, profile).agg(total).first()
