"""Content similarity of catalogue rows to a seed profile.

Each categorical attribute is one-hot encoded and the profile is the sum of
the seeds' vectors, so the dot product of a row with the profile is

    similarity(row) = sum over attributes c of weight(c, row.c)

where weight(c, v) is the number of seeds holding value v in c.  The score is
computed from the profile table directly, without building vectors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.schema import CATEGORICAL

#: Most entries of a profile that is sent to every task: tens of megabytes.
MAX_PROFILE_ENTRIES = 500_000


def map_column(c: str) -> str:
    return f"_w_{c}"


def profile_maps(profile: DataFrame, cols: Sequence[str] = CATEGORICAL,
                 by: Sequence[str] = (), counted: str | None = None) -> DataFrame:
    """One row per ``by`` key with a value->weight map for each attribute.

    ``counted`` names a column for the number of profile entries, if wanted.
    """
    aggs = [F.map_from_entries(F.collect_list(F.when(
        F.col("attribute") == c, F.struct("value", "weight")))).alias(map_column(c))
        for c in cols]
    if counted:
        aggs.append(F.count(F.lit(1)).alias(counted))
    return profile.groupBy(*by).agg(*aggs)


def score_from_maps(cols: Sequence[str] = CATEGORICAL) -> Column:
    """Similarity from the per-attribute weight maps on the same row."""
    total = None
    for c in cols:
        term = F.coalesce(F.try_element_at(F.col(map_column(c)), F.col(c)), F.lit(0))
        total = term if total is None else total + term
    return total.cast("double")


def similarity(df: DataFrame, profile: DataFrame, cols: Sequence[str] = CATEGORICAL,
               out: str = "similarity", max_entries: int = MAX_PROFILE_ENTRIES) -> DataFrame:
    """Add the similarity of every row of ``df`` to one seed profile.

    The profile has at most one entry per distinct attribute value among the
    seeds.  It is folded into a single row of maps and broadcast, so every row
    is scored in place with no shuffle.  The size is checked as the job runs: a
    profile with more than ``max_entries`` entries fails it with a message, and
    ``similarity_by_join`` gives the same scores for a profile of any size.
    """
    too_many = F.raise_error(F.lit(
        f"the profile has over {max_entries} entries; use similarity_by_join")).cast("boolean")
    maps = profile_maps(profile, cols, counted="_entries").where(
        F.when(F.col("_entries") <= max_entries, True).otherwise(too_many)).drop("_entries")
    return (df.crossJoin(F.broadcast(maps)).withColumn(out, score_from_maps(cols))
            .drop(*[map_column(c) for c in cols]))


def similarity_by_join(df: DataFrame, profile: DataFrame, cols: Sequence[str] = CATEGORICAL,
                       out: str = "similarity") -> DataFrame:
    """The scores of ``similarity`` for a profile of any size: one join by value per attribute."""
    scored, total = df, F.lit(0)
    for c in cols:
        part = (profile.filter(F.col("attribute") == c)
                .select(F.col("value").alias(f"_v_{c}"), F.col("weight").alias(f"_p_{c}")))
        scored = scored.join(part, scored[c] == part[f"_v_{c}"], "left").drop(f"_v_{c}")
        total = total + F.coalesce(F.col(f"_p_{c}"), F.lit(0))
    return scored.withColumn(out, total.cast("double")).drop(*[f"_p_{c}" for c in cols])
