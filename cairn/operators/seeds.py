"""Seed matching and the aggregates taken over the seeds.

The seeds of a request are the catalogue rows whose name columns hold one of
the liked names, compared exactly.  The profile counts how often each
attribute value occurs among them; the targets are their mean length and
mean elevation gain.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.schema import CATEGORICAL, NAME_COLUMNS


def with_geometry(trails: DataFrame, col: str = "geometry") -> DataFrame:
    """Rows that carry geometry: the recommender's candidates."""
    return trails.filter(F.col(col).isNotNull())


def name_match(names: Iterable[str], name_cols: Sequence[str] = NAME_COLUMNS) -> Column:
    """True when any name column equals one of ``names`` exactly."""
    names = [n for n in names if n is not None]
    if not names:
        return F.lit(False)
    cond = None
    for c in name_cols:
        term = F.col(c).isin(names)
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))


def match_seeds(df: DataFrame, names: Iterable[str],
                name_cols: Sequence[str] = NAME_COLUMNS) -> DataFrame:
    """Rows whose name columns hold a liked name, each row once.

    Adds ``matched_column``: the first matching column in ``name_cols`` order.
    """
    names = [n for n in names if n is not None]
    first = None
    for c in name_cols:
        hit = F.col(c).isin(names) if names else F.lit(False)
        first = F.when(hit, F.lit(c)) if first is None else first.when(hit, F.lit(c))
    return df.filter(name_match(names, name_cols)).withColumn("matched_column", first)


def attribute_values(df: DataFrame, cols: Sequence[str] = CATEGORICAL,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Long form (``keep``..., attribute, value) of the categorical columns.

    Null values are dropped: they match nothing and add nothing.
    """
    long = df.select(*keep, *cols).unpivot(list(keep), list(cols), "attribute", "value")
    return long.filter(F.col("value").isNotNull())


def seed_profile(seeds: DataFrame, cols: Sequence[str] = CATEGORICAL,
                 by: Sequence[str] = ()) -> DataFrame:
    """(by..., attribute, value, weight): seed rows holding each value.

    A partial and final hash aggregate, so a hot value is counted map-side.
    """
    return (attribute_values(seeds, cols, keep=by)
            .groupBy(*by, "attribute", "value").agg(F.count(F.lit(1)).alias("weight")))


def gain() -> Column:
    """Elevation gain as the recommender uses it: a range, max minus min."""
    return F.col("max_elevat") - F.col("min_elevat")


# Exact sums behind the target means, so they do not depend on partitioning.
SUM_TYPE = "decimal(30,9)"
TOTAL_TYPE = "decimal(38,9)"


def exact_mean(col: Column) -> Column:
    """Mean of the non-null values, summed exactly and returned as a double."""
    total = F.sum(col.cast(SUM_TYPE)).cast(TOTAL_TYPE)
    return F.when(F.count(col) > 0, (total / F.count(col)).cast("double"))


def seed_targets(seeds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., seeds, target_length, target_gain); each mean skips its nulls."""
    return seeds.groupBy(*by).agg(
        F.count(F.lit(1)).alias("seeds"),
        exact_mean(F.col("length_mi_")).alias("target_length"),
        exact_mean(gain()).alias("target_gain"))
