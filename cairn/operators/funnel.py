"""The four cuts of the recommendation funnel.

Each cut keeps the best ``k`` survivors of the one before under its own key,
breaking ties on ``feature_id`` (ascending, nulls last).  A single request
uses sort-and-limit (Spark's TakeOrderedAndProject: a bounded top-k in every
task, then a merge of at most k rows per task).  Many requests at once use
``row_number`` per request, which Spark turns into a partial
WindowGroupLimit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.seeds import gain

def tie() -> Column:
    """The tie-break of every cut: feature_id ascending, nulls last."""
    return F.col("feature_id").asc_nulls_last()


def length_gap() -> Column:
    return F.abs(F.col("length_mi_") - F.col("target_length"))


def gain_gap() -> Column:
    return F.abs(gain() - F.col("target_gain"))


def _gap_order(col: str, nulls_last: bool) -> Column:
    return F.col(col).asc_nulls_last() if nulls_last else F.col(col).asc_nulls_first()


def similarity_floor(df: DataFrame, k: int) -> DataFrame:
    """One row: the similarity of the k-th best row (the lowest, if fewer rows).

    Every score in the histogram has a row at least, so the k-th best row has one of
    the k highest scores. The cumulative count runs over these alone.
    """
    hist = (df.groupBy("similarity").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("similarity").desc()).limit(k))
    w = Window.orderBy(F.col("similarity").desc()).rowsBetween(Window.unboundedPreceding,
                                                                Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_n").over(w))
    return hist.agg(F.coalesce(F.max(F.when(F.col("_cum") >= k, F.col("similarity"))),
                               F.min("similarity")).alias("_floor"))


def top_by_similarity(df: DataFrame, k: int = 1000) -> DataFrame:
    """The k highest scores, ties on feature_id.

    A top-k keeps k rows per task and merges them in one task, which would be too
    much for a scan of many tasks.  So rows below the k-th score are dropped in
    the scan first.  That score comes from a pass over the scored columns alone.
    """
    floor = F.broadcast(similarity_floor(df, k))
    kept = df.crossJoin(floor).filter(F.col("similarity") >= F.col("_floor")).drop("_floor")
    return kept.orderBy(F.col("similarity").desc(), tie()).limit(k)


def closest_by_length(df: DataFrame, k: int = 100, nulls_last: bool = False) -> DataFrame:
    """Needs ``target_length`` on every row (a broadcast one-row join)."""
    return (df.withColumn("length_gap", length_gap())
            .orderBy(_gap_order("length_gap", nulls_last), tie()).limit(k))


def closest_by_gain(df: DataFrame, k: int = 50, nulls_last: bool = False) -> DataFrame:
    return (df.withColumn("gain_gap", gain_gap())
            .orderBy(_gap_order("gain_gap", nulls_last), tie()).limit(k))


def nearest(df: DataFrame, k: int = 10) -> DataFrame:
    """Smallest ``distance``; rows without a distance never qualify."""
    return df.filter(F.col("distance").isNotNull()).orderBy(
        F.col("distance").asc(), tie()).limit(k)


def ranked(df: DataFrame, order: Sequence[Column], out: str = "rank",
           by: Sequence[str] = ()) -> DataFrame:
    """Number rows 1..n in ``order`` within each ``by`` group."""
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(out, F.row_number().over(w))


def keep_top(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
             out: str = "position") -> DataFrame:
    """The first ``k`` rows of every ``by`` group in ``order``, numbered."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= k)
