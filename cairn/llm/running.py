"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

BUCKET_BITS = 12


def running_total(df: DataFrame, group: str, order: list[str], amount: str,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the group that come before.

    Rows of a group stand in the order of a hash of the ``order`` columns, which
    should tell rows apart. The hash's leading bits cut each group into 4,096
    buckets, summed on their own; the bucket totals then give each bucket its
    start. So no task sees a whole group, however large. ``group`` must not hold
    nulls. ``df`` is read twice and should be a written table.
    """
    hashed = df.withColumn("_at", F.xxhash64(*order)).withColumn(
        "_bucket", F.shiftrightunsigned("_at", 64 - BUCKET_BITS))
    before = (Window.partitionBy(group, "_bucket").orderBy("_at", *order)
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (hashed.groupBy(group, "_bucket").agg(F.sum(amount).alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(
                  Window.partitionBy(group).orderBy("_bucket")
                  .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("_sum"))
    return (hashed.withColumn("_local", F.coalesce(F.sum(amount).over(before), F.lit(0)))
            .join(starts, [group, "_bucket"])
            .withColumn(name, F.col("_start") + F.col("_local"))
            .drop("_at", "_bucket", "_start", "_local"))
