"""Spreading row-heavy work over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, factor: int = 2) -> DataFrame:
    """Deal the rows of a small input out evenly before CPU-heavy row work.

    One Parquet row group reads as one task, so a table of a few files would keep most cores
    idle. A table with at least ``factor`` files for each core is read in enough
    tasks already and isn't moved.
    """
    tasks = df.sparkSession.sparkContext.defaultParallelism * factor
    return df if len(df.inputFiles()) >= tasks else df.repartition(tasks)
