"""One-hot encoding of the categorical attributes.

The vocabulary of an attribute lists its non-null values, most frequent
first, ties in binary string order; with k labels the null slot is index k.
Blocks follow the attribute order, so a value's position in the feature
vector is its block offset plus its label index.  Null sets no position.

Vocabularies are tables, fitted by one aggregation over the catalogue; a
row's positions come from one join against them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.seeds import attribute_values
from cairn.schema import CATEGORICAL


def count_values(df: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """(attribute, value, frequency). The counts of several tables add up to those of all their rows."""
    return (attribute_values(df, cols).groupBy("attribute", "value")
            .agg(F.count(F.lit(1)).alias("frequency")))


def fit_vocabulary(df: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """(attribute, value, frequency, label_index, position) for every value of ``df``."""
    return rank_values(count_values(df, cols), cols)


def rank_values(counts: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Add ``label_index`` and ``position`` to the counts of ``count_values``.

    The ranking window is partitioned by attribute and holds one row per
    distinct value; the offsets come from a 22-row block table.
    """
    w = Window.partitionBy("attribute").orderBy(F.col("frequency").desc(),
                                                F.col("value").cast("binary").asc())
    vocab = counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("int"))
    blocks = block_table(vocab, cols)
    return vocab.join(F.broadcast(blocks.select("attribute", "offset")), "attribute").withColumn(
        "position", (F.col("offset") + F.col("label_index")).cast("int")).drop("offset")


def block_table(vocab: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """(attribute, labels, offset, width, vector_size) in block order."""
    sizes = vocab.groupBy("attribute").agg(F.count(F.lit(1)).cast("int").alias("labels"))
    spark = vocab.sparkSession
    every = spark.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                  "attribute string, block int")
    t = every.join(sizes, "attribute", "left").withColumn(
        "labels", F.coalesce("labels", F.lit(0)))
    w = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    t = (t.withColumn("offset", F.coalesce(F.sum("labels").over(w), F.lit(0)).cast("int"))
         .withColumn("width", F.col("labels"))
         .withColumn("vector_size", F.sum("labels").over(Window.partitionBy()).cast("int")))
    return t.orderBy("block").select("attribute", "labels", "offset", "width", "vector_size")


def positions_long(df: DataFrame, vocab: DataFrame, keep: Sequence[str],
                   cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """(keep..., attribute, position): a row's set one-hot positions."""
    long = attribute_values(df, cols, keep=keep)
    small = vocab.select("attribute", "value", "position")
    return long.join(small, ["attribute", "value"]).select(*keep, "attribute", "position")
