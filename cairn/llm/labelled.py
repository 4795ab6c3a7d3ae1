"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold a document belongs to, from the checksum of its id written as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def training_rows(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                  most_per_class: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most_per_class`` documents for each of 0 and 1.

    ``usable`` is a condition on ``doc_id``. Which documents are taken depends on a hash
    of their id alone. Rows without an id, label or text are left out.
    """
    known = (labels.where(usable & F.col("doc_id").isNotNull())
             .select(F.col("doc_id").alias("of"), F.col(label).cast("int").alias("label")))
    order = F.xxhash64("of")
    picked = [known.where(F.col("label") == n).orderBy(order, "of").limit(most_per_class)
              for n in (0, 1)]
    # at most 2 * most_per_class ids and labels
    return (docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
            .join(F.broadcast(picked[0].unionAll(picked[1])), F.col("doc_id") == F.col("of"))
            .select("text", "label"))
