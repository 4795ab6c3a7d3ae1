"""Keep the attribute vocabulary current as GeoJSON deliveries land.

Counts of attribute values add up, so each batch stores those of its own features and
nothing reads the catalogue again. Summed and ranked, they give the vocabulary that a fit
over the catalogue and all deliveries would give, in whatever order these came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.encoding import count_values, rank_values
from cairn.operators.seeds import with_geometry
from cairn.plans.encoding import load_encoder, save_encoder
from cairn.session import new_folder, read_table, table_path
from cairn.sources import collections as C
from cairn.streaming import tables as T


def apply_vocabulary_stream(spark: SparkSession, trails: DataFrame, deliveries_path: str,
                            paths: dict[str, str], max_files: int | None = None) -> DataFrame:
    """Count the features of new deliveries and save the vocabulary they lead to.

    Starts from the rows of ``trails``, which are counted at the first run only. Deliveries
    count once by ``doc_id``; those that can't be loaded and features without geometry don't
    count. Returns ``attribute``, ``value``, ``frequency``, ``label_index`` and
    ``previous_index``, the label's index before any delivery, null if it is new. Vectors
    encoded then are out of date where the two differ.
    """
    # a stop while this is written leaves no such mark, and the next run writes it anew
    if not T.exists(spark, f"{paths['state']}/_SUCCESS"):
        count_values(with_geometry(trails)).write.mode("overwrite").parquet(paths["state"])
    start = spark.read.parquet(paths["state"])

    def batch(df: DataFrame, epoch: int) -> None:
        docs = df.dropDuplicates(["doc_id"])
        if T.exists(spark, paths["log"]):
            seen = spark.read.parquet(paths["log"]).filter(F.col("_epoch") != epoch)
            docs = docs.join(seen.select("doc_id"), "doc_id", "left_anti")
        features = C.flatten_features(C.parse_deliveries(docs))
        T.write_epoch(count_values(with_geometry(features)), paths["out"], epoch)
        T.write_epoch(docs.select("doc_id"), paths["log"], epoch)

    T.run_available(T.table_stream(spark, deliveries_path, max_files), batch, paths["checkpoint"])
    added = T.read_or_empty(spark, paths["out"], start.schema).select(start.columns)
    counts = start.unionByName(added).groupBy("attribute", "value").agg(F.sum("frequency").alias("frequency"))
    saved = new_folder(spark, "vocabulary")
    save_encoder(rank_values(counts), saved)
    before = rank_values(start).select("attribute", "value", F.col("label_index").alias("previous_index"))
    return load_encoder(spark, saved).drop("position").join(before, ["attribute", "value"], "left")


def stream_encoder_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The vocabulary after all deliveries, with each label's index before them."""
    return apply_vocabulary_stream(spark, read_table(spark, root, "trail_features"),
                                   table_path(root, "feature_collections"),
                                   T.job_paths(spark, "stream_encoder_vocabulary", root))
