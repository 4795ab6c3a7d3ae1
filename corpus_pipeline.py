"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, as it wrote them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cairn.llm.labelled import fold
from cairn.llm.mixing import mix_sources
from cairn.llm.overlap_join import similar_documents
from cairn.llm.packing import pack_pieces, sequences, tokenized_pieces
from cairn.llm.personal_data import masked
from cairn.llm.quality_model import fit_quality, quality_score
from cairn.llm.storage import saved
from cairn.llm.tokens import default_tokenizer
from cairn.session import read_table

#: Documents with a lower probability of being good are dropped.
LEAST_QUALITY = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    labels = read_table(spark, root, "labels")
    machine = fit_quality(docs, labels, fold(F.col("doc_id"), 3) != 1)
    return docs.where(quality_score(F.col("text"), machine) >= LEAST_QUALITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, the one with the least id, of each group of near-copies.

    Rows without an id stay. Rows that share an id but not the text are documents of their
    own; of rows that agree in both, one stays.
    """
    key = F.xxhash64("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")))
    named = docs.where("doc_id is not null").withColumn("_key", key)
    groups = similar_documents(named.select(F.col("_key").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_key"), "component_id")
    rows = named.groupBy("_key").agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
    first = saved(groups.join(rows, "_key").groupBy("component_id")
                  .agg(F.min(F.struct("id", "_key", "n")).alias("first")).select("first._key", "first.n"), "kept-keys")
    # whole texts are only compared where a row is repeated
    once, repeated = (named.join(first.where(n), "_key", "left_semi") for n in ("n = 1", "n > 1"))
    kept = once.unionAll(repeated.dropDuplicates(["_key"])).select(*docs.columns)
    return kept.unionAll(docs.where("doc_id is null"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind and bring the character counts up to date."""
    return docs.withColumn("text", masked(F.col("text"))).withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Bring the sources to their target weights and lay the documents out in mixed order.

    A document appears once for each time the mix passes over it, at least once.
    """
    order = mix_sources(docs).select(F.struct("*").alias("_mix"))
    text = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    mixed = docs.join(order, F.col("doc_id").eqNullSafe(F.col("_mix.doc_id"))
                      & F.col("source").eqNullSafe(F.col("_mix.source")) & (text == F.col("_mix.text_hash")))
    place = F.col("_mix.slot"), F.col("_mix.start")
    return (mixed.repartitionByRange(*place).sortWithinPartitions(*place)
            .select(*[mixed[c] for c in docs.columns]))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize and pack; one row for each sequence, with its token ids and the documents there."""
    return sequences(pack_pieces(saved(tokenized_pieces(docs, default_tokenizer(), keep_ids=True), "pieces")))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", drop_near_copies),
    ("personal data", mask_personal_data),
    ("mixing sources", mix_to_weights),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each on what the last one wrote."""
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = saved(stage(spark, docs, root), f"stage-{number}")
    return docs
