"""Vocabulary fitting and one-hot encoding of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.encoding import block_table, fit_vocabulary, positions_long
from cairn.operators.seeds import with_geometry
from cairn.schema import CATEGORICAL
from cairn.session import read_table


def _candidates(spark: SparkSession, root: str) -> DataFrame:
    return with_geometry(read_table(spark, root, "trail_features"))


def index_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every attribute value with its frequency and label index."""
    return fit_vocabulary(_candidates(spark, root)).select(
        "attribute", "value", "frequency", "label_index")


def one_hot_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The set positions of every candidate row's sparse one-hot vector."""
    cand = _candidates(spark, root)
    return positions_long(cand, fit_vocabulary(cand), keep=["feature_id"])


def fit_feature_encoder(spark: SparkSession, root: str) -> DataFrame:
    """Block layout of the fitted encoder: labels, offset and width per attribute."""
    return block_table(fit_vocabulary(_candidates(spark, root)))


def save_encoder(vocab: DataFrame, path: str) -> None:
    """Persist a fitted vocabulary so later jobs reuse one vector layout."""
    vocab.select("attribute", "value", "frequency", "label_index", "position").write.mode(
        "overwrite").parquet(path)


def load_encoder(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# Reference SQL: per-attribute vocabularies, most frequent first, ties by value.
INDEX_CATEGORIES_SQL = "WITH c AS (SELECT * FROM trail_features WHERE geometry IS NOT NULL),\n" \
    "v AS (" + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS attribute, {a} AS value, count(*) AS frequency FROM c "
        f"WHERE {a} IS NOT NULL GROUP BY {a}" for a in CATEGORICAL) + ")\n" \
    "SELECT attribute, value, frequency, (row_number() OVER (PARTITION BY attribute " \
    "ORDER BY frequency DESC, value::BLOB) - 1)::INTEGER AS label_index FROM v"
