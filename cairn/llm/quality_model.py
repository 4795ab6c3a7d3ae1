"""Text quality by a factorisation machine.

Features are hashed words and, in bands, statistics of the text's structure. The machine
weighs each feature and, through short factor vectors, each pair of features. Summing the
pairs takes linear time: half the difference between the square of the factors' sum and
the sum of their squares.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cairn.llm.labelled import fold, training_rows
from cairn.llm.words import hash_words, row_slices, split_words, text_bytes
from cairn.session import read_table

WORD_FEATURES = 4096
BANDS = 16
#: Byte classes whose share of a text is a feature.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>", b"|", b"!?", b".,;:", b"\n",
           b"{}[]()=_/\\@~^+")
#: More statistics: words, mean word length, distinct words, words like the one before,
#: the most frequent word, and bytes in the text.
STATISTICS = len(CLASSES) + 6
FEATURES = WORD_FEATURES + STATISTICS * BANDS
TRAINING_DOCUMENTS = 4000
ROWS_AT_ONCE = 512


class Machine(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, x: np.ndarray) -> np.ndarray:
        pairs = np.square(x @ self.factors) - np.square(x) @ np.square(self.factors)
        return self.bias + x @ self.weights + pairs.sum(1) / 2


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def features(column: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` numbers for each text; null counts as empty."""
    data, offsets = text_bytes(column)
    n, size = len(column), np.diff(offsets)
    words = split_words(data, offsets)
    hashes = hash_words(data, words)
    count = np.diff(words.first)
    doc = np.repeat(np.arange(n), count)
    bucket = (hashes % np.uint64(WORD_FEATURES)).astype(np.int64)
    tally = np.bincount(doc * WORD_FEATURES + bucket, minlength=n * WORD_FEATURES)
    x = np.zeros((n, FEATURES), np.float32)
    np.log1p(tally.reshape(n, -1), out=x[:, :WORD_FEATURES], casting="unsafe")
    x[:, :WORD_FEATURES] /= np.maximum(np.linalg.norm(x[:, :WORD_FEATURES], axis=1, keepdims=True), 1)

    shares = []
    for members in CLASSES:
        member = np.zeros(256, np.int64)
        member[list(members)] = 1
        upto = np.concatenate([[0], np.cumsum(member[data])])
        shares.append((upto[offsets[1:]] - upto[offsets[:-1]]) / np.maximum(size, 1))
    same = np.zeros(len(hashes))
    same[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    order = np.lexsort((hashes, doc))
    h, d = hashes[order], doc[order]
    first = np.ones(len(h), bool)
    first[1:] = (h[1:] != h[:-1]) | (d[1:] != d[:-1])
    runs = np.diff(np.append(np.flatnonzero(first), len(h)))
    top = np.zeros(n)
    np.maximum.at(top, d[first], runs)
    some = np.maximum(count, 1)
    shares += [np.bincount(d[first], minlength=n) / some, np.bincount(doc, same, n) / some, top / some]
    length = np.bincount(doc, words.end - words.start, n) / some
    bands = [np.sqrt(np.clip(s, 0, 1)) * (BANDS - 1) for s in shares]
    bands += [np.log2(1 + v) * scale for v, scale in ((count, 1), (length, 3), (size, 0.8))]
    for i, band in enumerate(bands):
        at = WORD_FEATURES + i * BANDS + np.clip(band, 0, BANDS - 1).astype(np.int64)
        x[np.arange(n), at] = 1
    return x


def fit(x: np.ndarray, y: np.ndarray, rank: int = 8, rounds: int = 12, rate: float = 0.05,
        decay: float = 1e-4, seed: int = 7) -> Machine:
    """Fit by stochastic gradient with per-weight step sizes; rows may be float16."""
    rng = np.random.default_rng(seed)
    share = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
    bias, weights = np.log(share / (1 - share)), np.zeros(x.shape[1])
    factors = rng.normal(0, 0.02, (x.shape[1], rank))
    steps = [1e-6, np.full_like(weights, 1e-6), np.full_like(factors, 1e-6)]
    for _ in range(rounds):
        order = rng.permutation(len(y))
        for low in range(0, len(y), 128):
            rows = order[low:low + 128]
            part = x[rows].astype(np.float64)
            error = (sigmoid(Machine(bias, weights, factors).raw(part)) - y[rows]) / len(rows)
            weighted = part * error[:, None]
            slopes = (error.sum(), weighted.sum(0) + decay * weights,
                      part.T @ ((part @ factors) * error[:, None])
                      - factors * (part * weighted).sum(0)[:, None] + decay * factors)
            steps = [s + g * g for s, g in zip(steps, slopes)]
            bias, weights, factors = (v - rate * g / np.sqrt(s) for v, g, s in
                                      zip((bias, weights, factors), slopes, steps))
    return Machine(float(bias), weights.astype(np.float32), factors.astype(np.float32))


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column) -> Machine:
    """Fit on at most 4,000 labelled documents of each class, as ``labels.quality`` marks them.

    Their texts become features on the executors; the driver gets those numbers only.
    Without labels every text scores a half.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in row_slices(batch["text"], ROWS_AT_ONCE):
                x = [zlib.compress(r.tobytes(), 1) for r in features(texts).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()), batch["label"].slice(row, len(x))], ["x", "label"])
                row += len(x)

    found = (training_rows(docs, labels, "quality", usable, TRAINING_DOCUMENTS)
             .mapInArrow(extract, "x binary, label int").toArrow())
    rows = sorted(zip(found["label"].to_pylist(), found["x"].to_pylist()))  # whatever order the tasks ended in
    x = np.empty((len(rows), FEATURES), np.float16)
    for i, (_, packed) in enumerate(rows):
        x[i] = np.frombuffer(zlib.decompress(packed), np.float16)
    return fit(x, np.array([label for label, _ in rows], np.float64))


def quality_score(text: Column, machine: Machine) -> Column:
    """Probability that a text is good, 0 to 1; null and empty texts are scored alike."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [machine.raw(features(some)) for some in row_slices(texts, ROWS_AT_ONCE)]
        return pa.array(sigmoid(np.concatenate(parts).astype(np.float64)) if parts else [], pa.float64())

    return score(text.cast("string"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model that saw two of three folds."""
    docs = read_table(spark, root, "documents")
    machine = fit_quality(docs, read_table(spark, root, "labels"), fold(F.col("doc_id"), 3) != 1)
    return docs.select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        quality_score(F.col("text"), machine).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
