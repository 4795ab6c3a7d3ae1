"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Only documents are labelled. A document is a bag of sentences and is toxic if at least one
of them is: its probability is the noisy-or of theirs. Fitting that to the document labels
teaches the model to score single sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cairn.llm.labelled import fold, training_rows
from cairn.llm.storage import saved
from cairn.llm.words import LOWER, hash_words, row_slices, split_words, text_bytes
from cairn.session import read_table

TRAINING_DOCUMENTS = 4000
#: A word gets a weight if it stands in so many of the sample's documents, at any sample size,
LEAST_DOCUMENTS = 3
#: and if its likelihood ratio shows that it separates the classes (chance gives one word in 100 this much).
LEAST_EVIDENCE = 6.63
#: The words that separate the classes best; bounds what the driver gets.
MOST_WORDS = 50_000
#: Besides a word itself, its first bytes count, so that all its inflections do.
STEMS = (4, 5, 6)
#: Less likely sentences don't add up: thousands of clean ones would make any long text toxic.
#: This is the greatest bound that lost no toxic document when chosen by the training folds alone.
LEAST_PROBABILITY = 0.05

#: Every byte as the model reads it: lower case, and marks and digits as spaces.
READ = LOWER.copy()
READ[[b for b in range(128) if not chr(b).isalpha()]] = 32
ENDS = np.isin(np.arange(256), list(b".!?\n"))


class Sentences(NamedTuple):
    """Words and stems by sentence, and sentences by text: text i has ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    sentence: np.ndarray
    first: np.ndarray
    cuts: np.ndarray


class Model(NamedTuple):
    """Weights of the words whose hashes stand, in ascending order, in ``words``."""

    bias: float
    words: np.ndarray
    weights: np.ndarray

    def probability(self, s: Sentences) -> np.ndarray:
        """Each sentence's probability of being toxic; each word counts once per use."""
        total = np.full(s.first[-1], self.bias)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, s.hashes), len(self.words) - 1)
            known = self.words[at] == s.hashes
            total += np.bincount(s.sentence[known], self.weights[at[known]], len(total))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def read_sentences(column: pa.Array) -> Sentences:
    """Cut texts after full stops, exclamation and question marks and at newlines.

    Every text, even an empty one, has at least one sentence.
    """
    data, offsets = text_bytes(column)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:] = ENDS[data]
    cut[offsets[1:]] = False
    cuts = np.sort(np.concatenate([np.flatnonzero(cut), offsets[:-1]]))
    number = np.arange(len(offsets) - 1)
    first = np.append(np.searchsorted(np.flatnonzero(cut), offsets[:-1]) + number, len(cuts))
    read = READ[data]
    words = split_words(read, offsets)
    # empty texts share their cut with the next one; words belong to the last sentence there
    sentence = np.searchsorted(cuts, words.start, side="right") - 1
    length = words.end - words.start
    forms = [hash_words(read, words)]
    forms += [hash_words(read, words._replace(end=words.start + np.minimum(length, n))) + np.uint64(n)
              for n in STEMS]
    used = np.stack([length > n for n in (0, *STEMS)], axis=1).ravel()
    return Sentences(np.stack(forms, axis=1).ravel()[used], np.repeat(sentence, len(forms))[used],
                     first, np.append(cuts, len(data)))


def noisy_or(p: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability that at least one of a text's sentences is toxic."""
    return -np.expm1(np.add.reduceat(np.log1p(-p), first[:-1])) if len(first) > 1 else np.zeros(0)


def document_scores(p: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Noisy-or of the suspicious sentences; without any, the greatest probability of a sentence."""
    if len(first) < 2:
        return np.zeros(0)
    return np.maximum(noisy_or(np.where(p >= LEAST_PROBABILITY, p, 0), first), np.maximum.reduceat(p, first[:-1]))


def fit(words: np.ndarray, at: np.ndarray, sentence: np.ndarray, sizes: np.ndarray, y: np.ndarray,
        rounds: int = 150, rate: float = 0.1, decay: float = 5e-5) -> Model:
    """Fit a weight for each of ``words``.

    Word ``at[i]`` stands in sentence ``sentence[i]``, counted over all documents;
    document j has ``sizes[j]`` sentences and the label ``y[j]``.
    """
    if not len(y):
        return Model(0.0, np.zeros(0, np.uint64), np.zeros(0))
    first = np.concatenate([[0], np.cumsum(sizes)])
    doc = np.repeat(np.arange(len(y)), sizes)
    # clean documents are the many outside the sample, so they weigh more
    balance = np.where(y == 1, 0.25 / max(y.mean(), 1e-9), 0.75 / max(1 - y.mean(), 1e-9))
    state = np.zeros(len(words) + 1)
    state[-1] = -4
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, rounds + 1):
        total = state[-1] + np.bincount(sentence, state[at], first[-1])
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        clean = np.add.reduceat(np.log1p(-p), first[:-1])
        chance = np.maximum(-np.expm1(clean), 1e-9)
        slope = (np.where(y == 1, -np.exp(clean) / chance, 1.0) * balance / len(y))[doc] * p
        g = np.append(np.bincount(at, slope[sentence], len(words)) + decay * state[:-1], slope.sum())
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        state -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Model(float(state[-1]), words, state[:-1])


def evidence(toxic: Column, clean: Column, all_toxic: int, all_clean: int) -> Column:
    """Likelihood ratio (G) of a word in so many toxic and clean documents; 0 if it says nothing."""
    def part(seen: Column, of: int, word: Column) -> Column:
        expected = word * of / max(all_toxic + all_clean, 1)
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    having, lacking = toxic + clean, all_toxic + all_clean - toxic - clean
    return 2 * (part(toxic, all_toxic, having) + part(clean, all_clean, having)
                + part(all_toxic - toxic, all_toxic, lacking) + part(all_clean - clean, all_clean, lacking))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column) -> Model:
    """Fit on at most 4,000 labelled documents of each class, as ``labels.toxic`` marks them.

    The driver gets the words that separate the classes best, and where these stand. How
    rare a word may be doesn't depend on the sample's size, so that the toxic words of less
    common languages count too. Without labels every text scores a half or more.
    """
    sample = saved(training_rows(docs, labels, "toxic", usable, TRAINING_DOCUMENTS), "toxicity-sample")

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
        for batch in batches:
            row = 0
            for texts in row_slices(batch["text"]):
                yield texts, batch["label"].slice(row, len(texts))
                row += len(texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, label in slices(batches):
            s = read_sentences(texts)
            ends = np.searchsorted(s.sentence, s.first)
            used = [np.unique(s.hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            words, at = np.unique(np.concatenate([np.zeros(0, np.uint64), *used]), return_inverse=True)
            toxic = np.repeat(label.to_numpy() == 1, [len(u) for u in used])
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), *(pa.array(np.bincount(at[which], minlength=len(words)))
                                                   for which in (toxic, ~toxic))], ["word", "toxic", "clean"])

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    shared = (sample.mapInArrow(count, "word long, toxic long, clean long").groupBy("word")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where(F.col("toxic") + F.col("clean") >= LEAST_DOCUMENTS)
              .withColumn("evidence", evidence(F.col("toxic"), F.col("clean"), sizes.get(1, 0), sizes.get(0, 0)))
              .where(F.col("evidence") >= LEAST_EVIDENCE)
              .orderBy(F.desc("evidence"), "word").limit(MOST_WORDS).select("word").toArrow())
    words = np.sort(shared["word"].to_numpy().view(np.uint64))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, label in slices(batches):
            s = read_sentences(texts)
            known = np.isin(s.hashes, words)
            at, sentence = np.searchsorted(words, s.hashes[known]).astype(np.int32), s.sentence[known]
            ends = np.searchsorted(sentence, s.first)
            cuts = [*zip(ends[:-1], ends[1:], s.first)]
            yield pa.RecordBatch.from_arrays([
                pa.array([at[a:b].tobytes() for a, b, _ in cuts], pa.binary()),
                pa.array([(sentence[a:b] - f).astype(np.int32).tobytes() for a, b, f in cuts], pa.binary()),
                pa.array(np.diff(s.first)), label], ["at", "sentence", "sentences", "label"])

    found = sample.mapInArrow(extract, "at binary, sentence binary, sentences long, label int").toArrow()
    found = found.sort_by([("label", "ascending"), ("sentences", "ascending"), ("at", "ascending")])
    sizes = found["sentences"].to_numpy()
    at, sentence = (np.frombuffer(b"".join(v.as_py() for v in found[c]), np.int32) for c in ("at", "sentence"))
    many = np.array([len(v.as_py()) // 4 for v in found["at"]], np.int64)
    return fit(words, at, sentence + np.repeat(np.cumsum(sizes) - sizes, many), sizes, found["label"].to_numpy())


def find_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) and name its offending sentences.

    Returns ``doc_id``, ``score`` (0 to 1) and ``sentences``, the sentences that are toxic
    with a probability of at least a half. Null counts as empty. A long text isn't toxic
    for its length: sentences that are most likely clean don't add up.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in row_slices(batch["text"]):
                ids, row = batch["doc_id"].slice(row, len(texts)), row + len(texts)
                data, _ = text_bytes(texts)
                s = read_sentences(texts)
                p = model.probability(s)
                found: list[list[str]] = [[] for _ in range(len(texts))]
                for i in np.flatnonzero(p >= 0.5):
                    doc = np.searchsorted(s.first, i, side="right") - 1
                    found[doc].append(data[s.cuts[i]:s.cuts[i + 1]].tobytes().decode(errors="replace").strip())
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(document_scores(p, s.first)), pa.array(found, pa.list_(pa.string()))],
                    ["doc_id", "score", "sentences"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        score, "doc_id long, score double, sentences array<string>")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model that saw four of five folds."""
    docs = read_table(spark, root, "documents")
    model = fit_toxicity(docs, read_table(spark, root, "labels"), fold(F.col("doc_id"), 5) != 0)
    return find_toxicity(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")
