"""Label the language of every part of a text.

Each word is scored for each language by the groups of letters in it, as learned from labelled
texts. Its script narrows the languages first: a word in Greek letters can't be French. The
best sequence of labels is then found by Viterbi's algorithm, where each change of language
costs a penalty, so that a foreign word or two don't break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cairn.llm.labelled import fold
from cairn.llm.words import LOWER, Words, row_slices, split_words, text_bytes
from cairn.session import read_table

#: Where the scripts begin in Unicode; each ends where the next begins. Marks are "common".
SCRIPTS = {0x0: "common", 0x41: "latin", 0x5B: "common", 0x61: "latin", 0x7B: "common", 0xC0: "latin", 0x250: "common",
           0x370: "greek", 0x400: "cyrillic", 0x530: "armenian", 0x590: "hebrew", 0x600: "arabic",
           0x700: "common", 0x900: "devanagari", 0x980: "bengali", 0xA00: "gurmukhi", 0xA80: "gujarati",
           0xB00: "common", 0xB80: "tamil", 0xC00: "telugu", 0xC80: "kannada", 0xD00: "malayalam",
           0xD80: "common", 0xE00: "thai", 0xE80: "common", 0x10A0: "georgian", 0x1100: "hangul",
           0x1200: "ethiopic", 0x13A0: "common", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "common",
           0x3040: "kana", 0x3100: "common", 0x3400: "han", 0xA000: "common", 0xAC00: "hangul", 0xD7B0: "common"}
SCRIPT_STARTS = np.array(list(SCRIPTS))
SCRIPT_NAMES = ["common", *sorted({*SCRIPTS.values()} - {"common"})]
SCRIPT_NUMBERS = np.array([SCRIPT_NAMES.index(name) for name in SCRIPTS.values()])
#: A language uses a script if so large a share of its words is in it.
LEAST_SCRIPT_SHARE = 0.01

GRAM = 4
BUCKETS = 1 << 16
FEATURES = BUCKETS + len(SCRIPT_NAMES)
#: Documents learned from, for each language, and the most frequent languages learned.
TRAINING_DOCUMENTS = 1000
MOST_LANGUAGES = 200
#: Log-probability that a change of language must gain.
PENALTY = 12.0
#: The same for a word in a script that the language doesn't use.
IMPOSSIBLE = -1000.0
#: A longer word counts as several.
LONGEST_WORD = 1 << 12
#: Words labelled side by side, each run on its own, before the runs are joined.
RUN = 128
PART_BYTES = 1 << 20
UNKNOWN = "und"

#: Every byte as the model reads it: lower case, and ASCII marks and digits as spaces.
READ = LOWER.copy()
READ[[b for b in range(128) if not chr(b).isalpha()]] = ord(" ")


def readable(data: np.ndarray) -> np.ndarray:
    """Texts as the model reads them; quotation marks, dashes and other marks are spaces too."""
    read = READ[data]
    after = np.append(data[1:], np.uint8(0))
    latin = np.flatnonzero(data == 0xC2)  # U+0080 to U+00BF
    wide = np.flatnonzero(((data == 0xE2) & (after <= 0x81)) | ((data == 0xE3) & (after == 0x80)))  # U+2000, U+3000
    read[latin] = read[wide] = ord(" ")
    read[latin + 1] = read[wide + 1] = read[wide + 2] = ord(" ")
    return read


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text in the language ``lang``."""

    start: int
    end: int
    lang: str


class Model(NamedTuple):
    """``gains`` has a row for each group of letters and ``allowed`` for each script; the
    columns are those of ``languages``. ``told`` are the scripts that any language uses, and
    ``prior`` is how frequent each language is."""

    languages: list[str]
    prior: np.ndarray
    gains: np.ndarray
    allowed: np.ndarray
    told: np.ndarray


def letter_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of readable texts, the longest ones cut."""
    words = split_words(data, offsets)
    parts = -(-(words.end - words.start) // LONGEST_WORD)
    if parts.max(initial=1) == 1:
        return words
    before = np.concatenate([[0], np.cumsum(parts)])
    start = np.repeat(words.start, parts) + LONGEST_WORD * (np.arange(before[-1]) - np.repeat(before[:-1], parts))
    return Words(start, np.minimum(start + LONGEST_WORD, np.repeat(words.end, parts)), before[words.first])


def letter_groups(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all groups of four bytes that end in or just behind a word, and where each word's begin.

    A word is read as if it stood between spaces, whatever is around it.
    """
    size = words.end - words.start + 1
    first = np.cumsum(size) - size
    within = np.arange(size.sum()) - np.repeat(first, size)
    at = within + np.repeat(words.start, size)
    here = data[np.minimum(at, len(data) - 1)].astype(np.uint32)
    here[first + size - 1] = ord(" ")
    group = here.copy()
    for back in range(1, GRAM):
        behind = np.full(len(here), ord(" "), np.uint32)
        behind[back:] = here[:-back]
        behind[within < back] = ord(" ")
        group |= behind << np.uint32(8 * back)
    return (group * np.uint32(0x9E3779B1)) >> np.uint32(16), first


def word_scripts(data: np.ndarray, words: Words) -> np.ndarray:
    """The script of each word, as a place in ``SCRIPT_NAMES``."""
    low = words.start[0]
    padded = np.concatenate([data[low:words.end[-1]], np.zeros(3, np.uint8)]).astype(np.int32)
    lead, second, third = padded[:-3], padded[1:-2] & 63, padded[2:-1] & 63
    point = np.select([lead < 0x80, lead < 0xC0, lead < 0xE0, lead < 0xF0],
                      [lead, 0, (lead & 31) << 6 | second, (lead & 15) << 12 | second << 6 | third], 0)
    script = SCRIPT_NUMBERS[np.searchsorted(SCRIPT_STARTS, point, side="right") - 1]
    return np.maximum.reduceat(script, words.start - low)


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, Words]]:
    """A few megabytes of texts at a time: first row, bytes, offsets, bytes as read, and words."""
    row = 0
    for texts in row_slices(column):
        data, offsets = text_bytes(texts)
        read = readable(data)
        yield row, data, offsets, read, letter_words(read, offsets)
        row += len(texts)


def in_parts(words: Words) -> Iterator[tuple[slice, Words]]:
    """Words that lie within about a megabyte of text, and their places among all."""
    low = 0
    while low < len(words.start):
        high = max(int(np.searchsorted(words.end, words.start[low] + PART_BYTES, side="right")), low + 1)
        yield slice(low, high), Words(words.start[low:high], words.end[low:high], words.first)
        low = high


def word_gains(read: np.ndarray, words: Words, model: Model) -> np.ndarray:
    """How well each word fits each language, as log-probabilities."""
    gains = np.zeros((len(words.start), len(model.languages)), np.float32)
    for part, some in in_parts(words):
        groups, first = letter_groups(read, some)
        script = word_scripts(read, some)
        gains[part] = np.where(model.allowed[script], np.add.reduceat(model.gains[groups], first, axis=0), IMPOSSIBLE)
        gains[part][~model.told[script]] = 0
    return gains


def best_labels(gains: np.ndarray, first: np.ndarray, prior: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """The best label of each word; text i has the words ``first[i]:first[i + 1]``.

    Every text is cut into short runs. What a run gains from each label before it to each at
    its end is found for all runs side by side. Then the runs are joined in order, and
    each is labelled, again side by side, between the labels that the best way has there.
    """
    n, kinds = gains.shape
    count = np.diff(first)
    runs = -(-count // RUN)
    run_first = np.concatenate([[0], np.cumsum(runs)])
    number = np.arange(run_first[-1]) - np.repeat(run_first[:-1], runs)
    start = np.repeat(first[:-1], runs) + number * RUN
    length = np.minimum(np.repeat(first[1:], runs) - start, RUN)
    order = np.argsort(-length, kind="stable")  # the runs that still go on stand in front
    start, active = start[order], np.searchsorted(-length[order], -np.arange(RUN), side="left")

    def steps(ways: np.ndarray, note=None) -> np.ndarray:
        for step, live in enumerate(active):
            if not live:
                break
            now = ways[:live]
            change = now.max(axis=-1, keepdims=True) - penalty
            if note:
                note(start[:live] + step, now, change)
            ways[:live] = np.maximum(now, change) + (
                gains[start[:live] + step] if ways.ndim == 2 else gains[start[:live] + step][:, None])
        return ways

    begin = np.where(np.eye(kinds, dtype=bool), 0.0, -np.inf)
    through = np.empty((len(start), kinds, kinds))
    through[order] = steps(np.repeat(begin[None], len(start), axis=0))
    # join the runs: the k-th run of every text at once
    value = np.repeat(prior[None].astype(float), len(count), axis=0)
    came = np.zeros((len(start), kinds), np.int64)
    for k in range(runs.max(initial=0)):
        texts = np.flatnonzero(runs > k)
        ways = value[texts][:, :, None] + through[run_first[texts] + k]
        came[run_first[texts] + k] = ways.argmax(axis=1)
        value[texts] = ways.max(axis=1)
    last, before = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    label = value.argmax(axis=1)
    for k in range(runs.max(initial=0) - 1, -1, -1):
        texts = np.flatnonzero(runs > k)
        at = run_first[texts] + k
        last[at] = label[texts]
        label[texts] = before[at] = came[at, label[texts]]

    stays, source = np.zeros((n, kinds), bool), np.zeros(n, np.int64)

    def note(words: np.ndarray, now: np.ndarray, change: np.ndarray) -> None:
        stays[words], source[words] = now >= change, now.argmax(axis=1)

    steps(begin[before[order]], note)
    labels, label = np.zeros(n, np.int64), last[order]
    for step in range(RUN - 1, -1, -1):
        live = active[step]
        words, now = start[:live] + step, label[:live]
        labels[words] = now
        label[:live] = np.where(stays[words, now], now, source[words])
    return labels


def learn(docs: DataFrame, usable: Column) -> Model:
    """Learn from ``text`` and ``lang`` of at most 1,000 documents of each language.

    ``usable`` is a condition on ``doc_id``. Which documents are taken depends on a hash of
    their id. Rows without a text or language teach nothing.
    """
    known = docs.where(usable).select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"),
                                      F.xxhash64("doc_id").alias("draw")).where("lang is not null")
    common = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()
    sizes = {row["lang"]: row["count"] for row in sorted(common)}
    languages, prior = list(sizes), np.array([*sizes.values()], float)
    # this reads no texts, and each task passes on no more rows of a language than are wanted
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    drawn = (known.select("lang", "draw").withColumn("rank", rank).where(F.col("rank") <= TRAINING_DOCUMENTS)
             .where(F.col("lang").isin(languages)).select("lang", "draw").distinct())

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(seen: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(v) for v in np.unique(seen, return_counts=True)], ["feature", "n"])

        for batch in batches:
            of_row = np.array([languages.index(lang) for lang in batch["lang"].to_pylist()], np.int64)
            for row, _, _, read, words in slices(batch["text"]):
                lang = np.repeat(of_row[row:row + len(words.first) - 1], np.diff(words.first)) * FEATURES
                for part, some in in_parts(words):
                    yield counted(np.repeat(lang[part], some.end - some.start + 1) + letter_groups(read, some)[0])
                    yield counted(lang[part] + BUCKETS + word_scripts(read, some))

    # at most a number for each language and feature
    found = (known.join(F.broadcast(drawn), ["lang", "draw"]).select("lang", "text")
             .mapInArrow(tally, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(len(languages) * FEATURES)
    counts[found["feature"].to_numpy()] = found["n"].to_numpy()
    counts = counts.reshape(-1, FEATURES).T
    groups, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    gains = np.log(groups / groups.sum(0))
    if languages:
        gains -= gains.mean(1, keepdims=True)
    allowed = scripts > LEAST_SCRIPT_SHARE * scripts.sum(0)
    told = allowed.any(1)
    told[0] = False
    return Model(languages, np.log(prior / prior.sum()), gains.astype(np.float32), allowed, told)


def label_texts(column: pa.Array, model: Model) -> Iterator[tuple[str, float, list[Span]]]:
    """The main language of each text, its share of the letters, and the spans of all languages."""
    kinds = len(model.languages)
    for _, data, offsets, read, words in slices(column):
        labels = best_labels(word_gains(read, words, model), words.first, model.prior)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        size = np.bincount(text * kinds + labels, words.end - words.start, (len(offsets) - 1) * kinds).reshape(-1, kinds)
        point = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)])
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (labels[1:] != labels[:-1])
        begin = np.flatnonzero(new)
        start = point[words.start[begin]] - point[offsets[text[begin]]]
        end = point[words.end[np.append(begin[1:], len(text)) - 1]] - point[offsets[text[begin]]] if len(text) else start
        cuts = np.searchsorted(begin, words.first)
        share = size.max(1) / np.maximum(size.sum(1), 1)
        for i, main in enumerate(size.argmax(1)):
            part = slice(cuts[i], cuts[i + 1])
            spans = map(Span, start[part].tolist(), end[part].tolist(), (model.languages[n] for n in labels[begin[part]]))
            yield model.languages[main], float(share[i]), list(spans)


def language_of(text: Column, model: Model) -> Column:
    """``lang``, ``score`` and ``spans`` of each text.

    ``lang`` is the language of most of the letters and ``score`` its share of them. ``spans``
    has ``start``, ``end`` (code points, the end exclusive) and ``lang`` of each part. A text
    that is null or has no letter is "und" with a score of 0 and no spans, and so is
    every text if nothing was learned. Texts may be of any length.
    """
    span = pa.struct({"start": pa.int32(), "end": pa.int32(), "lang": pa.string()})

    @F.arrow_udf("lang string, score double, spans array<struct<start: int, end: int, lang: string>>")
    def label(texts: pa.Array) -> pa.Array:
        found = [{"lang": lang, "score": score, "spans": [s._asdict() for s in spans]}
                 for lang, score, spans in label_texts(texts, model)]
        return pa.array(found, pa.struct({"lang": pa.string(), "score": pa.float64(), "spans": pa.list_(span)}))

    kind = "struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>"
    unknown = F.struct(F.lit(UNKNOWN), F.lit(0.0), F.array()).cast(kind)
    text = text.cast("string")
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), label(text)).otherwise(unknown) if model.languages else unknown


def label_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language and spans of every document by a model that saw four of five folds."""
    docs = read_table(spark, root, "documents")
    model = learn(docs, fold(F.col("doc_id"), 5) != 0)
    found = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                        language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")
