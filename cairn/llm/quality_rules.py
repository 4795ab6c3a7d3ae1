"""Rule-based quality filter whose thresholds follow each language and source.

Every document gets a few measures. Quantile sketches of the measures, one per language
and source, can be merged, so no task sees a whole group. A document is dropped when a
measure lies far outside what is usual for its group. All work is done by DataFrame
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cairn.llm.storage import saved
from cairn.session import read_table

WORD_GAPS = r"[ \t\n\x0B\f\r]+"
A_WORD = r"[^ \t\n\x0B\f\r]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

#: Measure and the least distance above the upper quartile that counts as unusual.
#: A document is unusual beyond this distance and three times the quartiles' distance.
MEASURES = {"symbol_share": 0.1, "duplicate_line_share": 0.5, "repeated_share": 0.2,
            "mean_word_chars": 4.0}
SPREADS = 3.0
#: A group of so many documents goes half by its own quantiles and half by those of its
#: language; a larger one more by its own.
LANGUAGE_DOCUMENTS = 200


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and hand it to ``use``."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight words that occurs twice or more."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(placed, lambda s: F.filter(F.transform(s, lambda x, j: F.when(
            (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"]), x["i"])),
            lambda i: i.isNotNull()))
        return bind(F.sort_array(twice), lambda at: F.aggregate(
            F.transform(at, lambda i, j: F.least(F.coalesce(F.get(at, j + 1) - i, F.lit(WINDOW)),
                                                 F.lit(WINDOW))),
            F.lit(0), lambda a, b: a + b))

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                          lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(bind(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def measure(docs: DataFrame) -> DataFrame:
    """Counts and measures of every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    A null text has no words. A line counts as duplicate if it holds a word and equals
    an earlier line.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, WORD_GAPS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(A_WORD))
    counts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
        bind(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"))
    return counts.select("doc_id", "lang", "source", "w.*", "n_symbols", "l.*").select(
        "*", F.coalesce(F.try_divide("n_symbols", "word_chars"), F.lit(0.0)).alias("symbol_share"),
        F.coalesce(F.try_divide("n_dup_lines", "n_lines"), F.lit(0.0)).alias("duplicate_line_share"),
        F.coalesce(F.try_divide("n_repeat_words", "n_words"), F.lit(0.0)).alias("repeated_share"),
        F.coalesce(F.try_divide("word_chars", "n_words"), F.lit(0.0)).alias("mean_word_chars"))


def thresholds(measured: DataFrame) -> DataFrame:
    """The greatest usual value of each measure, per ``lang`` and ``source``.

    Quartiles of a group are blended with those of its language, by the group's size.
    """
    groups = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    languages = groups.groupBy(F.col("lang").alias("of")).agg(
        *[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES])

    def usual(name: str) -> Column:
        own = F.col("n") / (F.col("n") + LANGUAGE_DOCUMENTS)
        low, high = (own * F.kll_sketch_get_quantile_double(F.col(name), F.lit(q))
                     + (1 - own) * F.kll_sketch_get_quantile_double(F.col(f"all_{name}"), F.lit(q))
                     for q in (0.25, 0.75))
        return high + F.greatest(SPREADS * (high - low), F.lit(MEASURES[name]))

    return (groups.join(languages, F.col("lang").eqNullSafe(F.col("of")))
            .select("lang", "source", *[usual(m).alias(f"most_{m}") for m in MEASURES]))


def judge(docs: DataFrame) -> DataFrame:
    """Measure every row and decide which to keep.

    ``base_failed`` marks documents of under 20 words or with over 30 % of their words in
    repeated windows. ``kept`` rows pass that and every threshold of their group. Null
    languages and sources are groups of their own.
    """
    measured = saved(measure(docs), "measures")
    limits = thresholds(measured).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    usual = F.lit(True)
    for name in MEASURES:
        usual &= F.col(name) <= F.col(f"most_{name}")
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                          & F.col("source").eqNullSafe(F.col("of_source")))
            .drop("of_lang", "of_source")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & usual))


def judge_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
