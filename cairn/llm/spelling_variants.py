"""Group the words of a corpus that differ by one letter, so that misspellings find their word.

Letters are hashed to eight symbols, so that many words share one reduced form. The whole
one-edit neighbourhood of each form is generated, as hashes, and joined with the forms that
occur. Words one edit apart have forms at most one edit apart, so no pair is missed; the
words behind neighbouring forms are then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cairn.llm.storage import saved
from cairn.llm.words import BASE, BASE_INVERSE, text_bytes

WORD = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = 8
LETTERS = LOWER + "".join(map(chr, range(0xC0, 0x100)))
REDUCED = "".join(str(ord(letter) % SYMBOLS) for letter in LETTERS)
LEAST_LENGTH, LEAST_COUNT = 5, 3
#: A word is taken for a variant of a neighbour that is so many times as frequent.
DOMINANCE = 2
POSITIONS_AT_ONCE = 1 << 18


def word_counts(texts: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``word`` and ``n`` of every word that is long and frequent enough."""
    text = F.translate(F.col("text").cast("string"), UPPER, LOWER)
    return (texts.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))
            .where(F.char_length("word") >= least_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def neighbourhood(symbols: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Hashes of all forms, and of the forms one edit away from them.

    ``symbols`` are 1 to 8, all forms end to end. Yields the number of a form, a hash, and
    whether it is that of the form itself. Of two forms one edit apart, only the longer
    generates the other, or, at equal length, the one with the lower symbol. A form
    generates no other one twice. The work grows with the length of a form, not its square.
    """
    length = np.diff(offsets)
    form = np.repeat(np.arange(len(length)), length)
    power = np.full(int(length.max(initial=0)) + 1, BASE, np.uint64)
    power[0] = 1
    power = np.cumprod(power, dtype=np.uint64)[np.arange(len(symbols)) - offsets[form]]
    upto = np.concatenate([[np.uint64(0)], np.cumsum(symbols * power, dtype=np.uint64)])
    whole = upto[offsets[1:]] - upto[offsets[:-1]]
    yield np.arange(len(length)), whole, True
    for low in range(0, len(symbols), POSITIONS_AT_ONCE):
        at = np.arange(low, min(low + POSITIONS_AT_ONCE, len(symbols)))
        here, of = symbols[at], form[at]
        after = np.minimum(at + 1, len(symbols) - 1)
        # leaving out any symbol of a run of equal ones gives the same form
        last = (at + 1 == offsets[of + 1]) | (symbols[after] != here)
        shorter = upto[at] - upto[offsets[of]] + (upto[offsets[of + 1]] - upto[at + 1]) * BASE_INVERSE
        yield of[last], shorter[last], False
        for step in range(1, SYMBOLS):
            higher = here + np.uint64(step) <= SYMBOLS
            yield of[higher], (whole[of] + np.uint64(step) * power[at])[higher], False


def near_forms(forms: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ``id`` whose ``form`` is the same or one edit away, each pair once."""
    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["form"])
            ids = batch["id"].to_numpy()
            for of, key, own in neighbourhood(data.astype(np.uint64) - np.uint64(ord("0") - 1), offsets):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[of]), pa.array(key.view(np.int64)), pa.array(np.full(len(of), own))],
                    ["id", "key", "own"])

    keys = saved(forms.select("id", "form").mapInArrow(generate, "id long, key long, own boolean"), "form-keys")
    own = keys.where("own").select("key", F.col("id").alias("b"))
    return keys.select("key", F.col("id").alias("a")).join(own, "key").select("a", "b")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words one edit apart, both ways round."""
    reduced = words.select("word", "n", F.translate("word", LETTERS, REDUCED).alias("form"))
    forms = saved(reduced.select("form").distinct().withColumn("id", F.monotonically_increasing_id()), "forms")
    known = saved(reduced.join(forms, "form").select("id", F.struct("word", "n").alias("w")), "reduced-words")
    pairs = (near_forms(forms).join(known.select(F.col("id").alias("a"), F.col("w").alias("v")), "a")
             .join(known.select(F.col("id").alias("b"), "w"), "b")
             .where((F.levenshtein("v.word", "w.word", 1) == 1)
                    & ((F.col("a") != F.col("b")) | (F.col("v.word") < F.col("w.word")))))
    both = F.explode(F.array(F.struct(F.col("v").alias("x"), F.col("w").alias("y")),
                             F.struct(F.col("w").alias("x"), F.col("v").alias("y"))))
    return pairs.select(both.alias("p")).select(
        F.col("p.x.word").alias("word"), F.col("p.y.word").alias("near"), F.col("p.y.n").alias("near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last word that one comes to by following ``form``.

    Each pass doubles the steps made. A form is at least twice as frequent as its word, so
    there are no circles, and six passes reach the end from any count that fits a long.
    """
    found = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = saved(found.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        found = further.select("word", "root")
        if further.where("moved").isEmpty():
            return found


def spelling_variants(texts: DataFrame, least_length: int = LEAST_LENGTH,
                      least_count: int = LEAST_COUNT) -> DataFrame:
    """Every frequent word of the column ``text`` with its neighbours and its likely right form.

    Words are runs of Latin letters, read in lower case where they are ASCII. Those with fewer
    than ``least_length`` letters or ``least_count`` occurrences are left out. Returns ``word``,
    ``form`` (the most frequent word one edit away, the first in the alphabet among equals,
    if it is at least twice as frequent; else null), ``root`` (the end of the chain of forms),
    ``n``, ``n_near`` (words one edit away) and ``form_n``. Null and empty texts have no words,
    repeated rows count again, and texts and words may be of any length.
    """
    words = saved(word_counts(texts, least_length, least_count), "word-counts")
    first = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), first.alias("first"))
    form_n = -F.col("first.less")
    ranked = saved(words.join(near, "word", "left").withColumn("sure", form_n >= DOMINANCE * F.col("n")).select(
        "word", F.when(F.col("sure"), F.col("first.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("sure"), form_n).alias("form_n")), "word-forms")
    return ranked.join(roots(ranked.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
