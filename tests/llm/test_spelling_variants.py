"""Spelling variants against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from cairn.llm import spelling_variants as sv


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


def grouped(texts):
    lower = str.maketrans(sv.UPPER, sv.LOWER)
    found = Counter(w.translate(lower) for t in texts for w in re.findall(sv.WORD, t or ""))
    n = {w: c for w, c in found.items() if len(w) >= 5 and c >= 3}
    near = {w: sorted((v for v in n if one_edit(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= 2 * n[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    letters = "aeinstéÉñz"
    stems = ["".join(rng.choices(letters, k=rng.randint(5, 9))) for _ in range(60)]
    words = stems + ["aaaaa", "aaaaaa", "aabaa", "x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499]
    for stem in stems:
        for _ in range(4):
            at = rng.randrange(len(stem))
            words.append(stem[:at] + rng.choice(["", *letters]) + stem[at + rng.randint(0, 1):])
    texts = [None, "", "12 -- 3", "tiny tiny tiny"]
    for word in words:
        texts += [f"{word.title() if i % 2 else word}, 7{word}"[:99999] for i in range(rng.choice([1, 2, 3, 5, 9, 30]))]
    rows = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(7)
    found = [tuple(r) for r in sv.spelling_variants(rows).collect()]
    want = grouped(texts)
    assert len(found) == len(set(found)) and set(found) == want
    assert sum(w[1] is not None and w[1] != w[2] for w in want) > 3


def test_a_neighbourhood_has_each_form_once():
    text = "1123311"
    keys = [k for of, key, _ in sv.neighbourhood(np.frombuffer(text.encode(), np.uint8).astype(np.uint64) - np.uint64(48),
                                                 np.array([0, len(text)])) for k in key]
    shorter = {text[:i] + text[i + 1:] for i in range(len(text))}
    higher = sum(sv.SYMBOLS - int(c) for c in text)
    assert len(keys) == len(set(keys)) == 1 + len(shorter) + higher


def test_no_texts(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
