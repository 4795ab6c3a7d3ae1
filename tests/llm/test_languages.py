"""Language labels against a plain Viterbi search, mixed texts and held-out documents.

The sentences are made up.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.llm import languages as lang

ENGLISH = "The weather on the ridge was fine and we walked all the way to the lake before noon. "
FRENCH = "Le chemin qui monte vers le col est long mais la vue sur les montagnes est magnifique. "
GREEK = "Το μονοπάτι προς την κορυφή είναι δύσκολο αλλά η θέα είναι υπέροχη. "
COLUMNS = "doc_id long, text string, lang string, score double, spans int"


def plain_viterbi(gains, prior, penalty):
    value, back = list(prior), []
    for row in gains:
        best = max(range(len(value)), key=lambda i: (value[i], -i))
        came = [j if value[j] >= value[best] - penalty else best for j in range(len(value))]
        value = [max(value[j], value[best] - penalty) + row[j] for j in range(len(value))]
        back.append(came)
    score, label, labels = max(value), int(np.argmax(value)), []
    for came in reversed(back):
        labels.append(label)
        label = came[label]
    return score, labels[::-1]


def test_labels_in_runs_equal_a_plain_search():
    rng = np.random.default_rng(4)
    sizes = [0, 1, 127, 128, 129, 700, 0, 5]
    first = np.concatenate([[0], np.cumsum(sizes)])
    gains, prior = rng.normal(0, 2, (first[-1], 3)), np.log([0.5, 0.3, 0.2])
    labels = lang.best_labels(gains, first, prior, 4.0)
    for a, b in zip(first, first[1:]):
        assert labels[a:b].tolist() == plain_viterbi(gains[a:b], prior, 4.0)[1]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, text * 3, name, 0.0, 1) for i, (text, name) in enumerate([(ENGLISH, "en"), (FRENCH, "fr"), (GREEK, "el")] * 5)]
    rows += [(99, None, "en", 0.0, 1), (98, "Nobody knows", None, 0.0, 1), (None, FRENCH, "en", 0.0, 1)]
    return lang.learn(spark.createDataFrame(rows, COLUMNS), F.col("doc_id") >= 0)


def test_parts_of_a_mixed_text(spark, model):
    texts = [f"{ENGLISH}«{FRENCH}»{GREEK}", None, "", "12 % — …", "é", "ΘΈΑ", ENGLISH * 20_000, "x" * 50_000, "Привет", ENGLISH]
    docs = spark.createDataFrame([(i, t, None, 1.0, 2) for i, t in enumerate(texts)], COLUMNS).repartition(2)
    found = {r["doc_id"]: r["f"] for r in docs.select("doc_id", lang.language_of(F.col("text"), model).alias("f")).collect()}
    spans = found[0]["spans"]
    assert [s["lang"] for s in spans] == ["en", "fr", "el"]
    assert texts[0][spans[1]["start"]:spans[1]["end"]].strip("«».") == FRENCH.strip(" .")
    assert texts[0][spans[2]["start"]:spans[2]["end"]].strip("».") == GREEK.strip(" .")
    for i in (1, 2, 3):
        assert tuple(found[i]) == ("und", 0.0, [])
    assert found[5]["lang"] == "el" and found[6]["lang"] == "en" and found[6]["score"] == 1
    assert found[4]["lang"] in model.languages and found[8]["lang"] in model.languages
    assert found[7]["spans"][-1]["end"] == 50_000


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "Some text", None, 0.0, 1)], COLUMNS)
    model = lang.learn(docs, F.lit(True))
    assert docs.select(lang.language_of(F.col("text"), model)["lang"]).first()[0] == "und"


def test_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = lang.label_languages(spark, sf001).where("held_out").join(docs, "doc_id").where("lang is not null")
    right, rows = found.select(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 100 and right >= 0.97 * rows
