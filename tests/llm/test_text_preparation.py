"""The text preparation jobs against brute force, exact round trips and held-out labels.

All texts and personal data here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cairn.llm import (mixing, neighbours, overlap_join, packing, personal_data, quality_model,
                       quality_rules, records, sharding, toxicity)
from cairn.llm.tokens import default_tokenizer

ODD_TEXTS = [None, "", " ", "word", "a b c d e f", "a b c d e f", "  two  spaces \t tab\n\nlines ",
             "<|endoftext|> é 日本語。 x", "a<|endo", "ftext|> b  <|endoftext|><|endoftext|>\n\nc <|endoftext| >", "again and " * 900, "\x1c    b", "9" * 50 + "@x.y"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, block string"


@pytest.fixture(scope="module")
def odd(spark):
    """Odd rows: nulls, repeats, a long text, and extra columns with names the jobs use inside."""
    rows = [(i, t, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 2}", None, 1, "x")
            for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "a b c d e f", None, None, 1, 1, "y")], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def token_ids(text):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_token_records_round_trip(spark, odd, tmp_path):
    records.write_token_records(odd, str(tmp_path), default_tokenizer())
    rows = records.read_token_records(records.read_index(spark, str(tmp_path)), str(tmp_path)).collect()
    want = Counter((r["doc_id"], tuple(token_ids(r["text"]))) for r in odd.collect())
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows) == want
    rows.sort(key=lambda r: r["start"])
    sizes = [len(r["ids"]) // 4 for r in rows]
    assert [r["start"] for r in rows] == [sum(sizes[:i]) for i in range(len(sizes))]
    assert [r["doc_id"] for r in rows] == sorted((r["doc_id"] for r in rows), key=lambda i: (i is not None, i))


def test_damaged_records_are_refused():
    record = records.frame(b"some payload")
    assert records.unframe(record) == b"some payload"
    for i in range(len(record)):
        with pytest.raises(ValueError):
            records.unframe(record[:i] + bytes([record[i] ^ 1]) + record[i + 1:])


def place_one_by_one(lengths, capacity):
    free = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, f in enumerate(free) if f >= n]
        if fits:
            free[min(fits, key=lambda i: free[i])] -= n
        else:
            free.append(capacity - n)
    return sorted(free)


def test_runs_equal_packing_one_by_one():
    rng = random.Random(5)
    for _ in range(200):
        capacity = rng.randint(1, 40)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 80))]
        runs, used = packing.best_fit_decreasing(Counter(lengths), capacity)
        filled = Counter()
        runs = sorted(runs)
        for n, many in Counter(lengths).items():
            for rank in range(many):
                run = max((r for r in runs if r.length == n and r.rank <= rank), key=lambda r: r.rank)
                filled[run.sequence + (rank - run.rank) // run.each] += n
        assert sorted(capacity - filled[i] for i in range(used)) == place_one_by_one(lengths, capacity)


def test_packed_sequences_hold_all_tokens(odd, tmp_path):
    pieces = packing.tokenized_pieces(odd, default_tokenizer(), capacity=16, keep_ids=True)
    pieces.write.parquet(str(tmp_path / "pieces"))
    packed = packing.pack_pieces(odd.sparkSession.read.parquet(str(tmp_path / "pieces")), 16)
    sequences = packing.sequences(packed).collect()
    assert max(len(s["ids"]) for s in sequences) <= 64
    assert sum(len(s["ids"]) for s in sequences) == 4 * sum(len(token_ids(r["text"])) for r in odd.collect())
    for row in packed.collect():
        assert zlib.crc32(row["ids"]) == row["ids_crc32"] and row["offset"] + row["length"] <= 16


def test_least_shard_capacity_is_found():
    def possible(sizes, shards, capacity):
        used, room = 0, 0
        for s in sizes:
            if s > room:
                used, room = used + 1, capacity
            room -= s
        return used <= shards
    rng = random.Random(3)
    for _ in range(200):
        sizes, shards = [rng.randint(1, 30) for _ in range(rng.randint(1, 30))], rng.randint(1, 8)
        capacity, cuts = sharding.minimax_partition(sizes, shards)
        assert capacity == next(c for c in range(max(sizes), sum(sizes) + 1) if possible(sizes, shards, c))
        edges = [0, *cuts, len(sizes)]
        assert edges == sorted(edges) and len(edges) == shards + 1
        assert max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:])) <= capacity


def test_equal_texts_share_a_shard(odd, empty):
    rows = sharding.shard_documents(odd, 3).collect()
    assert len({r["shard"] for r in rows if r["doc_id"] in (4, 5)}) == 1
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(empty, 3).collect() == []


def test_sources_stay_within_a_block_of_their_weights(spark):
    weights = {"a": 5, "b": 3, "c": 1}
    rows = [(i, "x" * 10, "abc"[i % 3]) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, weights, block_bytes=10).orderBy("slot").collect()
    assert {r["doc_id"] for r in mixed} == set(range(90))
    served = Counter()
    for done, row in enumerate(mixed, 1):
        served[row["source"]] += 1
        assert row["slot"] == done - 1
        assert all(abs(served[s] - done * w / 9) < 1 for s, w in weights.items())


def test_weights_hold_over_many_periods(spark):
    """Sources whose weights aren't whole parts: without exact slots the error would grow with the mix."""
    sizes = [9000, 5000, 2500, 1300, 700]
    ids = spark.range(sum(sizes)).selectExpr("id AS doc_id", "'x' AS text", "CASE " + " ".join(
        f"WHEN id < {sum(sizes[:i + 1])} THEN '{i}'" for i in range(len(sizes))) + " END AS source")
    mixed = mixing.mix_sources(ids, block_bytes=4).groupBy("slot", "source").count().orderBy("slot").collect()
    assert mixed[-1]["slot"] > 4 * mixing.PARTS
    whole, served = sum(n ** mixing.SMOOTHING for n in sizes), Counter()
    for row in mixed:
        served[row["source"]] += row["count"]
        done = sum(served.values())
        assert all(abs(served[str(i)] - done * n ** mixing.SMOOTHING / whole) < 5 for i, n in enumerate(sizes))


def test_a_tiny_source_goes_out_as_often_as_its_weight_says(spark):
    rows = spark.range(20001).selectExpr("id AS doc_id", "repeat('x', 10) AS text",
                                         "if(id = 20000, 'tiny', 'large') AS source")
    served = Counter(r["source"] for r in mixing.mix_sources(rows, block_bytes=10).collect())
    assert served["large"] >= 20000
    assert abs(served["tiny"] - 20000 ** 0.2) <= 1


def test_any_number_of_sources_is_mixed(spark):
    rows = spark.range(12000).selectExpr("id AS doc_id", "repeat('x', 10) AS text", "string(id) AS source")
    for weights in (None, {"5": 3}):
        mixed = mixing.mix_sources(rows, weights, block_bytes=100).collect()
        assert {r["doc_id"] for r in mixed} == set(range(12000))
        assert len(mixed) < 2 * 12000


def test_odd_rows_are_mixed_too(odd, empty):
    assert {r["doc_id"] for r in mixing.mix_sources(odd).collect()} == {None, *range(len(ODD_TEXTS))}
    assert mixing.mix_sources(empty).collect() == []


BASE = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def base_spans(text):
    for kind, pattern in enumerate(BASE):
        for found in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", found[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in found[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and personal_data.passes_luhn(digits)
                    or kind == 3 and 10 <= len(digits) <= 15):
                yield (found.start(), kind, found.end())


def test_anchors_find_what_patterns_find():
    rng = random.Random(1)
    parts = ["1", "23", "255", ".", ".", "@", "a", "b-", ".c", " ", "-", "+", "(", "4111 1111 1111 1111",
             "+1 202 555 0143", "x@y.example", "%", "\n", "é"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        found = [tuple(s) for s in personal_data.find_spans(text) if s.kind < 4]
        assert found == sorted(base_spans(text)), text


def test_masking_and_added_kinds(odd, empty):
    text = "Mail x@y.example or see https://a.example/b?c. Account no. AB12-3456 ends."
    # made-up secrets
    assert personal_data.mask('API_KEY: "k3-99aa77"; token = "24be00ffa1b2c3d4" and a token of it',
                              personal_data.find_spans('API_KEY: "k3-99aa77"; token = "24be00ffa1b2c3d4" and a token of it')
                              ) == 'API_KEY: "[SECRET]"; token = "[SECRET]" and a token of it'
    assert personal_data.find_spans("1.2.3." + "0" * 5000) == [personal_data.Span(0, 1, 5006)]
    assert personal_data.find_spans("1.2.3." + "9" * 5000) == []
    spans = personal_data.find_spans(text)
    assert personal_data.mask(text, spans) == "Mail [EMAIL] or see [URL]. Account no. [ACCOUNT] ends."
    assert personal_data.find_personal_data(odd).count() == odd.count()
    assert personal_data.find_personal_data(empty).collect() == []


def test_rule_counts(odd, empty):
    rows = {(r["doc_id"], r["n_words"], r["n_repeat_words"], r["n_dup_lines"]) for r in quality_rules.judge(odd).collect()}
    for r in odd.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        many = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if many[w] > 1 for j in range(i, i + 8)}
        assert (r["doc_id"], len(words), len(repeated), 0) in rows
    assert quality_rules.judge(empty).collect() == []


def brute_components(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("leaders", [1, 4])
def test_components_of_near_copies(spark, monkeypatch, leaders):
    monkeypatch.setattr(overlap_join, "LEADERS", leaders)
    rng = random.Random(leaders)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(6):
        text = rng.choices(words, k=120)
        for _ in range(25):
            copy = list(text)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(120)] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in overlap_join.similar_documents(docs).collect()}
    assert got == brute_components(rows)


def test_odd_rows_are_joined_too(odd, empty):
    got = {r["doc_id"]: r["component_id"] for r in overlap_join.similar_documents(odd).collect()}
    assert got == {None: None, **{i: i for i in range(len(ODD_TEXTS))}, 5: 4}
    assert overlap_join.similar_documents(empty).collect() == []


def test_neighbours_against_full_search(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 8)).astype(np.float32)
    vectors[100:150] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8), (603, [None] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.find_neighbours(table, neighbours.F.col("vec_id") % 100 == 0).collect()
    right = 0
    for q in range(0, 600, 100):
        far = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(600), far)) if i != q][:10]
        mine = [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q]
        right += len(set(mine) & set(want))
    assert right >= 54 and len(found) == 60
    assert neighbours.find_neighbours(table.where("false"), neighbours.F.col("vec_id") % 100 == 0).collect() == []


def test_equally_near_vectors_go_by_id(spark):
    rows = [(0, [1.0] * 8)] + [(i, [1.0 + 2.0 * (i >> b & 1 == 0) - 1.0 for b in range(6)] + [1.0, 1.0])
                               for i in range(64, 0, -1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = neighbours.find_neighbours(table, neighbours.F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == list(range(1, 11))
    assert len({r["score"] for r in found}) == 1


@pytest.mark.parametrize("job, label, least", [(quality_model.score_quality, "quality", 0.97),
                                               (toxicity.score_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    root = f"{data_root}/sf0.1"
    labels = {r["doc_id"]: r[label] for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = [r for r in job(spark, root).collect() if r["held_out"] and r["doc_id"] in labels]
    assert sum(r["predicted"] == labels[r["doc_id"]] for r in rows) / len(rows) >= least


def test_toxic_words_of_a_rare_language_count(spark):
    """Made-up texts: 6 of 300 toxic documents are in a second language with its own toxic word."""
    rng = random.Random(4)
    plain = {"a": [f"plain{i}" for i in range(50)], "b": [f"otro{i}" for i in range(50)]}
    rows = []
    for i in range(1240):
        lang = "b" if i < 12 or i >= 1200 else "a"
        toxic = i % 2 if i < 600 else 0
        words = rng.choices(plain[lang], k=30) + [{"a": "grubble", "b": "zorvik"}[lang]] * toxic
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs, toxicity.F.lit(True))
    fresh = spark.createDataFrame([(0, "otro1 otro2 zorvik otro3"), (1, "otro1 otro2 otro4 otro3"),
                                   (2, "plain1 grubble plain2")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.find_toxicity(fresh, model).collect()}
    assert scores[0] >= 0.5 and scores[2] >= 0.5 and scores[1] < 0.5


def test_clean_sentences_do_not_add_up():
    clean, toxic = np.full(9000, 0.002), np.array([0.4, 0.4])
    p = np.concatenate([clean, clean, toxic, clean[:1]])
    scores = toxicity.document_scores(p, np.array([0, 9000, 18002, 18003]))
    assert scores == pytest.approx([0.002, 0.64, 0.002])


def test_held_out_recall_of_toxic_documents_per_language(spark, data_root):
    root = f"{data_root}/sf0.1"
    toxic = spark.read.parquet(f"{root}/labels.parquet").where("toxic = 1").select("doc_id")
    langs = spark.read.parquet(f"{root}/documents.parquet").join(toxic, "doc_id").select("doc_id", "lang")
    lang = {r["doc_id"]: r["lang"] for r in langs.collect()}
    found, known = Counter(), Counter()
    for r in toxicity.score_toxicity(spark, root).where("held_out").collect():
        if r["doc_id"] in lang:
            known[lang[r["doc_id"]]] += 1
            found[lang[r["doc_id"]]] += r["predicted"]
    assert sum(found.values()) >= 0.85 * sum(known.values())
    assert all(found[x] >= 0.6 * known[x] for x in known), (found, known)


def test_classifiers_score_odd_rows(spark, odd, empty):
    labels = spark.createDataFrame([(0, 1, 0), (4, 0, 1), (8, 1, 1)], "doc_id long, quality int, toxic int")
    usable = quality_model.F.lit(True)
    machine = quality_model.fit_quality(odd, labels, usable)
    scores = odd.select(quality_model.quality_score(quality_model.F.col("text"), machine).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in scores)
    model = toxicity.fit_toxicity(odd, labels, usable)
    assert all(0 <= r["score"] <= 1 for r in toxicity.find_toxicity(odd, model).collect())
    for docs in (odd, empty):
        quality_model.fit_quality(docs, labels.where("false"), usable)
        toxicity.fit_toxicity(docs, labels.where("false"), usable)
    assert toxicity.find_toxicity(empty, model).collect() == []


def test_near_copies_are_dropped_by_id_and_text(spark):
    import corpus_pipeline
    copied, clean = "one two three four five six seven", "red green blue white black brown pink"
    rows = [(1, copied), (2, copied), (2, clean), (3, "other words stand here in this text"),
            (3, "other words stand here in this text"), (None, copied)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert Counter(kept) == Counter([rows[0], rows[2], rows[3], rows[5]])


def test_pipeline_stages_on_odd_rows(spark, odd, tmp_path):
    import corpus_pipeline
    labels = spark.createDataFrame([(0, 1, 0), (4, 1, 0), (8, 0, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd, str(tmp_path)).columns == odd.columns
    packed = corpus_pipeline.STAGES[-1][1](spark, odd, str(tmp_path)).collect()
    assert sum(len(r["doc_ids"]) for r in packed) >= odd.count()
    got = Counter()
    for r in packed:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) <= packing.SEQUENCE_TOKENS
        got.update(ids)
    assert got == Counter(i for r in odd.collect() for i in token_ids(r["text"]))
