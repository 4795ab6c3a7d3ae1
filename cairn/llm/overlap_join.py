"""Exact join of documents by the Jaccard similarity of their word shingles.

1. Equal sets of shingles become one class, so copies cost nothing further.
2. Two sets that are similar enough share a shingle among the first few of each, in any
   order common to all. The order puts frequent shingles last. Classes that share such a
   shingle form a group, and equal groups count once.
3. Inside a group the sets are points: how many of a set's shingles hash to each
   coordinate. Two sets share at most the sum of the coordinate-wise minima. A packed
   R-tree over the points applies that bound to whole boxes first, then to points. Larger
   sets get more coordinates, as the bound tells little once all counts are high.
4. Pairs that survive are verified on the full sets.

In a large group each member first meets a few leaders only: the members that share most
with others, such as the text from which a group of near-copies was made. What those links connect needs
no more comparing, and the rest of the group is then compared in full. So a group of
near-copies costs about as much as it has members, and no link between components is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cairn.llm.storage import saved
from cairn.llm.words import LOWER, hash_words, mix, row_slices, shingles, split_words, text_bytes
from cairn.operators.graph import components
from cairn.session import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
LEAST_COORDINATES = 64
SHINGLES_PER_COORDINATE = 2
LEADERS = 4
BLOCK_MEMBERS = 2048
LEAF = 16
#: A pair that shares several groups is reported by one of them where the groups noted for
#: both members tell; this many are noted for each.
NOTED_GROUPS = 8
#: Shingles seen this often in one task may be frequent in the corpus; the most frequent
#: ones, up to a fixed number, are ordered last. The result doesn't depend on the choice.
OFTEN_IN_TASK = 3
MOST_FREQUENT = 100_000
ROWS_AT_ONCE = 2000
BUCKET_SHINGLES = 2_000_000
TOKENS_AT_ONCE = 1 << 19

DOCUMENT = "doc_id long, n_shingles long, class long, point binary, token long, seen long"


def needed(total: np.ndarray) -> np.ndarray:
    """The least overlap at which two sets with ``total`` elements between them are similar."""
    return -(-SIMILAR_PERCENT * total // (100 + SIMILAR_PERCENT))


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as ascending 64-bit hashes."""
    for texts in row_slices(column, most_bytes=1 << 21):
        data, offsets = text_bytes(texts)
        data = LOWER[data]
        words = split_words(data, offsets)
        found, bounds = shingles(hash_words(data, words), words.first, SHINGLE_WORDS)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(found[a:b])


def class_of(tokens: np.ndarray) -> int:
    """One number for a set of shingles; only the empty set has 0."""
    return int((mix(tokens).sum(dtype=np.uint64) | np.uint64(1)).astype(np.int64)) if len(tokens) else 0


def point_of(tokens: np.ndarray) -> np.ndarray:
    """The number of shingles at each coordinate, two at most on average.

    The number of coordinates is a power of two.
    """
    size = max(LEAST_COORDINATES, 1 << (len(tokens) // SHINGLES_PER_COORDINATE).bit_length())
    return np.bincount((tokens & np.uint64(size - 1)).astype(np.int64), minlength=size).astype(np.uint8)


def frequent_tokens(sets: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingles that several of the ascending sets share, and in how many they are.

    One sixteenth of all hashes at a time, so that the sets are never held twice.
    """
    bounds = np.arange(1, 16, dtype=np.uint64) << np.uint64(60)
    cuts = [[0, *np.searchsorted(s, bounds), len(s)] for s in sets]
    for i in range(16 if sets else 0):
        tokens, count = np.unique(np.concatenate([s[c[i]:c[i + 1]] for s, c in zip(sets, cuts)]), return_counts=True)
        yield tokens[count >= OFTEN_IN_TASK], count[count >= OFTEN_IN_TASK]


def describe(docs: DataFrame) -> DataFrame:
    """A row for each document, and rows with shingles that were frequent in a task."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, classes, points, fresh = [], [], [], []
            for tokens in shingle_sets(batch["text"]):
                sizes.append(len(tokens))
                classes.append(class_of(tokens))
                points.append(zlib.compress(point_of(tokens), 1))
                if classes[-1] not in seen:
                    seen.add(classes[-1])
                    fresh.append(tokens)
            nothing = pa.nulls(len(sizes), pa.int64())
            names = ["doc_id", "n_shingles", "class", "point", "token", "seen"]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                pa.array(points, pa.binary()), nothing, nothing], names)
            for tokens, count in frequent_tokens(fresh):
                nothing, no_point = (pa.nulls(len(tokens), kind) for kind in (pa.int64(), pa.binary()))
                yield pa.RecordBatch.from_arrays([
                    nothing, nothing, nothing, no_point, pa.array(tokens.view(np.int64)), pa.array(count)], names)

    return docs.mapInArrow(read, DOCUMENT)


def shared_groups(docs: DataFrame, frequent: np.ndarray, buckets: int) -> DataFrame:
    """Classes that share a shingle among their first ones: ``group`` and ``class``.

    A group is named by its members, so two shingles shared by the same classes give one.
    """
    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        tokens, owner, waiting = [], [], 0
        for batch in batches:
            for found in shingle_sets(batch["text"]):
                name = class_of(found)
                if name == 0 or name in seen:
                    continue
                seen.add(name)
                length = len(found) - -(-SIMILAR_PERCENT * len(found) // 100) + 1
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
                    last = frequent[at] == found
                    found = np.concatenate([found[~last], found[last]])
                tokens.append(found[:length])
                owner.append(np.full(length, name))
                waiting += length
                if waiting >= TOKENS_AT_ONCE:
                    yield by_bucket(np.concatenate(tokens), np.concatenate(owner))
                    tokens, owner, waiting = [], [], 0
        if tokens:
            yield by_bucket(np.concatenate(tokens), np.concatenate(owner))

    def by_bucket(tokens: np.ndarray, owner: np.ndarray) -> pa.RecordBatch:
        bucket = (mix(tokens) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        tokens, owner = tokens[order], owner[order]
        used, at = np.unique(bucket[order], return_index=True)
        cuts = [*zip(at, [*at[1:], len(order)])]
        return pa.RecordBatch.from_arrays([
            pa.array(used), pa.array([tokens[a:b].tobytes() for a, b in cuts], pa.binary()),
            pa.array([owner[a:b].tobytes() for a, b in cuts], pa.binary())],
            ["bucket", "tokens", "classes"])

    def meet(rows: pa.Table) -> pa.Table:
        tokens = np.concatenate([np.frombuffer(t.as_py(), np.uint64) for t in rows["tokens"]])
        owner = np.concatenate([np.frombuffer(c.as_py(), np.int64) for c in rows["classes"]])
        order = np.lexsort((owner, tokens))
        tokens, owner = tokens[order], owner[order]
        new = np.ones(len(tokens), bool)  # tasks may each have sent a class
        new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
        tokens, owner = tokens[new], owner[new]
        start = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1])) if len(tokens) else np.zeros(0, int)
        size = np.diff(np.append(start, len(tokens)))
        start, size = start[size > 1], size[size > 1]
        member = np.concatenate([[0], np.cumsum(mix(owner.view(np.uint64)), dtype=np.uint64)]).astype(np.uint64)
        name = mix(member[start + size] - member[start])
        name, at = np.unique(name, return_index=True)
        start, size = start[at], size[at]
        rows = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        return pa.table({"group": np.repeat(name.view(np.int64), size), "class": owner[rows]})

    return (docs.mapInArrow(first_shingles, "bucket long, tokens binary, classes binary")
            .groupBy("bucket").applyInArrow(meet, "group long, class long").distinct())


def may_link(size: np.ndarray, points: list[np.ndarray], first: np.ndarray,
             second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of members (``first`` by ``second``) whose points allow a link.

    Sets of similar size have equally many coordinates, or one has twice as many. Then
    adding up its halves gives the point with fewer.
    """
    width = np.array([len(p) for p in points])
    found = [(first[:0], second[:0])]
    for wide in np.unique(width[second]):
        others = second[width[second] == wide]
        for mine, narrow in ((first[width[first] == w], min(w, wide)) for w in (wide // 2, wide, wide * 2)):
            if len(mine):
                found.append(search_tree(
                    size, np.stack([points[i].reshape(-1, narrow).sum(0) for i in mine]), mine,
                    np.stack([points[i].reshape(-1, narrow).sum(0) for i in others]), others))
    return tuple(np.concatenate(x) for x in zip(*found))


def search_tree(size: np.ndarray, mine: np.ndarray, first: np.ndarray, others: np.ndarray,
                second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs whose points ``mine`` and ``others`` allow a link.

    ``second`` is packed into an R-tree of one level of boxes: members in the order of
    their set sizes, a box for every 16 of them.
    """
    order = np.argsort(size[second], kind="stable")
    second, others = second[order], others[order].astype(np.int32)
    starts = np.arange(0, len(second), LEAF)
    high = np.maximum.reduceat(others, starts)
    least = size[second][starts]
    a, b = [], []
    for i, point in zip(first, mine.astype(np.int32)):
        boxes = np.minimum(point, high).sum(1) >= needed(size[i] + least)
        for start in starts[boxes]:
            rows = slice(start, start + LEAF)
            fits = np.minimum(point, others[rows]).sum(1) >= needed(size[i] + size[second[rows]])
            b.append(second[rows][fits])
            a.append(np.full(len(b[-1]), i))
    return (np.concatenate(a), np.concatenate(b)) if a else (first[:0], second[:0])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from rows sorted by ``keys``, with the rows at which groups start."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        starts = group_starts(table, keys)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]).combine_chunks(), starts[:-1]
            table = table.slice(starts[-1])
        rest = table
    if rest is not None and len(rest):
        yield rest.combine_chunks(), group_starts(rest, keys)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(len(table), bool)
    new[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def reported_elsewhere(noted: np.ndarray, group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows ``a`` and ``b`` are also both in a noted group with a lower name.

    The lowest group that a pair shares is never told to leave it out.
    """
    found = np.zeros(len(a), bool)
    for low in range(0, len(a), ROWS_AT_ONCE):
        i, j = a[low:low + ROWS_AT_ONCE], b[low:low + ROWS_AT_ONCE]
        lower = noted[i] < group[i][:, None]
        found[low:low + ROWS_AT_ONCE] = (
            (noted[i][:, :, None] == noted[j][:, None, :]).any(2) & lower).any(1)
    return found


def candidate_pairs(members: DataFrame, points: DataFrame, leaders_only: bool) -> DataFrame:
    """Pairs of classes that may be linked: ``a`` < ``b``.

    ``members`` has ``group``, ``class`` and ``label``; members with the same label need no
    comparing. ``points`` has ``class``, ``n_shingles``, ``point`` and ``shared``; it joins the
    members last, as points are what weighs. Large groups are cut into blocks, and every two
    blocks meet in a task of their own.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["group", "left", "right"]):
            name, label, size = (table[c].to_numpy() for c in ("class", "label", "n_shingles"))
            block, left, right, shared = (table[c].to_numpy() for c in ("block", "left", "right", "shared"))
            points = [np.frombuffer(zlib.decompress(p.as_py()), np.uint8) for p in table["point"]]
            if not leaders_only:
                group = table["group"].to_numpy()
                noted = np.stack([table[f"noted_{i}"].to_numpy() for i in range(NOTED_GROUPS)], axis=1)
            found = []
            for start, end in zip(starts, [*starts[1:], len(table)]):
                rows = np.arange(start, end)
                first = rows[block[rows] == left[rows]]
                second = rows[block[rows] == right[rows]]
                if leaders_only:
                    searches = [(first[np.lexsort((name[first], -shared[first]))][:LEADERS], second)]
                else:  # members with the commonest label need only meet the others
                    labels, count = np.unique(label[rows], return_counts=True)
                    rare = label != labels[count.argmax()]
                    searches = [(first[rare[first]], second)]
                    if left[start] != right[start]:
                        searches.append((first[~rare[first]], second[rare[second]]))
                for some, others in searches:
                    if len(some) and len(others):
                        a, b = may_link(size[start:end], points[start:end], some - start, others - start)
                        a, b = a + start, b + start
                        apart = (label[a] != label[b]) & (name[a] != name[b])
                        a, b = a[apart], b[apart]
                        if not leaders_only:
                            once = ~reported_elsewhere(noted, group, a, b)
                            a, b = a[once], b[once]
                        found.append(np.stack([name[a], name[b]]))
            if found:
                pairs = np.sort(np.concatenate(found, axis=1), axis=0)
                pairs = np.unique(pairs, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    sizes = members.groupBy("group").agg(
        F.count("*").alias("m"), (F.min("label") != F.max("label")).alias("apart"))
    if not leaders_only:  # smaller groups were compared in full when their leaders were
        sizes = sizes.where(F.col("apart") & (F.col("m") > LEADERS))
    blocks = F.ceil(F.col("m") / BLOCK_MEMBERS).cast("int")
    rows = members.join(sizes, "group").withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    noted = []
    if leaders_only:
        rows = rows.withColumn("left", F.col("block")).withColumn("right", F.col("block"))
    else:
        # a class is in no more groups than its text has shingles
        lowest = rows.groupBy("class").agg(F.array_sort(F.collect_list("group")).alias("groups"))
        noted = [f"noted_{i}" for i in range(NOTED_GROUPS)]
        points = points.join(lowest, "class").select(*points.columns, *[
            F.coalesce(F.get("groups", F.lit(i)), F.element_at("groups", -1)).alias(n) for i, n in enumerate(noted)])
        rows = (rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other")))
    return (rows.join(points, "class")
            .select("group", "left", "right", "block", "class", "label", "shared", "n_shingles", "point", *noted)
            .repartition("group", "left", "right").sortWithinPartitions("group", "left", "right")
            .mapInArrow(search, "a long, b long").distinct())


def sets_of(docs: DataFrame, described: DataFrame, classes: DataFrame) -> DataFrame:
    """``class`` and ``tokens`` of the given classes, read from one document each."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(name, tokens.tobytes()) for name, tokens in
                     zip(batch["class"].to_pylist(), shingle_sets(batch["text"]))
                     if class_of(tokens) == name]  # an id may belong to several texts
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.int64()),
                                              pa.array([t for _, t in found], pa.binary())], ["class", "tokens"])

    chosen = described.join(classes, "class", "left_semi").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    return (docs.join(chosen, "doc_id").select("class", "text")
            .mapInArrow(read, "class long, tokens binary"))


def verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar enough.

    The sets of all partners of ``a`` stream past the set of ``a``; where there are many,
    in several tasks.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tokens = None, None
        for batch in batches:
            a, b = [], []
            for first, second, data in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["tokens"]):
                data = np.frombuffer(data.as_py(), np.uint64)
                if second is None:
                    own, tokens = first, data
                    continue
                if own != first:
                    raise ValueError("a pair came before its first set")
                at = np.minimum(np.searchsorted(tokens, data), len(tokens) - 1)
                if (tokens[at] == data).sum() >= needed(np.int64(len(tokens) + len(data))):
                    a.append(first)
                    b.append(second)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("parts"))
    owners = (parts.join(sets, parts["a"] == sets["class"])
              .select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                      F.lit(None).cast("long").alias("b"), "tokens"))
    partners = (pairs.join(parts, "a").join(sets, F.col("b") == F.col("class"))
                .select("a", F.pmod(F.xxhash64("b"), F.col("parts")).cast("int").alias("part"), "b", "tokens"))
    return (owners.unionAll(partners).repartition("a", "part")
            .sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())
            .mapInArrow(compare, "a long, b long"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Join ``docs`` (``doc_id``, ``text``) with themselves and label the connected ones.

    Two documents are linked when their sets of distinct five-word shingles, in lower case,
    have a Jaccard similarity of at least 0.75. Shorter texts are one shingle. Texts without
    words, null ones too, are linked with nothing. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the least id that links lead to. Repeated rows repeat. Rows without an
    id are linked with nothing.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = saved(describe(docs), "shingle-sets")
    frequent = [r["token"] for r in described.where("token is not null").groupBy("token")
                .agg(F.sum("seen").alias("seen")).orderBy(F.desc("seen"), "token").limit(MOST_FREQUENT)
                .select("token").collect()]
    described = described.where("token is null").select("doc_id", "n_shingles", "class", "point")
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    docs = docs.where("doc_id is not null")
    groups = shared_groups(docs, np.sort(np.array(frequent, np.int64).view(np.uint64)),
                           max(16, total // BUCKET_SHINGLES))
    points = described.where("class != 0 and doc_id is not null").dropDuplicates(["class"]).drop("doc_id")
    groups = saved(groups, "shingle-groups")
    shared = (groups.join(groups.groupBy("group").agg(F.count("*").alias("m")), "group")
              .groupBy("class").agg(F.sum("m").alias("shared")))
    points = saved(points.join(shared, "class"), "shingle-points")
    members = groups.withColumn("label", F.col("class"))

    pairs = saved(candidate_pairs(members, points, leaders_only=True), "shingle-pairs")
    ends = pairs.select(F.col("a").alias("class")).unionAll(pairs.select("b"))
    links = saved(verify(pairs, saved(sets_of(docs, described, ends.distinct()), "shingle-full")), "links")
    labels = saved(components(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))), "labels")
    known = labels.select(F.col("node").alias("class"), F.col("component").alias("found"))
    relabelled = members.join(known, "class", "left").withColumn("label", F.coalesce("found", "label"))
    more = saved(candidate_pairs(relabelled, points, leaders_only=False).join(pairs, ["a", "b"], "left_anti"), "more-pairs")
    if not more.isEmpty():
        ends = more.select(F.col("a").alias("class")).unionAll(more.select("b"))
        late = verify(more, saved(sets_of(docs, described, ends.distinct()), "shingle-full"))
        links = saved(links.unionAll(late), "links")
        labels = saved(components(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))), "labels")

    classes = (described.where("class != 0 and doc_id is not null").groupBy("class").agg(F.min("doc_id").alias("least"))
               .join(labels, F.col("class") == F.col("node"), "left")
               .select("class", "least", F.coalesce("component", "class").alias("component")))
    named = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = classes.join(named, "component").select("class", "component_id")
    found = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (described.join(classes, "class", "left")
            .select("doc_id", "n_shingles", found.alias("component_id")))


def join_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Components of near-copies among all documents."""
    return similar_documents(read_table(spark, root, "documents"))
