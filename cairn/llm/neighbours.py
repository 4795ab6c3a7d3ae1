"""Approximate nearest neighbours along shifted space-filling curves.

Each vector is projected to a few random directions, and a Hilbert curve through that space
puts all vectors in one order. Near vectors tend to stand near each other there. Several
curves, each turned and shifted differently, make up for the pairs that one curve parts.
Spark ranks the vectors of each curve by range. A query is compared with the window around
its place on every curve, and the finds are merged and ranked by their true distance.

How wide the windows must be depends on the data. A bounded sample of queries is searched
in full once, and the window is what holds 97 % of their true neighbours. Where vectors have
no structure that a curve could follow, it comes to a large share of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cairn.llm.storage import saved
from cairn.session import read_table

CURVES = 4
DIRECTIONS = 12
BITS = 5
SAMPLE_VECTORS = 4096
SAMPLE_QUERIES = 128
FOUND_SHARE = 0.97
BLOCK = 2048
QUERIES_AT_ONCE = 2048


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of points with whole coordinates of ``bits`` bits.

    Works from the highest bit down: Gray code order within each cell, with the axes
    exchanged and turned as the curve enters it.
    """
    axes = [column.astype(np.int64) for column in points.T]
    for level in reversed(range(1, bits)):
        low = (1 << level) - 1
        for i, axis in enumerate(axes):
            high = (axis >> level & 1).astype(bool)
            swap = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(high, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(points), np.int64)
    for level in range(1, bits):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> level & 1)
    return key


def to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Rows of 64-bit numbers from a column of binary vectors."""
    return np.frombuffer(b"".join(v.as_py() for v in vectors), np.float64).reshape(-1, dimensions)


def distances(query: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(others - query).sum(1))


def nearest(queries: np.ndarray, others: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the places of its ``most`` nearest rows of ``others``, and their distances.

    Among equally near rows, the first ones are taken.
    """
    norms = np.square(others).sum(1)
    for low in range(0, len(queries), 256):
        rough = norms - 2 * queries[low:low + 256] @ others.T
        last = min(most + 4, len(others)) - 1
        # all that may tie with the last one, in spite of rounding
        slack = 1e-9 * (norms.max() + np.square(queries[low:low + 256]).sum(1))
        near = rough <= (np.partition(rough, last, axis=1)[:, last] + slack)[:, None]
        for query, chosen in zip(queries[low:low + 256], near):
            at = np.flatnonzero(chosen)
            exact = distances(query, others[at])
            order = np.argsort(exact, kind="stable")[:most]
            yield at[order], exact[order]


def distinct_vectors(vectors: DataFrame, wanted: Column, most: int) -> DataFrame:
    """One row for each distinct vector: ``vector`` (binary), ``id``, ``ids``, ``wanted``.

    ``ids`` holds the least ``most + 1`` ids that have the vector; more can't be among
    anyone's nearest. ``wanted`` tells if any row with the vector is a query.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same: dict[bytes, list[int]] = {}
            asked = set()
            for i, v, w in zip(batch["vec_id"].to_pylist(), batch["embedding"], batch["wanted"].to_pylist()):
                key = (v.values.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0).tobytes()
                same.setdefault(key, []).append(i)
                if w:
                    asked.add(key)
            yield pa.RecordBatch.from_arrays([
                pa.array(list(same), pa.binary()),
                pa.array([sorted(set(ids))[:most + 1] for ids in same.values()], pa.list_(pa.int64())),
                pa.array([key in asked for key in same])], ["vector", "ids", "wanted"])

    least = F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, most + 1)
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("embedding"), wanted.alias("wanted"))
            .mapInArrow(pack, "vector binary, ids array<long>, wanted boolean")
            .groupBy("vector").agg(least.alias("ids"), F.max("wanted").alias("wanted"))
            .withColumn("id", F.col("ids")[0]))


def place_on_curves(distinct: DataFrame, dimensions: int, seed: int = 11) -> DataFrame:
    """Add a row per curve with ``place``, the vector's rank among all of them."""
    rng = np.random.default_rng(seed)
    directions = min(DIRECTIONS, dimensions)
    turns = [np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0][:, :directions] for _ in range(CURVES)]
    shifts = rng.uniform(0, 0.5, (CURVES, directions))
    sample = to_matrix(distinct.orderBy(F.xxhash64("id")).limit(SAMPLE_VECTORS).select("vector")
                       .toArrow()["vector"], dimensions)
    centre, spread = sample.mean(0), [np.maximum(3 * (sample @ t).std(0), 1e-12) for t in turns]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = to_matrix(batch["vector"], dimensions) - centre if len(batch) else np.zeros((0, dimensions))
            for curve, (turn, shift, scale) in enumerate(zip(turns, shifts, spread)):
                inside = np.clip(x @ turn / scale / 4 + 0.25, 0, 0.5) + shift
                keys = hilbert_keys(np.minimum(inside * (1 << BITS), (1 << BITS) - 1), BITS)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(curve, pa.int32()), len(batch)), pa.array(keys),
                     *(batch[c] for c in ("id", "vector", "ids", "wanted"))],
                    ["curve", "key", "id", "vector", "ids", "wanted"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.repeat(pa.scalar(part, pa.int32()), len(batch)),
                 pa.array(np.arange(at, at + len(batch)))], [*batch.schema.names, "part", "at"])
            at += len(batch)

    row = "curve int, key long, id long, vector binary, ids array<long>, wanted boolean"
    ordered = saved(distinct.mapInArrow(follow, row).repartitionByRange("curve", "key", "id")
                    .sortWithinPartitions("curve", "key", "id")
                    .mapInArrow(count, f"{row}, part int, at long"), "curves")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    return ordered.join(F.broadcast(starts), "part").withColumn("place", F.col("before") + F.col("at")).drop(
        "part", "at", "before", "key")  # a number for each task


def window_width(distinct: DataFrame, placed: DataFrame, dimensions: int, most: int) -> int:
    """How far from a query its true neighbours stand on their best curve, for 97 % of them."""
    sample = distinct.where("wanted").orderBy(F.xxhash64("id")).limit(SAMPLE_QUERIES).select("id", "vector").toArrow()
    if not len(sample):
        return 0
    queries, names = to_matrix(sample["vector"], dimensions), sample["id"].to_numpy()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ids = batch["id"].to_numpy()
                found = [(q, ids[i], d) for q, (at, far) in zip(names, nearest(
                    queries, to_matrix(batch["vector"], dimensions), most + 1)) for i, d in zip(at, far) if ids[i] != q]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)] if found else
                                                 [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())],
                                                 ["query", "id", "far"])

    first = F.row_number().over(Window.partitionBy("query").orderBy("far", "id"))
    true = [(r["query"], r["id"]) for r in distinct.select("id", "vector")
            .mapInArrow(search, "query long, id long, far double").withColumn("n", first).where(F.col("n") <= most).collect()]
    if not true:
        return 0
    named = distinct.sparkSession.createDataFrame([(int(i),) for i in {x for pair in true for x in pair}], "id long")
    place = {(r["curve"], r["id"]): r["place"] for r in
             placed.join(F.broadcast(named), "id").select("curve", "id", "place").collect()}
    away = [min(abs(place[c, a] - place[c, b]) for c in range(CURVES)) for a, b in true]
    return int(np.quantile(away, FOUND_SHARE, method="higher"))


def find_neighbours(vectors: DataFrame, wanted: Column, most: int = 10) -> DataFrame:
    """The ``most`` nearest other rows for every row of ``vectors`` that is ``wanted``.

    ``vectors`` has ``vec_id`` and ``embedding``. Rows whose vector is null or zero, or holds
    a null or a value that isn't finite, take no part, nor do those without an id or of
    another length than most. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    the Euclidean distance; equal distances go by the lesser id.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    sizes = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimensions = sizes["n"] if sizes else 1
    usable = usable.where(F.size("embedding") == dimensions)
    distinct = saved(distinct_vectors(usable, wanted, most), "vectors")
    if distinct.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    placed = saved(place_on_curves(distinct, dimensions), "places")
    width = window_width(distinct, placed, dimensions, most)

    near_type = pa.list_(pa.struct({"score": pa.float64(), "vec_id": pa.int64()}))

    def search_block(own: pa.Table, asked: pa.Table) -> pa.Table:
        near = []
        if len(own) and len(asked):
            own = own.take(np.argsort([ids[0] for ids in own["ids"].to_pylist()], kind="stable"))
            ids = own["ids"].to_pylist()
            near = [[{"score": d, "vec_id": i} for k, d in zip(at, far) for i in ids[k]] for at, far in nearest(
                to_matrix(asked["vector"], dimensions), to_matrix(own["vector"], dimensions), most + 1)]
        return pa.table({"id": asked["id"].slice(0, len(near)), "near": pa.array(near, near_type)})

    # a block may be in the windows of many queries, which then come in several lots
    lots = 1 + (2 * width + BLOCK) // QUERIES_AT_ONCE // 8
    lot = F.pmod(F.xxhash64("id"), F.lit(lots)).cast("int")
    own = (placed.select("curve", F.floor(F.col("place") / BLOCK).alias("block"), "vector", "ids")
           .withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(lots - 1)))))
    reach = F.sequence(F.floor(F.greatest(F.col("place") - width, F.lit(0)) / BLOCK),
                       F.floor((F.col("place") + width) / BLOCK))
    asked = placed.where("wanted").select(
        "curve", F.explode(reach).alias("block"), "id", "vector", lot.alias("lot"))
    found = own.groupBy("curve", "block", "lot").cogroup(asked.groupBy("curve", "block", "lot")).applyInArrow(
        search_block, "id long, near array<struct<score: double, vec_id: long>>")
    merged = F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("near")))), 1, most + 1)
    near = found.groupBy("id").agg(merged.alias("near"))

    members = distinct_members(usable.where(wanted), distinct)
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, most)
    return (members.join(near, "id").select("query_id", F.posexplode(others).alias("at", "x"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score"))


def distinct_members(queries: DataFrame, distinct: DataFrame) -> DataFrame:
    """``query_id`` of each query and ``id``, the name of its vector."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [(v.values.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0).tobytes()
                    for v in batch["embedding"]]
            yield pa.RecordBatch.from_arrays([batch["query_id"], pa.array(keys, pa.binary())], ["query_id", "vector"])

    return (queries.select(F.col("vec_id").cast("long").alias("query_id"),
                           F.col("embedding").cast("array<double>").alias("embedding")).distinct()
            .mapInArrow(pack, "query_id long, vector binary")
            .join(distinct.where("wanted").select("vector", "id"), "vector").select("query_id", "id"))


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Ten neighbours among all vectors for each one whose id is divisible by 100."""
    return find_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
