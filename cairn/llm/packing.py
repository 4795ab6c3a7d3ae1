"""Best-fit decreasing packing of tokenized documents into sequences of fixed length.

Pieces of equal length are interchangeable. So the packing itself needs only how many
pieces there are of each length, which is at most one number per length, however large
the corpus. It lays whole runs of equal pieces at once and gives exactly the result of
placing the pieces one by one, longest first, each into the fullest sequence that has
room. Spark numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cairn.llm.storage import saved
from cairn.llm.tokens import default_tokenizer, encode_slices
from cairn.session import read_table

SEQUENCE_TOKENS = 1024
END_ID = 2


class Run(NamedTuple):
    """Pieces of one length from ``rank`` on, laid ``each`` to a sequence from ``offset``."""

    length: int
    rank: int
    each: int
    sequence: int
    offset: int


class OpenSequences:
    """Open sequences by free space, with a segment tree to find the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def mark(self, free: int) -> None:
        at = free + self.leaves
        self.any[at] = bool(self.runs[free])
        while at > 1:
            at //= 2
            self.any[at] = self.any[2 * at] or self.any[2 * at + 1]

    def put(self, free: int, first: int, count: int) -> None:
        if count and free:
            self.runs[free].append((first, count))
            self.mark(free)

    def take(self, free: int) -> tuple[int, int]:
        run = self.runs[free].pop()
        self.mark(free)
        return run

    def tightest(self, need: int) -> int | None:
        """The least free space of at least ``need`` that some open sequence has."""
        at = need + self.leaves
        while not self.any[at]:
            while at % 2:  # a right child, or the root: go up
                at //= 2
                if at <= 1:
                    return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.any[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> tuple[list[Run], int]:
    """Pack ``counts[length]`` pieces of each length; return their runs and the sequences used."""
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError("a piece must hold at least one token and fit a sequence")
    runs, used, sequences = [], 0, OpenSequences(capacity)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = sequences.tightest(length)
            if free is None:
                free = capacity
                first, count = used, -(-left // (capacity // length))
                used += count
            else:
                first, count = sequences.take(free)
            each = free // length
            full = min(count, left // each)
            rest = min(left - full * each, each) if full < count else 0
            runs.append(Run(length, rank, each, first, capacity - free))
            sequences.put(free, first + full + bool(rest), count - full - bool(rest))
            sequences.put(free - each * length, first, full)
            if rest:
                sequences.put(free - rest * length, first + full, 1)
            rank += full * each + rest
            left -= full * each + rest
    return runs, used


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                     end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and cut what exceeds ``capacity``.

    Every text ends in ``end_id``; a null text is an empty one. Only documents longer
    than a sequence are cut, into full pieces after a first one that takes the rest.
    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``ids`` (binary,
    null unless kept) and, as the piece's number among equally long ones, ``part``
    and ``rank_in_part``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for row, ids, bounds in encode_slices(batch["text"], tokenizer_path, end_id):
                sizes = np.diff(bounds)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = sizes - (pieces - 1) * capacity
                start = np.where(piece > 0, first[doc] + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, first[doc])
                order = np.argsort(length, kind="stable")
                _, at, count = np.unique(length[order], return_index=True, return_counts=True)
                rank = np.empty(len(doc), np.int64)
                rank[order] = np.arange(len(doc)) - np.repeat(at, count)
                rank += seen[length]
                seen += np.bincount(length, minlength=capacity + 1)
                begin = bounds[doc] + start
                cuts = [ids[a:b].tobytes() for a, b in zip(begin, begin + length)]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(row, len(sizes)).take(pa.array(doc)),
                    pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                    pa.array([zlib.crc32(c) for c in cuts], pa.int64()),
                    pa.array(cuts if keep_ids else [None] * len(cuts), pa.binary()),
                    pa.repeat(pa.scalar(part, pa.int32()), len(doc)), pa.array(rank),
                ], ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "part", "rank_in_part"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, "
             "part int, rank_in_part long")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece of ``tokenized_pieces`` its ``sequence_id`` and ``offset``.

    ``pieces`` must be a written table, because the numbers of its rows depend on how
    the tasks ran. The driver gets one count per length. No pieces, no sequences.
    """
    # written, so that Spark knows its size and moves the pieces for it only where it is large
    counts = saved(pieces.groupBy("part", "length").count()
                   .withColumn("before", F.coalesce(F.sum("count").over(
                       Window.partitionBy("length").orderBy("part")
                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))), "piece-counts")
    totals = {r["length"]: r["n"] for r in
              counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs, _ = best_fit_decreasing(totals, capacity)
    table = np.array(sorted(runs), np.int64).reshape(-1, len(Run._fields))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = table[:, 0]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            row = np.empty(len(rank), np.int64)
            for n in np.unique(length):
                a, b = np.searchsorted(lengths, (n, n + 1))
                mine = length == n
                row[mine] = a + np.searchsorted(table[a:b, 1], rank[mine], side="right") - 1
            _, first, each, sequence, offset = table[row].T
            inside = rank - first
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(sequence + inside // each),
                 pa.array(offset + inside % each * length)], [*columns, "sequence_id", "offset"])

    ranked = (pieces.join(counts.drop("count"), ["part", "length"])
              .select(*columns, (F.col("before") + F.col("rank_in_part")).alias("rank")))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, "
                                    "ids_crc32 long, ids binary, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``ids`` (unsigned 32-bit) and their ``doc_ids``.

    ``pieces`` and ``offsets`` tell which piece of each document it is and where it begins.
    Needs pieces that kept their ids. A sequence holds at most ``capacity`` ids.
    """
    inside = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    return packed.groupBy("sequence_id").agg(inside.alias("_pieces")).select(
        "sequence_id", F.aggregate("_pieces.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"),
        F.col("_pieces.doc_id").alias("doc_ids"), F.col("_pieces.piece").alias("pieces"),
        F.col("_pieces.offset").alias("offsets"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into as few sequences of 1,024 tokens as best fit finds."""
    pieces = saved(tokenized_pieces(read_table(spark, root, "documents"), default_tokenizer()),
                   "pieces")
    return pack_pieces(pieces).drop("ids")
