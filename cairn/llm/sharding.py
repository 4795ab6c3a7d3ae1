"""Split a corpus into shards of nearly equal size without parting equal texts.

Texts lie in the order of their hash, and the hash's leading bits cut that order into
at most 262,144 cells. A cell is the atomic group: equal texts share one. The smallest
shard capacity that works is found by bisection, each guess checked by filling shards
greedily from the left. The shards are cut within that capacity.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cairn.llm.running import running_total
from cairn.llm.storage import saved
from cairn.session import read_table

CELL_BITS = 18
ROW_OVERHEAD = 16


def fills(upto: np.ndarray, capacity: int) -> list[int]:
    """Fill shards in order up to ``capacity``; return the groups at which they end.

    ``upto`` holds the running sum of the group sizes.
    """
    ends, at = [], 0
    while at < len(upto):
        before = upto[at - 1] if at else 0
        at = int(np.searchsorted(upto, before + capacity, side="right"))
        ends.append(at)
    return ends


def minimax_partition(sizes: list[int], shards: int) -> tuple[int, list[int]]:
    """The least capacity with which ``shards`` contiguous shards hold all groups, and the cuts.

    A cut is the index of the first group of the next shard. Within that capacity each
    cut lies as near as it can to an equal share of what is left. No groups, no cuts.
    """
    if not sizes:
        return 0, []
    upto = np.cumsum(np.array(sizes, np.int64))
    total = int(upto[-1])
    low, high = max(max(sizes), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        if len(fills(upto, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    # the same filling from the right tells how early each cut may lie
    right = fills(np.cumsum(np.array(sizes[::-1], np.int64)), low)
    earliest = [len(sizes) - r for r in right] + [0] * shards
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        before = int(upto[at - 1]) if at else 0
        fair = before + (total - before) / (left + 1)
        cut = int(np.searchsorted(upto, fair)) + 1
        if cut > 1 and fair - upto[cut - 2] < upto[min(cut, len(upto)) - 1] - fair:
            cut -= 1
        latest = int(np.searchsorted(upto, before + low, side="right"))
        at = min(max(cut, earliest[left - 1], at), latest)
        cuts.append(at)
    return low, cuts


def cell_of(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS)


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Assign every row of ``docs`` (``doc_id``, ``text``) to a shard and a slot in it.

    A row's size is its text's UTF-8 bytes plus 16; a null text counts as none. Equal
    texts share a shard, null and empty ones too. Returns ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` and ``slot``, gapless from 0 in each shard. Where a text's
    copies outweigh a fair share, their shard is that much larger.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = saved(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), cell_of(text).alias("cell")), "sizes")
    cells = sorted(map(tuple, rows.groupBy("cell").agg(F.sum("size")).collect()))
    _, cuts = minimax_partition([size for _, size in cells], shards)
    borders = F.array(*[F.lit(cells[c][0]) for c in cuts if c < len(cells)]).cast("array<bigint>")
    placed = rows.withColumn("shard", F.size(F.filter(borders, lambda b: b <= F.col("cell"))))
    return running_total(placed.withColumn("_one", F.lit(1)), "shard", ["doc_id", "text_crc32"],
                         "_one", "slot").drop("_one", "cell")


def shard_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = shard_documents(read_table(spark, root, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
