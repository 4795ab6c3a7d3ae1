"""Interleave sources to target weights with a proportionate fair schedule.

Each source is read in blocks of equal size. With ``a`` of ``P`` parts, a source's k-th
block may go out from slot ``floor(k P / a)`` on and must go out by slot
``ceil((k + 1) P / a)``. Serving the released block with the earliest deadline keeps
every source less than one block from its target at every moment. The schedule repeats
after ``P`` slots, so one period, a few thousand numbers, orders a corpus of any size.
A source whose weight isn't a whole number of parts gets a slot more and a little less
than a block in each, so that rounding never adds up, however long the mix is.
Sources with a weight of less than one part share the slots of a pool. Each of them runs
through these at its own pace, so it goes out as often as its weight says, however small.
All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cairn.llm.running import running_total
from cairn.llm.storage import saved
from cairn.session import read_table

BLOCK_BYTES = 1 << 16
PARTS = 1000
SMOOTHING = 0.8
#: Given weights with a greater sum are scaled to ``PARTS``.
MOST_PARTS = 10_000
#: Every other entry is the key of a source, which starts with an s or is null.
POOL = "pool"


def schedule(parts: Column, period: Column) -> Column:
    """The source served in each slot of one period, as an array of places in ``parts``."""
    def serve(state: Column, slot: Column) -> Column:
        taken = state["taken"]
        jobs = F.transform(taken, lambda k, i: F.when(
            F.floor(k * period / F.get(parts, i)) <= slot,
            F.struct(F.ceil((k + 1) * period / F.get(parts, i)), i.alias("i"))))
        return F.transform(F.array(F.array_min(jobs)["i"]), lambda chosen: F.struct(
            F.transform(taken, lambda k, i: k + (i == chosen).cast("long")).alias("taken"),
            F.concat(state["order"], F.array(chosen)).alias("order")))[0]

    start = F.struct(F.transform(parts, lambda _: F.lit(0).cast("long")).alias("taken"),
                     F.array().cast("array<int>").alias("order"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), period - 1), start, serve,
                       lambda state: state["order"])


def source_parts(sizes: DataFrame, weights: dict[str, int] | None) -> DataFrame:
    """Add each source's ``parts`` of a period, fractions included, by its target weight.

    Without ``weights``, a source's weight is its size to the power 0.8, which lifts
    small sources a little. Sources that ``weights`` leaves out have the weight 1.
    """
    if weights is None:
        weight = F.pow(F.greatest("total", F.lit(1)), F.lit(SMOOTHING))
    else:
        given = [x for name, n in weights.items() for x in (F.lit(f"s{name}"), F.lit(int(n)))]
        known = F.create_map(*given)[F.col("key")] if given else F.lit(None)
        weight = F.greatest(F.coalesce(known, F.lit(1)), F.lit(1))
    # decimals add up to the same sum in any order
    weighed = sizes.withColumn("weight", weight.cast("decimal(28,6)"))
    whole = F.col("whole").cast("double")
    scale = F.lit(PARTS) / whole if weights is None else F.when(whole > MOST_PARTS, PARTS / whole).otherwise(1.0)
    return (weighed.crossJoin(F.broadcast(weighed.agg(F.sum("weight").alias("whole"))))
            .withColumn("parts", F.col("weight").cast("double") * scale).drop("weight", "whole"))


def mix_sources(docs: DataFrame, weights: dict[str, int] | None = None,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Order all documents so that the sources keep to their target weights throughout.

    Uses ``doc_id``, ``text`` and ``source``; null is a source of its own, and a null
    text is an empty one. The mix ends when every document has gone out at least once.
    Sources that are used up before then start again, which ``epoch`` counts from 0.
    Returns ``doc_id``, ``source``, ``text_hash``, ``epoch``, ``slot`` and ``start``;
    the order is by ``slot``, then ``start``, the bytes of the source that lie before.
    Repeated rows share one row here. A document belongs to the block in which it
    starts, so a source is off its target by less than a block and a document. Slots can
    hold less than a block, and those of the pool nothing.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = saved(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.concat(F.lit("s"), "source"), F.lit("null")).alias("key"),
        F.xxhash64(text).alias("text_hash"), F.octet_length(text).cast("long").alias("bytes"))
        .groupBy("key", "doc_id", "source", "text_hash").agg(F.sum("bytes").alias("bytes")), "mix-rows")
    sizes = rows.groupBy("key").agg(F.sum("bytes").alias("total"))
    sources = saved(source_parts(saved(sizes, "mix-sizes"), weights).withColumn(
        "entry", F.when(F.col("parts") >= 1, F.col("key")).otherwise(POOL)), "mix-sources")

    # at most as many entries as a period has parts, and the pool
    one = (sources.groupBy("entry").agg(F.sum("parts").alias("exact"))
           .withColumn("parts", F.greatest(F.ceil("exact"), F.lit(1)).cast("long"))
           .agg(F.sort_array(F.collect_list(F.struct("entry", "parts"))).alias("entries"),
                F.sum("parts").alias("period"))
           .where("period > 0")
           .withColumn("order", schedule(F.col("entries.parts"), F.col("period"))))
    entries = saved(one.select("order", "period", F.posexplode("entries").alias("i", "s")).select(
        "s.entry", F.col("s.parts").alias("served"), "period",
        F.filter(F.transform("order", lambda x, t: F.when(x == F.col("i"), t)),
                 lambda t: t.isNotNull()).alias("slots")), "mix-entries")

    def slot_of(byte: Column) -> Column:
        """The slot that serves this byte of a source, counted over all its passes."""
        block = F.floor(byte / F.col("pace"))
        return (F.floor(block / F.col("served")) * F.col("period")
                + F.get("slots", (block % F.col("served")).cast("int"))).cast("long")

    # a source has ``pace`` bytes in each slot of its entry and starts again after ``span``
    pooled = F.col("entry") == POOL
    total = F.greatest("total", F.lit(1)).cast("long")
    paced = sources.join(F.broadcast(entries.select("entry", "served")), "entry").select(
        "key", "entry",
        (block_bytes * F.col("parts") / F.col("served")).alias("pace"), total.alias("span"),
        # pooled sources begin at different places, or all their first documents would go out at once
        F.when(pooled, F.floor(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) / (1 << 20) * total))
        .cast("long").alias("ahead"))
    paced = saved(paced, "mix-paces")
    end = paced.join(F.broadcast(entries), "entry").agg((F.max(slot_of(F.col("span") - 1)) + 1).alias("end"))
    plan = saved(entries.crossJoin(F.broadcast(end)), "mix-plan")

    byte = F.when(F.col("ahead").isNull(), F.least("start", F.col("span") - 1)).otherwise(
        (F.col("start") + F.col("ahead")) % F.col("span"))
    # the plan has a row for each entry and a number for each slot of a period: a few hundred KB at most
    placed = (running_total(rows, "key", ["doc_id", "text_hash"], "bytes", "start")
              .join(paced, "key").join(F.broadcast(plan), "entry").withColumn("byte", byte))
    reach = F.ceil(F.col("end") / F.col("period")) * F.col("served") * F.col("pace")
    epochs = F.greatest(F.floor((reach - F.col("byte")) / F.col("span")), F.lit(0))
    return (placed.withColumn("epoch", F.explode(F.sequence(F.lit(0), epochs.cast("int"))))
            .withColumn("slot", slot_of(F.col("byte") + F.col("epoch") * F.col("span")))
            .where(F.col("slot") < F.col("end"))
            .select("doc_id", "source", "text_hash", "epoch", "slot", "start"))


def mix_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The order in which all documents go into a mix of the sources, repeats included."""
    return mix_sources(read_table(spark, root, "documents"))
