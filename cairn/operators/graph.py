"""Connected components and hop distances on edge tables.

Segments that share an endpoint are linked through an endpoint node, not
pairwise: a junction where many segments meet adds one edge per segment
instead of a clique.  Components use the large-star / small-star rounds of
Kiveris et al. ("Connected Components in MapReduce and Beyond", SoCC 2014),
which converge in O(log^2 n) rounds whatever the graph's diameter.  Every
round is a grouped minimum and a join, checkpointed to the shared folder
so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from cairn.session import new_folder, shared_dir


def _sym(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _sym(edges)
    m = sym.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("_m"))
    out = sym.join(m, "src").filter(F.col("dst") > F.col("src")).select(
        F.col("dst").alias("src"), F.col("_m").alias("dst"))
    return out.filter(F.col("src") != F.col("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    sym = _sym(edges).filter(F.col("dst") <= F.col("src"))
    m = sym.groupBy("src").agg(F.min("dst").alias("_m"))
    lower = sym.join(m, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    self_ = m.select("src", F.col("_m").alias("dst"))
    out = lower.unionByName(self_)
    return out.filter(F.col("src") != F.col("dst")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component): each node labelled with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` of one type; isolated nodes need a
    self edge.  After convergence every edge points from a node to its
    component's minimum.
    """
    shared_dir(edges.sparkSession)
    nodes = _sym(edges).select(F.col("src").alias("node")).distinct()
    e = edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    e = e.checkpoint(eager=True)
    prev = -1
    while True:
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        sig = e.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("h")).first()
        state = (sig["n"], sig["h"])
        if state == prev:
            break
        prev = state
    labels = e.groupBy("src").agg(F.min("dst").alias("component"))
    return nodes.join(labels, nodes["node"] == labels["src"], "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def hops_from(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """(node, hops): breadth-first distance from the nearest source node.

    One round per hop level; each round joins only the newest frontier with
    the edges.  Links go both ways, so a node next to the frontier that was reached
    before lies in the frontier or the one before it, and no other has to be looked at.
    ``edges`` are read in every round, so they should come from files.
    """
    spark = edges.sparkSession
    folder = new_folder(spark, "hops")
    sym = _sym(edges).filter(F.col("src") != F.col("dst"))
    nodes = sources.select("node").distinct()
    schema, level = nodes.schema, 0
    before = spark.createDataFrame([], schema)
    while True:
        nodes.write.parquet(f"{folder}/hops={level}")
        frontier = spark.read.schema(schema).parquet(f"{folder}/hops={level}")
        if frontier.isEmpty():
            break
        known = frontier.unionByName(before)
        nodes = (frontier.join(sym, frontier["node"] == sym["src"]).select(F.col("dst").alias("node"))
                 .distinct().join(known, "node", "left_anti"))
        before, level = frontier, level + 1
    return spark.read.schema(schema.add("hops", IntegerType())).parquet(folder)
