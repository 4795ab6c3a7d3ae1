"""Trail networks: segments that touch end to end."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions import geometry as G
from cairn.operators.graph import components, hops_from
from cairn.operators.seeds import name_match
from cairn.operators.sizing import spread
from cairn.plans.catalogue import latest_versions
from cairn.schema import DEFAULT_NAMES, NAME_COLUMNS
from cairn.session import read_table, saved

FEATURE, ENDPOINT = "0", "1"


def line_nodes(trails: DataFrame) -> DataFrame:
    """Current line features with usable geometry, and their rings (metres)."""
    cur = latest_versions(trails).select("feature_id", *NAME_COLUMNS, "geometry")
    df = G.decode(spread(cur))
    return df.filter((F.col(G.STATUS) == "ok") & F.col(G.TYPE).isin(*G.LINE_TYPES))


def segment_edges(nodes: DataFrame) -> DataFrame:
    """(src feature node, dst endpoint node) for both ends of every part.

    Endpoints are source coordinates rounded to whole metres, half away from
    zero; a part with one vertex still links its feature to that point.
    """
    ends = nodes.select("feature_id", F.explode(F.transform(G.RINGS, lambda r: F.array(
        F.get(r["pts"], 0), F.get(r["pts"], F.size(r["pts"]) - 1)))).alias("pair"))
    pts = ends.select("feature_id", F.explode("pair").alias("p")).filter(F.col("p").isNotNull())
    key = F.concat_ws(",", F.round(F.get("p", 0), 0).cast("bigint"),
                      F.round(F.get("p", 1), 0).cast("bigint"))
    return pts.select(F.concat(F.lit(FEATURE), "feature_id").alias("src"),
                      F.concat(F.lit(ENDPOINT), key).alias("dst")).distinct()


def segment_links(edges: DataFrame) -> DataFrame:
    """Each feature linked to the smallest one at each of its endpoints, which may be itself.

    This connects the same features as the endpoints do, with fewer nodes.
    """
    least = edges.groupBy("dst").agg(F.min("src").alias("least"))
    return edges.join(least, "dst").select("src", F.col("least").alias("dst")).distinct()


def trail_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Each line feature's network: smallest member id and member count."""
    nodes = line_nodes(read_table(spark, root, "trail_features"))
    comp = components(segment_links(saved(segment_edges(nodes), "segment-ends")))
    feats = comp.filter(F.col("node").startswith(FEATURE)).select(
        F.expr("substring(node, 2)").alias("feature_id"),
        F.expr("substring(component, 2)").alias("component_id"))
    sizes = feats.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return feats.join(sizes, "component_id").select("feature_id", "component_id",
                                                    "component_size")


def network_hops(spark: SparkSession, root: str,
                 names: Sequence[str] = DEFAULT_NAMES) -> DataFrame:
    nodes = line_nodes(read_table(spark, root, "trail_features"))
    edges = saved(segment_edges(nodes), "segment-ends")
    seeds = nodes.filter(name_match(names)).select(
        F.concat(F.lit(FEATURE), "feature_id").alias("node"))
    reached = hops_from(edges, seeds)
    return reached.filter(F.col("node").startswith(FEATURE)).select(
        F.expr("substring(node, 2)").alias("feature_id"),
        (F.col("hops") / 2).cast("int").alias("hops"))


def network_hops_from_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Segment-to-segment steps from the liked trails to every reachable segment."""
    return network_hops(spark, root)
