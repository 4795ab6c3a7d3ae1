"""Trail network components and hops against union-find and breadth-first search."""

from __future__ import annotations

from collections import defaultdict, deque

from cairn.plans import network
from cairn.schema import DEFAULT_NAMES, NAME_COLUMNS


def _graph(spark, root):
    nodes = network.line_nodes(spark.read.parquet(f"{root}/trail_features.parquet"))
    edges = network.segment_edges(nodes).collect()
    adj = defaultdict(set)
    for e in edges:
        adj[e["src"]].add(e["dst"])
        adj[e["dst"]].add(e["src"])
    rows = nodes.select("feature_id", *NAME_COLUMNS).collect()
    return adj, rows


def test_components_match_union_find(spark, sf001):
    adj, rows = _graph(spark, sf001)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, bs in adj.items():
        for b in bs:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for r in rows:
        members[find("0" + r["feature_id"])].append(r["feature_id"])
    want = {f: (min(m), len(m)) for m in members.values() for f in m}
    got = {r["feature_id"]: (r["component_id"], r["component_size"])
           for r in network.trail_network_components(spark, sf001).collect()}
    assert got == want


def test_hops_match_bfs(spark, sf001):
    adj, rows = _graph(spark, sf001)
    seeds = ["0" + r["feature_id"] for r in rows
             if any(r[c] in DEFAULT_NAMES for c in NAME_COLUMNS)]
    dist = {s: 0 for s in seeds}
    q = deque(seeds)
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    want = {k[1:]: d // 2 for k, d in dist.items() if k.startswith("0")}
    got = {r["feature_id"]: r["hops"] for r in network.network_hops_from_seeds(spark, sf001).collect()}
    assert got == want


def test_rounds_start_from_written_links(spark, sf0001, monkeypatch):
    read = []
    for name in ("components", "hops_from"):
        search = getattr(network, name)
        monkeypatch.setattr(network, name, lambda edges, *rest, search=search: read.extend(edges.inputFiles()) or search(edges, *rest))
    network.trail_network_components(spark, sf0001)
    network.network_hops_from_seeds(spark, sf0001)
    assert read and not any("trail_features" in file for file in read)
