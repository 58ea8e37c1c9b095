"""Lineage reach and components against breadth-first search and union-find in Python.

The small graph's table names are made up for the tests.
"""

import os
import random
from collections import defaultdict, deque
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from custodian.operators.graph import lineage_components, lineage_reach

COLS = "source_table_full_name string, target_table_full_name string"


def brute_reach(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    out = {}
    for s in list(adj):
        dist, queue = {}, deque((n, 1) for n in adj[s])
        while queue:
            n, d = queue.popleft()
            if n in dist:
                continue
            dist[n] = d
            queue.extend((m, d + 1) for m in adj.get(n, ()) if m not in dist)
        out.update({(s, n): d for n, d in dist.items()})
    return out


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in {n for e in edges for n in e}:
        groups[find(n)].append(n)
    return {n: (min(g, key=str.encode), len(g)) for g in groups.values() for n in g}


SMALL = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "d"), ("a", "b"),
         ("x", "y"), ("Y", "x"), ("e", None), (None, "f"), ("g", "h"), ("h", "i"), ("i", "j"),
         ("z", "z")]


def test_small_graph_with_cycles_and_self_loops(spark):
    df = spark.createDataFrame(SMALL, COLS)
    edges = {(a, b) for a, b in SMALL if a is not None and b is not None}
    got = {(r[0], r[1]): r[2] for r in lineage_reach(spark, df).collect()}
    assert got == brute_reach(edges)
    assert got[("a", "a")] == 3 and got[("d", "d")] == 1 and ("b", "x") not in got
    comps = {r[0]: (r[1], r[2]) for r in lineage_components(spark, df).collect()}
    assert comps == brute_components(edges)
    assert comps["x"] == ("Y", 3)
    assert comps["z"] == ("z", 1) and got[("z", "z")] == 1


def test_the_search_does_not_carry_names_along(spark):
    """Twenty tables feed one that feeds twenty: 440 pairs of 41 names."""
    pick, size = random.Random(3), 2000
    before, hub, after = ([f"{pick.getrandbits(4 * size):0{size}x}" for _ in range(n)] for n in (20, 1, 20))
    edges = {(a, b) for one, two in ((before, hub), (hub, after)) for a in one for b in two}
    lineage_reach(spark, spark.createDataFrame([("a", "b")], COLS))  # sets the checkpoint folder
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    stored = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    held = stored()
    found = lineage_reach(spark, spark.createDataFrame(list(edges), COLS))
    assert stored() - held < 200 * size
    assert {(r[0], r[1]): r[2] for r in found.collect()} == brute_reach(edges)


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_log_graph(spark, data_root, sub):
    path = os.path.join(data_root, sub, "lineage_log.parquet")
    rows = pq.read_table(path, columns=["source_table_full_name", "target_table_full_name"]).to_pylist()
    edges = {(r["source_table_full_name"], r["target_table_full_name"]) for r in rows
             if r["source_table_full_name"] is not None and r["target_table_full_name"] is not None}
    df = spark.read.parquet(path)
    got = {(r[0], r[1]): r[2] for r in lineage_reach(spark, df).collect()}
    assert got == brute_reach(edges)
    comps = {r[0]: (r[1], r[2]) for r in lineage_components(spark, df).collect()}
    assert comps == brute_components(edges)


def test_stale_upstreams_counts_reachable_tables(spark, data_root):
    from custodian.plans.dashboard import stale_upstreams_job, table_freshness_job
    base = os.path.join(data_root, "sf0.01")
    rows = pq.read_table(os.path.join(base, "lineage_log.parquet"),
                         columns=["source_table_full_name", "target_table_full_name"]).to_pylist()
    edges = {(r["source_table_full_name"], r["target_table_full_name"]) for r in rows
             if r["source_table_full_name"] is not None and r["target_table_full_name"] is not None}
    reach = brute_reach(edges)
    fanout = defaultdict(list)
    for (a, _), hops in reach.items():
        fanout[a].append(hops)
    expected = []
    for r in table_freshness_job(spark, base).collect():
        name = f"{r.table_catalog}.{r.table_schema}.{r.table_name}"
        if r.freshness_status == "Critical" and name in fanout:
            expected.append((name, r.business_owner, len(fanout[name]), max(fanout[name])))
    got = [(f"{r.table_catalog}.{r.table_schema}.{r.table_name}", r.business_owner,
            r.downstream_tables, r.farthest_hops) for r in stale_upstreams_job(spark, base).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert got
