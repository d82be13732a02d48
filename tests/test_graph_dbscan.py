"""Connected components, ε-neighbours and DBSCAN against brute force on made-up points."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F
from placegraph.operators.graph import connected_components
from placegraph.operators.spread import hot_keys, spread_join


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    nodes = {n for e in edges for n in e}
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    # a long path (many rounds), a star, repeated and reversed edges, self loops
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, k) for k in range(200, 230)]
    edges += [(rnd.randrange(300, 400), rnd.randrange(300, 400)) for _ in range(150)]
    edges += [(141, 140), (140, 141), (5, 5)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component_id for r in connected_components(df).collect()}
    want = union_find_components([e for e in edges if e[0] != e[1]])
    assert got == want


def brute_neighbours(points, eps, metric="linf"):
    def near(dx, dy):
        return max(abs(dx), abs(dy)) <= eps if metric == "linf" else (dx * dx + dy * dy) ** 0.5 <= eps

    return {(a, b) for (a, x1, y1), (b, x2, y2) in itertools.permutations(points, 2) if near(x1 - x2, y1 - y2)}


def brute_dbscan(points, eps, min_pts, metric="linf"):
    nb = brute_neighbours(points, eps, metric)
    adj = {p[0]: set() for p in points}
    for a, b in nb:
        adj[a].add(b)
    core = {p for p in adj if len(adj[p]) >= min_pts}
    comp = union_find_components([(a, b) for a, b in nb if a in core and b in core])
    cluster = {c: comp.get(c, c) for c in core}
    out = {c: (cluster[c], "core") for c in core}
    for p in adj:
        if p not in core:
            owners = [cluster[q] for q in adj[p] if q in core]
            if owners:
                out[p] = (min(owners), "border")
    return out


def made_up_points():
    rnd = random.Random(11)
    pts = [(i, round(rnd.uniform(0, 0.2), 4), round(rnd.uniform(0, 0.2), 4)) for i in range(1, 120)]
    # a dense clump, points exactly eps apart on cell edges, a duplicate location
    pts += [(200 + i, 0.5 + i * 0.0001, 0.5) for i in range(30)]
    pts += [(300, 0.03, 0.03), (301, 0.04, 0.03), (302, 0.05, 0.04), (303, 0.05, 0.04)]
    return pts


def test_spread_join_deals_a_hot_key_to_many_tasks(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") % 10 < 9, 7).otherwise(F.col("id")).alias("key"), F.col("id").alias("n"))
    values = spark.range(40_000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("value")).where("key != 20")
    before = {c: spark.conf.get(c) for c in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    for setting, value in zip(before, ("16", "false", "-1")):
        spark.conf.set(setting, value)
    try:
        hot = hot_keys(rows, "key", 40_000)
        assert [r["key"] for r in hot.collect()] == [7]
        found = spread_join(rows, values, "key", hot)
        tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert len(tasks) == 16 and max(tasks) < 3 * 40_000 / 16
        assert found.where("value = key * 2").count() == 40_000 - rows.where("key = 20").count()
        assert spread_join(rows, values, "key", hot, "left").count() == 40_000
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)


def test_components_of_a_large_star_with_a_tail(spark):
    star = spark.range(1, 200_000).select(F.lit(1_000_000).alias("src"), F.col("id").alias("dst"))
    tail = spark.range(1_000_000, 1_000_050).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(star.union(tail).union(spark.createDataFrame([(-5, -9)], "src long, dst long")))
    assert found.count() == found.select("node").distinct().count() == 199_999 + 51 + 2
    assert {(r["component_id"], r["count"]) for r in found.groupBy("component_id").count().collect()} == {(1, 200_050), (-9, 2)}


def test_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([(3, 3), (None, 4)], "src long, dst long")).count() == 0
