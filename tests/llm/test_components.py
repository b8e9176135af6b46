"""Connected components against a plain union of sets, and the join of a node with very many edges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from veil.llm import components


def plain_components(edges):
    root = {}

    def top(node):
        while root.setdefault(node, node) != node:
            node = root[node]
        return node

    for a, b in edges:
        if None not in (a, b) and a != b:
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return sorted((node, top(node)) for node in root)


DRAW = random.Random(1)
GRAPHS = {
    "chain": [(k, k + 1) for k in range(20)],
    "scattered": [(DRAW.randrange(300), DRAW.randrange(300)) for _ in range(140)],
    "star around the largest": [(1000, k) for k in range(200)],
    "nulls, loops and repeated edges": [(7, 7), (None, 3), (3, None), (1, 2), (2, 1), (1, 2)],
    "empty": [],
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_components_equal_a_plain_union(spark, edges):
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(tuple(r) for r in found.collect()) == plain_components(edges)


def test_the_join_of_a_node_with_most_edges_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        edges = spark.range(200000).select(F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("a"), (F.col("id") + 1).alias("b"))
        joined = components._hang(edges, F.array("b"))
        assert len(joined.collect()) == 200000 - 200000 // 3 + 200000 // 3
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
