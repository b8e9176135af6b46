"""Connected components of a graph held in a DataFrame, and of small ones held in a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.sources.checkpoints import materialize


def _hang(edges: DataFrame, turned: F.Column) -> DataFrame:
    """Move edges to the least node that stands next to their `a`, itself included.

    `turned` names, as an array, the ends of an edge that then hang on that node.
    The least nodes are written before they are joined back: Spark can split the
    join of a node with very many edges only if neither side is still being
    aggregated.
    """
    least = materialize(edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least")))
    return edges.join(least, "a").select(F.explode(turned).alias("a"), F.col("least").alias("b")).where("a != b")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """`node` and `component` (its smallest node) for every node of the edges.

    Alternates two steps that hang nodes on ever smaller neighbours until each
    hangs on the least of its component (Kiveris et al., 2014). Each step is
    written, so that plans stay small however many steps it takes. Edges with a
    null end or both ends the same are left out; repeated edges count once.
    """
    now = materialize(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a) != F.col(b)).distinct())
    before = None
    while True:
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
        before = state
        both_ways = now.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
        # the first step returns no more edges than it gets, so that only the second has to drop repeated ones
        larger = materialize(_hang(both_ways, F.when(F.col("b") > F.col("a"), F.array("b"))))
        now = materialize(_hang(larger, F.array("a", "b")).distinct())


class LocalLinks:
    """Weighted link counts and component labels of the rows that one task compares."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.links = weights, np.zeros(len(weights), dtype=np.int64)
        self.label = np.arange(len(weights))

    def add(self, row: int, others: np.ndarray) -> None:
        """Link `row` with `others`, none of which it was linked with before."""
        if len(others):
            self.links[row] += self.weights[others].sum()
            self.links[others] += self.weights[row]
            labels = np.unique(np.append(self.label[others], self.label[row]))
            if len(labels) > 1:
                self.label[np.isin(self.label, labels)] = labels[0]

    def add_pairs(self, rows: np.ndarray, others: np.ndarray) -> None:
        """Link pairs of rows, in the order of the first, none of which were linked before."""
        for some in np.split(np.arange(len(rows)), np.flatnonzero(rows[1:] != rows[:-1]) + 1):
            if len(some):
                self.add(rows[some[0]], others[some])

    def table(self, keys: pa.Array) -> pa.Table:
        """`key`, its `links`, and as `hub` the least key of its component in this task."""
        order = np.array(sorted(range(len(keys)), key=keys.to_pylist().__getitem__))
        rank = np.empty(len(keys), dtype=np.int64)
        rank[order] = np.arange(len(keys))
        least = np.full(len(keys), len(keys))
        np.minimum.at(least, self.label, rank)
        return pa.table({"key": keys, "links": self.links, "hub": keys.take(pa.array(order[least[self.label]]))})
