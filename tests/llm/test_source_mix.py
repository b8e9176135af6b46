"""Mixing sources on small tables, against the shares worked out by hand and by a plain loop."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from veil.llm.source_mix import in_epochs, mix_sources

DOCS = "doc_id long, text string, source string, size string, __random int"


def documents(spark):
    """Five sources of very different sizes, one without words, with null, empty and repeated rows."""
    rows = [(k, "w " * (k % 40), f"s{k % 3}", "x", 0) for k in range(300)]
    rows += [(1000, "only\t\n few\x0bwords", "s3", "x", 0), (1001, None, "s4", "x", 0), (1002, "", "s4", "x", 0)]
    rows += [(None, "no id or source " * 20, None, None, None)] * 3 + [rows[7]]
    return spark.createDataFrame(rows, DOCS)


def expected_targets(sizes, weights, most):
    """Share all words by weight; sources at their limit leave the rest to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full: set = set()
    while True:
        open_ = [s for s in names if s not in full]
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / sum(weight[o] for o in open_) for s in names}
        over = {s for s in open_ if target[s] >= most * sizes[s]}
        if not over:
            return target
        full |= over


def test_every_source_is_cut_at_its_target(spark):
    docs = documents(spark)
    mix = mix_sources(docs)
    assert mix.columns == ["doc_id", "text", "source", "__random", "size", "source_size", "target", "taken"]
    rows = mix.collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in rows) == sorted((r.doc_id or -1, r.text or "") for r in docs.collect())
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    target = expected_targets(sizes, (1, 2, 3), 3)
    assert {s for s in sizes if target[s] == 3 * sizes[s]} >= {"s3", "s4"}
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source])
    for source in sizes:
        assert abs(taken[source] - target[source]) <= 0.5 + 1e-6
        # all documents are taken equally often, but for the one at the cut
        epochs, part = divmod(taken[source], sizes[source]) if sizes[source] else (0, 0)
        assert all(epochs * r.size <= r.taken <= (epochs + 1) * r.size for r in rows if r.source == source)
        assert sum(r.taken % r.size > 0 for r in rows if r.source == source and r.size) <= 1, part


def test_mix_does_not_depend_on_how_the_rows_are_split(spark):
    docs = documents(spark)
    once = sorted(map(str, mix_sources(docs, ranges=1).collect()))
    assert sorted(map(str, mix_sources(docs.repartition(5), ranges=37).collect())) == once
    assert sorted(map(str, mix_sources(docs, seed=1).collect())) != once


def test_mix_is_read_in_epochs(spark):
    mix = mix_sources(documents(spark), weights=(1, 5)).cache()
    words = in_epochs(mix).groupBy("doc_id", "text").sum("n_words").collect()
    assert {(r.doc_id, r.text): r["sum(n_words)"] for r in words} == {
        (r.doc_id, r.text): r["sum(taken)"] for r in mix.where("taken > 0").groupBy("doc_id", "text").sum("taken").collect()
    }


def test_no_documents(spark):
    assert mix_sources(spark.createDataFrame([], DOCS)).collect() == []
