"""The JSON previews against what the whole tables say."""

import json
from collections import Counter, defaultdict

import pytest

from veil.operators import privacy
from veil.plans import previews
from veil.sources.tables import read_table


@pytest.fixture(scope="module")
def subscribers(spark, sf001):
    return sorted(read_table(spark, sf001, "subscribers").collect(), key=lambda r: r["sub_id"])


def test_shuffle_preview_keeps_each_carriers_heights(spark, sf001, subscribers):
    found = json.loads(previews.subscriber_height_shuffle_preview_json(spark, sf001).first()["result"])
    first = subscribers[:20]
    assert found["group_column"] == {"carrier": [r["carrier"] for r in first]}
    assert found["before"] == {"height": [r["height"] for r in first]}
    there = Counter((r["carrier"], r["height"]) for r in subscribers)
    shown = Counter(zip(found["group_column"]["carrier"], found["after"]["height_new"], strict=True))
    assert shown <= there


def test_verdict_preview_lists_both_sides(spark, sf001, subscribers):
    found = json.loads(previews.subscriber_verdict_preview_json(spark, sf001).first()["result"])
    classes = defaultdict(list)
    for r in subscribers:
        classes[r["age"], r["sex"]].append(r)

    def passes(r):
        rows = classes[r["age"], r["sex"]]
        return len(rows) >= 5 and all(len({x[c] for x in rows} - {None}) >= 3 for c in ("membership", "carrier"))

    for side, wanted in (("enough_df", True), ("not_enough_df", False)):
        rows = [r for r in subscribers if passes(r) == wanted][:20]
        assert found[side] == {c: [r[c] for r in rows] for c in ("sub_id", "age", "sex", "membership", "carrier")}


def test_thresholds_of_any_length_are_exact(spark):
    # one class holds only "a", the table holds "a" and "b" in equal parts: the distance is 1/2
    df = spark.createDataFrame([(1, "a"), (2, "b")], "g int, s string")
    for t, passes in ((0.49999999, 0), (0.5, 1), (0.50000001, 1)):
        assert {r["t_closeness"] for r in privacy.t_closeness(df, ["g"], "s", t).collect()} == {passes}


def test_missing_values_keep_their_place_in_combinations(spark):
    df = spark.createDataFrame([("p", 5, None), ("q", None, 5), ("r", 1, 1), ("s", 1, 1)], "who string, a int, b int")
    found = {r["who"]: r["unique"] for r in privacy.set_uniqueness(df, "who", ["a", "b"]).collect()}
    assert found == {"p": 1, "q": 1, "r": 0, "s": 0}
