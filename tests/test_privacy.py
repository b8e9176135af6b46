"""k-anonymity, l-diversity, t-closeness and combined models on small exact cases."""

from fractions import Fraction

import pytest

from veil.operators import privacy


def by_id(df, *cols):
    return {r["id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_k_joint_and_per_column(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (3, "b", "x"), (4, "b", "y")],
                               "id int, q1 string, q2 string")
    joint = by_id(privacy.k_anonymity(df, ["q1", "q2"], 2), "class_size", "k_anonymity")
    assert joint == {i: (1, 0) for i in range(1, 5)}
    per = by_id(privacy.k_anonymity(df, ["q1", "q2"], 2, scope="per_column"), "k_anonymity")
    assert per == {i: (1,) for i in range(1, 5)}


def test_k_null_is_a_value_and_text_is_exact(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "M"), (4, "m"), (5, "M")], "id int, s string")
    out = by_id(privacy.k_anonymity(df, ["s"], 2), "class_size", "k_anonymity")
    assert out == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (1, 0), 5: (2, 1)}
    rare_null = spark.createDataFrame([(1, None), (2, "M"), (3, "M")], "id int, s string")
    per = by_id(privacy.k_anonymity(rare_null, ["s"], 2, scope="per_column"), "k_anonymity")
    assert per == {1: (0,), 2: (1,), 3: (1,)}


def test_l_diversity(spark):
    df = spark.createDataFrame(
        [(1, "A", "x"), (2, "A", "x"), (3, "A", None), (4, "B", "x"), (5, "B", "y"), (6, None, "x"), (7, None, "y")],
        "id int, q string, s string",
    )
    out = by_id(privacy.l_diversity(df, ["q"], "s", 2), "l_value", "l_diversity")
    assert out == {1: (1, 0), 2: (1, 0), 3: (1, 0), 4: (2, 1), 5: (2, 1), 6: (2, 1), 7: (2, 1)}


def test_l_diversity_several_sensitive_columns_take_the_fewest(spark):
    df = spark.createDataFrame([(1, "A", "x", "p"), (2, "A", "y", "p")], "id int, q string, s string, u string")
    out = by_id(privacy.l_diversity(df, ["q"], ["s", "u"], 2), "l_value", "l_diversity")
    assert out == {1: (1, 0), 2: (1, 0)}


def test_t_closeness_distances(spark):
    df = spark.createDataFrame([(1, "A", "x"), (2, "A", "x"), (3, "B", "y"), (4, "B", "z")],
                               "id int, q string, s string")
    var = by_id(privacy.t_closeness(df, ["q"], "s", 0.5), "t_distance", "t_closeness")
    assert var == {1: (0.5, 1), 2: (0.5, 1), 3: (0.5, 1), 4: (0.5, 1)}
    mp = by_id(privacy.t_closeness(df, ["q"], "s", 0.3, distance="max_present"), "t_distance", "t_closeness")
    assert mp == {1: (0.5, 0), 2: (0.5, 0), 3: (0.25, 1), 4: (0.25, 1)}


def test_t_closeness_equality_passes_exactly(spark):
    # Shares chosen so that both distances are exactly 3/20, equal to t.
    rows = [(i, "A" if i < 10 else "B", "x" if (i < 10 and i < 7) or (i >= 10 and i < 14) else "y")
            for i in range(20)]
    df = spark.createDataFrame(rows, "id int, q string, s string")
    out = privacy.t_closeness(df, ["q"], "s", 0.15).collect()
    # p(x|A) = 7/10, q(x) = 11/20: distance 3/20.
    dist = {r["q"]: r["t_distance"] for r in out}
    assert dist["A"] == pytest.approx(float(Fraction(3, 20)))
    assert {r["q"]: r["t_closeness"] for r in out} == {"A": 1, "B": 1}


def test_t_closeness_nulls_count_in_sizes_only(spark):
    df = spark.createDataFrame([(1, "A", None), (2, "A", "x"), (3, "B", "x"), (4, "B", "x")],
                               "id int, q string, s string")
    out = by_id(privacy.t_closeness(df, ["q"], "s", 1.0), "t_distance")
    # Class A: p(x) = 1/2, q(x) = 3/4; class B: p(x) = 1, q(x) = 3/4.
    assert out[1][0] == pytest.approx(0.0) and out[3][0] == pytest.approx(0.25)


def test_bucketize_distinct(spark):
    df = spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate([*range(1, 11), None])], "id int, w double")
    out = by_id(privacy.bucketize_distinct(df, "w", 3), "bucket")
    sizes = {}
    for i, (b,) in out.items():
        sizes[b] = sizes.get(b, 0) + 1
    assert sizes == {0: 3, 1: 3, 2: 4, None: 1}
    assert out[3] == (1,) and out[6] == (2,)


def test_bucketize_lowers_bucket_count_to_distinct_values(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 7.0)], "id int, w double")
    out = by_id(privacy.bucketize_distinct(df, "w", 10), "bucket")
    assert out == {1: (0,), 2: (0,), 3: (1,)}


def test_t_closeness_numeric_ordered_distance(spark):
    rows = [(i, "ABC"[(v - 1) // 3], float(v)) for i, v in enumerate(range(1, 10))]
    df = spark.createDataFrame(rows, "id int, q string, w double")
    out = {r["q"]: r["t_distance"] for r in privacy.t_closeness_numeric(df, ["q"], "w", 0.4, buckets=3).collect()}
    assert out["A"] == pytest.approx(0.5) and out["B"] == pytest.approx(1 / 3) and out["C"] == pytest.approx(0.5)


def test_evaluate_models_each_row_once(spark):
    rows = [(i, "F" if i % 3 else None, "서울" if i < 12 else "부산", str(i % 2)) for i in range(15)]
    df = spark.createDataFrame(rows, "id int, sex string, city string, path string")
    models = [privacy.KAnonymity(["sex", "city"], 3), privacy.LDiversity(["sex", "city"], ["path"], 2)]
    out = privacy.evaluate_models(df, models)
    assert out.count() == df.count()
    codes = {r["id"]: r["failed_model"] for r in out.collect()}
    assert set(codes.values()) <= {None, "K", "L"}
    passing, failing = privacy.split_verdict(out, "failed_model")
    assert passing.count() + failing.count() == df.count()


def test_evaluate_models_second_model_sees_survivors_only(spark):
    # Class (x) has 3 rows with one path; the lone row of class (y) fails K and
    # must not count towards the l-diversity of any class.
    rows = [(1, "x", "p"), (2, "x", "p"), (3, "x", "p"), (4, "y", "q")]
    df = spark.createDataFrame(rows, "id int, q string, s string")
    out = privacy.evaluate_models(df, [privacy.KAnonymity(["q"], 2), privacy.LDiversity(["q"], ["s"], 2)])
    assert by_id(out, "failed_model") == {1: ("L",), 2: ("L",), 3: ("L",), 4: ("K",)}


def test_evaluate_models_numeric_closeness_on_survivors(spark):
    # Class D is too small and fails first; its large values must not move the buckets or the table's shares.
    rows = [(v, "ABC"[(v - 1) // 3], float(v)) for v in range(1, 10)] + [(10, "D", 99.0), (11, "A", None)]
    df = spark.createDataFrame(rows * 2, "id int, q string, w double")
    models = [privacy.KAnonymity(["q"], 3), privacy.NumericTCloseness(["q"], "w", 0.4, buckets=3)]
    out = privacy.evaluate_models(df, models)
    assert out.count() == len(rows) * 2
    assert {(r["q"], r["failed_model"]) for r in out.collect()} == {("A", "T"), ("B", None), ("C", "T"), ("D", "K")}


def test_evaluate_models_joins_the_rows_once(spark):
    df = spark.createDataFrame([(1, "x", "p"), (2, None, "p")], "id int, q string, s string")
    models = [privacy.KAnonymity(["q"], 1), privacy.LDiversity(["q"], ["s"], 1), privacy.TCloseness(["q"], ["s"], 0.5)]
    plan = privacy.evaluate_models(df, models)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("id#" in line and "LogicalRDD" in line for line in plan.splitlines()) == 1


def test_verdict_json_preview(spark):
    import json

    from veil.operators import preview

    rows = [(i, "a" if i < 6 else "b", None if i == 7 else f"v{i}") for i in range(8)]
    df = spark.createDataFrame(rows, "id int, q string, s string")
    verdict = privacy.k_anonymity(df, ["q"], 3)
    doc = json.loads(preview.preview_verdict_json(verdict, "k_anonymity", "id", ["id", "s"], n=2).collect()[0][0])
    assert doc == {"enough_df": {"id": [0, 1], "s": ["v0", "v1"]},
                   "not_enough_df": {"id": [6, 7], "s": ["v6", None]}}


def test_set_uniqueness(spark):
    # Patient p1 holds many lines (a hot entity) with the same set as p2; p3's set is its own.
    rows = [("p1", "a", 1)] * 50 + [("p1", "b", 2)] * 30 + [("p2", "b", 2), ("p2", "a", 1), ("p2", "a", 1),
            ("p3", "a", 1), (None, "z", 9)]
    df = spark.createDataFrame(rows, "pid string, x string, y int")
    out = {r["pid"]: (r["combinations"], r["sharing"], r["unique"])
           for r in privacy.set_uniqueness(df, "pid", ["x", "y"]).collect()}
    assert out == {"p1": (2, 2, 0), "p2": (2, 2, 0), "p3": (1, 1, 1)}
