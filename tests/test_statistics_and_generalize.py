"""Statistics, outliers, rounding, tails and bins on small exact inputs."""

import math

import pytest

from veil.operators import generalize, statistics, suppress

VALUES = [1, 1, 2, 5, 11, None]


def nums(spark, values, dtype="int"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id int, x {dtype}")


def col_of(df, name="x"):
    return [r[name] for r in df.orderBy("id").collect()]


@pytest.mark.parametrize(
    "stat,method,expected",
    [("sum", "exact", 20.0), ("avg", "exact", 4.0), ("max", "exact", 11.0), ("min", "exact", 1.0),
     ("mode", "exact", 1.0), ("median", "exact", 2.0), ("mode", "approx_median", 2.0)],
)
def test_replace_with_statistic(spark, stat, method, expected):
    out = statistics.replace_with_statistic(nums(spark, VALUES), "x", stat, method)
    assert col_of(out) == [expected] * len(VALUES)
    assert dict(out.dtypes)["x"] == "double"


def test_median_of_even_count_is_mean_of_middle(spark):
    out = statistics.replace_with_statistic(nums(spark, [4, 1, 3, 2]), "x", "median")
    assert col_of(out) == [2.5] * 4


def test_mode_smallest_wins_ties(spark):
    out = statistics.replace_with_statistic(nums(spark, [3, 1, 1, 3, 2]), "x", "mode")
    assert col_of(out) == [1.0] * 5


def test_all_null_gives_null(spark):
    for stat in ("sum", "avg", "median", "mode"):
        out = statistics.replace_with_statistic(nums(spark, [None, None]), "x", stat)
        assert col_of(out) == [None, None]


def test_range_statistic_replaces_only_in_range(spark):
    out = statistics.replace_range_with_statistic(nums(spark, VALUES), "x", 2, 5, "avg")
    assert col_of(out) == [1.0, 1.0, 3.5, 3.5, 11.0, None]
    out = statistics.replace_range_with_statistic(nums(spark, VALUES), "x", 1, 5, "median")
    assert col_of(out) == [1.5, 1.5, 1.5, 1.5, 11.0, None]


def test_large_integer_sum_is_exact(spark):
    big = 2_000_000_000
    out = statistics.replace_with_statistic(nums(spark, [big, big, big], "int"), "x", "sum")
    assert col_of(out) == [6e9] * 3


def test_outliers(spark):
    df = nums(spark, [10] * 9 + [100, None])
    kept = suppress.drop_outlier_rows(df, "x", 2)
    assert sorted(col_of(kept)) == [10] * 9
    blanked = suppress.blank_outlier_cells(df, "x", 2)
    assert col_of(blanked) == [10] * 9 + [None, None]
    text = suppress.blank_outlier_cells(df, "x", 2, blank="")
    assert col_of(text)[9] == ""


def test_outliers_need_two_values(spark):
    df = nums(spark, [5, None])
    assert col_of(suppress.blank_outlier_cells(df, "x", 0)) == [5, None]
    assert col_of(suppress.drop_outlier_rows(df, "x", 0)) == [5]


def test_outliers_of_text_numbers(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(["1,000"] * 9 + ["900,000", "n/a", None])],
                               "id int, x string")
    kept = suppress.drop_outlier_rows(df, "x", 2)
    assert col_of(kept) == [1000.0] * 9
    digits = suppress.drop_outlier_rows(df.where("id < 9"), "x", 2, parse="digits")
    assert col_of(digits) == [1000] * 9


def test_round_directions(spark):
    df = nums(spark, [25, -25, 15, None])
    assert col_of(generalize.round_values(df, "x", -1, "nearest")) == [30, -30, 20, None]
    assert col_of(generalize.round_values(df, "x", -1, "up")) == [30, -20, 20, None]
    assert col_of(generalize.round_values(df, "x", -1, "down")) == [20, -30, 10, None]
    d = nums(spark, [2.345, -2.345], "double")
    assert col_of(generalize.round_values(d, "x", 1, "up")) == [2.4, -2.3]


def test_random_round_one_direction_and_repeatable(spark):
    df = nums(spark, list(range(-30, 31)))
    a = col_of(generalize.random_round(df, "x", -1, seed=11))
    b = col_of(generalize.random_round(df.repartition(5), "x", -1, seed=11))
    assert a == b
    options = {d: col_of(generalize.round_values(df, "x", -1, d)) for d in ("nearest", "up", "down")}
    assert a in options.values()


def test_top_bottom_code_example(spark):
    out = generalize.top_bottom_code(nums(spark, list(range(1, 11)) + [None]), "x", 0.3)
    assert col_of(out) == [2, 2, 2, 4, 5, 6, 8, 8, 8, 8, None]
    assert dict(out.dtypes)["x"] == "bigint"


def test_top_bottom_code_rejects_bad_ratio(spark):
    with pytest.raises(ValueError):
        generalize.top_bottom_code(nums(spark, [1]), "x", 0.7)


def test_bin_fixed_width(spark):
    out = generalize.bin_fixed_width(nums(spark, [5, 20, 64, 65, None]), "x", 20, 65, 10)
    assert col_of(out) == ["<20", "[20~30)", "[60~70)", ">=65", None]
    with pytest.raises(ValueError):
        generalize.bin_fixed_width(nums(spark, [1]), "x", 0, 10, 0)


def test_bin_custom(spark):
    df = nums(spark, [-5, 0, 19, 20, 49, 50, 1000, None])
    groups = [(0, 20, "Young"), (20, 30, "Adult"), (30, 50, "Middle-aged"), (50, math.inf, "Senior")]
    assert col_of(generalize.bin_custom(df, "x", groups, "other")) == [
        "other", "Young", "Young", "Adult", "Middle-aged", "Senior", "Senior", None,
    ]
    assert col_of(generalize.bin_custom(df, "x", groups))[0] == "-5"


def test_exact_quantile_helper(spark):
    from veil.operators.statistics import exact_quantile

    df = nums(spark, list(range(1, 11)) + [None])
    q = exact_quantile(df, "x", 0.3)
    assert df.select(q.alias("q")).first()["q"] == 3
    q0 = exact_quantile(df, "x", 0.0)
    assert df.select(q0.alias("q")).first()["q"] == 1


def test_secrets_can_be_columns(spark):
    from pyspark.sql import functions as F

    from veil.operators import pseudonymize

    df = spark.createDataFrame([(1, "hello")], "id int, s string")
    enc = pseudonymize.encrypt_column(df, "s", F.lit("secret"), "hex")
    assert enc.first()["s"] == "2b4d2165bbf90aa80e583f8c86de7b4f"
    salted = pseudonymize.hash_column(df, "s", salt=F.lit("k"))
    assert salted.first()["s"] == pseudonymize.hash_column(df, "s", salt="k").first()["s"]
