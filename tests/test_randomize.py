"""Seeded shuffles keep multisets and repeat under a seed; constant perturbation."""

import re
from collections import Counter

from pyspark.sql import functions as F

from veil.operators import marks, prepare, randomize


def rows(spark, n=500):
    data = [(i, ["a", "b", None, "c"][i % 4] if i % 7 else None, float(i % 37) if i % 11 else None)
            for i in range(n)]
    return spark.createDataFrame(data, "k long, g string, v double")


def multiset(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_permute_keeps_multiset_and_count(spark):
    df = rows(spark)
    out = randomize.permute_column(df, "v", "k", seed=3)
    assert out.columns == df.columns
    assert out.count() == df.count()
    assert multiset(out, ["v"]) == multiset(df, ["v"])
    assert multiset(out, ["k", "g"]) == multiset(df, ["k", "g"])
    moved = sum(1 for a, b in zip(sorted(df.collect()), sorted(out.collect())) if a["v"] != b["v"])
    assert moved > 100


def test_permute_repeatable_and_partition_independent(spark):
    df = rows(spark)
    a = sorted(randomize.permute_column(df, "v", "k", seed=3).collect())
    b = sorted(randomize.permute_column(df.repartition(7), "v", "k", seed=3).collect())
    c = sorted(randomize.permute_column(df, "v", "k", seed=4).collect())
    assert a == b
    assert a != c


def test_permute_within_group_keeps_each_group(spark):
    df = rows(spark)
    out = randomize.permute_within_group(df, "v", "g", "k", seed=9)
    assert out.count() == df.count()
    assert multiset(out, ["g", "v"]) == multiset(df, ["g", "v"])
    assert dict(out.dtypes)["v"] == "double"


def test_random_string(spark):
    df = spark.createDataFrame([(1, "김민서"), (2, ""), (3, None), (4, "abcdef")], "k int, s string")
    out = {r["k"]: r["s"] for r in randomize.random_string(df, "s", "k", seed=1).collect()}
    assert len(out[1]) == 3 and out[2] == "" and out[3] is None and len(out[4]) == 6
    assert all(ch.isascii() and ch.isalnum() for ch in out[1] + out[4])
    again = {r["k"]: r["s"] for r in randomize.random_string(df.repartition(3), "s", "k", seed=1).collect()}
    assert again == out


def test_perturb_constant(spark):
    df = spark.createDataFrame([(1, 2147483647), (2, None), (3, -5)], "k int, x int")
    out = {r["k"]: r["x"] for r in randomize.perturb_constant(df, "x", "*", 2).collect()}
    assert out == {1: 4294967294, 2: None, 3: -10}
    big = spark.createDataFrame([(1, 9223372036854775807)], "k int, x long")
    assert randomize.perturb_constant(big, "x", "+", 1).collect()[0]["x"] is None
    assert randomize.perturb_constant(df, "x", "/", 0).collect()[0]["x"] is None
    assert randomize.perturb_constant(df, "x", "%", 0).collect()[0]["x"] is None


def test_permutation_does_not_depend_on_partition_settings(spark):
    df = rows(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(randomize.permute_column(df, "v", "k", seed=5).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(randomize.permute_column(df.repartition(4), "v", "k", seed=5).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_permute_with_repeated_keys_spreads_copies(spark):
    # A key repeated on a third of the rows: copies are numbered, so they do not share a bucket.
    data = [(0 if i % 3 == 0 else i, float(i)) for i in range(600)]
    df = spark.createDataFrame(data, "k long, v double")
    out = randomize.permute_column(df, "v", "k", seed=2, unique_key=False)
    assert out.columns == ["k", "v"]
    assert Counter(r["v"] for r in out.collect()) == Counter(v for _, v in data)
    assert Counter(r["k"] for r in out.collect()) == Counter(k for k, _ in data)
    again = randomize.permute_column(df.repartition(5), "v", "k", seed=2, unique_key=False)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, out.collect()))


def repeated_keys(spark):
    """Null keys, copies alike in all or some columns, and keys that stand alone."""
    data = [(None if i % 7 == 0 else i % 40 if i % 3 else i, f"note {i % 2}" if i % 5 else None, float(i % 11)) for i in range(400)]
    return spark.createDataFrame(data, "k long, note string, v double")


def test_permute_with_repeated_keys_follows_the_number_of_each_copy(spark):
    df = repeated_keys(spark)
    numbered = prepare.group_row_number(df, "k", [F.col(c).asc() for c in df.columns], output="copy")
    want = randomize.permute_column(numbered, "v", ["k", "copy"], seed=4).drop("copy")
    got = randomize.permute_column(df, "v", "k", seed=4, unique_key=False)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    assert randomize.permute_column(df.limit(0), "v", "k", seed=4, unique_key=False).count() == 0


def test_permute_with_repeated_keys_moves_whole_rows_once(spark):
    out = randomize.permute_column(repeated_keys(spark), "v", "k", seed=4, unique_key=False)
    plan = out._sc._jvm.PythonSQLUtils.explainString(out._jdf.queryExecution(), "formatted")
    moved = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", plan)
    assert len(moved) > 2 and sum("note#" in columns for columns in moved) == 1


def test_marks_find_every_key_and_few_others(spark):
    df = spark.range(2000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.lit("x").alias("marked"))
    out = marks.with_mark(df, "k", df.where("k is null or k % 4 = 0").select("k"), output="found")
    found = {r["k"] for r in out.where("found").collect()}
    assert out.count() == 2000 and out.columns == ["k", "marked", "found"]
    assert {None, *range(4, 2000, 4)} <= found and len(found) < 510
    assert marks.with_mark(df, "k", df.limit(0).select("k"), output="found").where("found").count() == 0
