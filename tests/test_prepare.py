"""Preparation operators and the distributed position helpers."""

import datetime
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from veil.operators import prepare
from veil.operators.ranking import with_hash_position, with_position, with_running_total


def test_reformat_datetime_layouts(spark):
    df = spark.createDataFrame(
        [(1, "20240229"), (2, "20230229"), (3, "2024"), (4, None), (5, "19000101")], "id int, s string"
    )
    out = {r["id"]: r["d"] for r in prepare.reformat_datetime(df, "s", "yyyyMMdd", "yyyy-MM-dd", "d").collect()}
    assert out == {1: datetime.date(2024, 2, 29), 2: None, 3: None, 4: None, 5: datetime.date(1900, 1, 1)}
    text = {r["id"]: r["d"] for r in prepare.reformat_datetime(df, "s", "yyyyMMdd", "yyyyMM", "d").collect()}
    assert text[1] == "202402" and text[2] is None


def test_reformat_all_pairs_round_trip(spark):
    from veil.functions.dates import LAYOUTS

    ts = datetime.datetime(2021, 3, 4, 5, 6, 7)
    df = spark.createDataFrame([(1, ts)], "id int, t timestamp_ntz")
    for a in LAYOUTS:
        start = prepare.reformat_datetime(df, "t", "yyyy-MM-dd HH:mm:ss", a, "x")
        for b in LAYOUTS:
            out = prepare.reformat_datetime(start, "x", a, b, "y").collect()[0]["y"]
            assert out is not None, (a, b)


def test_full_layout_accepts_fractions(spark):
    df = spark.createDataFrame([(1, "2020-01-02 03:04:05.123456789"), (2, "2020-01-02 03:04:05")], "id int, s string")
    out = prepare.reformat_datetime(df, "s", "yyyy-MM-dd HH:mm:ss", "yyyyMMddHHmmss", "x").collect()
    assert sorted(r["x"] for r in out) == ["20200102030405", "20200102030405"]


def test_replace_value_null_spellings(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "KOREA")], "id int, s string")
    out = {r["id"]: r["s"] for r in prepare.replace_value(df, "s", "NULL", "missing").collect()}
    assert out == {1: "a", 2: "missing", 3: "KOREA"}
    out = {r["id"]: r["s"] for r in prepare.replace_value(df, "s", "a", "none").collect()}
    assert out == {1: None, 2: None, 3: "KOREA"}


def test_distinct_by_keeps_first_in_order(spark):
    df = spark.createDataFrame([("b", None, 3), ("a", None, 1), ("c", "x", 2), ("d", "x", 2)],
                               "k string, g string, o int")
    out = {(r["g"], r["o"]): r["k"] for r in prepare.distinct_by(df, ["g", "o"], [("k", "asc")]).collect()}
    assert out == {(None, 3): "b", (None, 1): "a", ("x", 2): "c"}
    desc = {r["g"]: r["k"] for r in prepare.distinct_by(df, ["g"], [("k", "desc")]).collect()}
    assert desc == {None: "b", "x": "d"}
    mixed = {r["g"]: r["k"] for r in prepare.distinct_by(df, ["g"], [("o", "asc"), ("k", "desc")]).collect()}
    assert mixed == {None: "a", "x": "d"}


def test_drop_missing_and_conditional(spark):
    df = spark.createDataFrame([(1, 1.0, ""), (2, float("nan"), "x"), (3, None, "y")], "id int, v double, s string")
    assert [r["id"] for r in prepare.drop_missing(df, ["v", "s"]).collect()] == [1]
    out = prepare.conditional_column(df, "c", [("v > 0", "pos"), (F.col("s") == "y", "why")], otherwise="other")
    # Spark orders NaN above every number, so NaN > 0 holds; NULL > 0 is unknown.
    assert {r["id"]: r["c"] for r in out.collect()} == {1: "pos", 2: "pos", 3: "why"}


def test_drop_columns_ignores_unknown_and_rename_in_place(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert prepare.drop_columns(df, ["b", "zz"]).columns == ["a", "c"]
    assert prepare.rename_columns(df, {"a": "x", "x": "y"}).columns == ["y", "b", "c"]
    assert prepare.column_name_case(df, "upper").columns == ["A", "B", "C"]


def _random_rows(spark, n=3000, seed=5):
    rnd = random.Random(seed)
    # One hot group holding about a third of the rows, plus NULL groups.
    data = [(i, "hot" if rnd.random() < 0.35 else rnd.choice(["a", "b", None]), rnd.randint(0, 50)) for i in range(n)]
    return spark.createDataFrame(data, "id long, g string, v int").repartition(6)


def test_with_position_matches_row_number(spark):
    df = _random_rows(spark)
    got = with_position(df, [F.col("v").desc(), F.col("id").asc()], within="g", output="p", partitions=5)
    want = df.withColumn("p", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc(), "id")))
    assert sorted(got.collect()) == sorted(want.collect())
    glob = with_position(df, [F.col("v").asc(), F.col("id").asc()], output="p", partitions=4)
    wantg = df.withColumn("p", F.row_number().over(Window.orderBy("v", "id")))
    assert sorted(glob.collect()) == sorted(wantg.collect())


def test_with_hash_position_is_a_numbering(spark):
    df = _random_rows(spark).withColumn("h", F.xxhash64("id"))
    out = with_hash_position(df, "h", ["id"], within="g", output="p", buckets=4)
    by_group = {}
    for r in out.collect():
        by_group.setdefault(r["g"], []).append(r["p"])
    for positions in by_group.values():
        assert sorted(positions) == list(range(1, len(positions) + 1))


def test_with_running_total(spark):
    df = spark.createDataFrame([(v, v % 4 + 1) for v in range(200)], "v int, w int").repartition(5)
    out = with_running_total(df, [F.col("v").asc()], "w", output="cum", partitions=3).collect()
    cum, want = {r["v"]: r["cum"] for r in out}, 0
    for v in range(200):
        want += v % 4 + 1
        assert cum[v] == want


def test_group_row_number_and_sort_position(spark):
    df = _random_rows(spark)
    out = prepare.group_row_number(df, "g", [F.col("v").asc(), F.col("id").asc()], output="rn")
    assert dict(out.dtypes)["rn"] == "int"
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")))
    assert sorted(out.collect()) == sorted(want.collect())
    pos = prepare.sort_rows(df, [("v", "desc"), ("id", "asc")], position="pos")
    rows = sorted(pos.collect(), key=lambda r: r["pos"])
    assert [r["pos"] for r in rows] == list(range(1, df.count() + 1))
    assert [(r["v"], r["id"]) for r in rows] == sorted(((r["v"], r["id"]) for r in rows), key=lambda t: (-t[0], t[1]))


def test_row_id_unique(spark):
    df = _random_rows(spark).unionAll(_random_rows(spark))
    ids = [r["row_id"] for r in prepare.row_id(df).collect()]
    assert len(ids) == len(set(ids)) == df.count()
    with pytest.raises(ValueError):
        prepare.row_id(df, output="id")


def test_distinct_by_nulls_follow_sort_order(spark):
    df = spark.createDataFrame([("g", None, "a"), ("g", 2, "b"), ("g", 5, "c")], "g string, o int, k string")
    first_asc = prepare.distinct_by(df, ["g"], [("o", "asc")]).collect()[0]
    first_desc = prepare.distinct_by(df, ["g"], [("o", "desc")]).collect()[0]
    assert first_asc["k"] == "a" and first_desc["k"] == "c"
    mixed = prepare.distinct_by(df, ["g"], [("o", "desc"), ("k", "asc")]).collect()
    assert [r["k"] for r in mixed] == ["c"]


def test_distinct_by_against_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "y", None]), rnd.choice([1, 2, None]), rnd.randint(0, 5), i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, h int, o int, i int")
    out = prepare.distinct_by(df, ["g", "h"], [("o", "desc"), ("i", "asc")])
    want = {}
    for g, h, o, i in rows:
        cur = want.get((g, h))
        if cur is None or (o, -i) > (cur[0], -cur[1]):
            want[(g, h)] = (o, i)
    assert {(r["g"], r["h"]): (r["o"], r["i"]) for r in out.collect()} == want


def test_group_row_number_splits_hot_groups(spark):
    df = _random_rows(spark)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc(), "id")))
    got = prepare.group_row_number(df, "g", [F.col("v").desc(), F.col("id").asc()], output="rn")
    assert sorted(got.collect()) == sorted(want.withColumn("rn", F.col("rn").cast("int")).collect())


def test_identical_rows_are_split_and_numbered(spark):
    from veil.operators.ranking import _sorted_with_ids

    df = spark.range(9000).select(F.lit("same").alias("g"), F.lit(1).alias("v"))
    sizes = _sorted_with_ids(df, [F.col("v").asc()], ["g"], "pid", "mid", 6).groupBy("pid").count().collect()
    assert len(sizes) == 6 and max(r["count"] for r in sizes) < 4500
    got = prepare.group_row_number(df, "g", [F.col("v").asc()], output="rn")
    assert sorted(r["rn"] for r in got.collect()) == list(range(1, 9001))


def test_times_that_a_clock_change_skips_are_kept(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.createDataFrame([("20240331023000", "2024-03-31 02:30:00.5"), ("20240231023000", "2024-03-31 2:30:00")], "a string, b string")
        df = prepare.reformat_datetime(df, "a", "yyyyMMddHHmmss", "yyyyMMddHHmmss")
        df = prepare.reformat_datetime(df, "b", "yyyy-MM-dd HH:mm:ss", "yyyyMMddHHmmss")
        assert [tuple(r) for r in df.collect()] == [("20240331023000", "20240331023000"), (None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
