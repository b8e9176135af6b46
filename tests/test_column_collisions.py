"""User columns named like helper columns survive every operator unchanged."""

from pyspark.sql import functions as F

from veil.operators import generalize, prepare, privacy, randomize, statistics, suppress

NAMES = ["id", "index", "count", "row_id", "x_new", "__v", "__pos", "__bucket", "__hr", "__qi0"]


def frame(spark):
    rows = [(i, i % 3, i % 5, f"r{i}", f"x{i % 2}", float(i), i % 4, i % 2, "h", "q") for i in range(40)]
    return spark.createDataFrame(rows, "id int, index int, count int, row_id string, x_new string, "
                                       "__v double, __pos int, __bucket int, __hr string, __qi0 string")


def test_statistics_and_generalization_keep_columns(spark):
    df = frame(spark)
    for out in (
        statistics.replace_with_statistic(df, "__v", "median"),
        statistics.replace_range_with_statistic(df, "__v", 5, 10, "mode"),
        generalize.top_bottom_code(df, "count", 0.2),
        suppress.drop_outlier_rows(df, "__v", 2),
        suppress.mask_chars(df, "row_id", [0]),
    ):
        assert out.columns == NAMES
        assert out.count() > 0
    med = statistics.replace_with_statistic(df, "__v", "median").select("__v").distinct().collect()
    assert [r[0] for r in med] == [19.5]


def test_privacy_and_shuffles_keep_columns(spark):
    df = frame(spark)
    k = privacy.k_anonymity(df, ["index", "__qi0"], 5)
    assert k.columns == NAMES + ["class_size", "k_anonymity"]
    t = privacy.t_closeness(df, ["index"], "x_new", 0.5)
    assert t.columns[: len(NAMES)] == NAMES and t.count() == 40
    tn = privacy.t_closeness_numeric(df, ["x_new"], "__v", 0.5, buckets=4)
    assert tn.count() == 40
    v = privacy.evaluate_models(df, [privacy.KAnonymity(["index"], 5), privacy.LDiversity(["index"], ["x_new"], 2)])
    assert v.columns == NAMES + ["failed_model"] and v.count() == 40
    p = randomize.permute_column(df, "__v", "id", seed=1, group="__bucket")
    assert p.columns == NAMES and sorted(r["__v"] for r in p.collect()) == [float(i) for i in range(40)]
    b = privacy.bucketize_distinct(df, "__v", 4, output="bucket")
    assert b.columns == NAMES + ["bucket"]
    pos = prepare.group_row_number(df, "__bucket", [F.col("id").asc()], output="rn")
    assert pos.columns == NAMES + ["rn"]
    assert sorted(r["rn"] for r in pos.where("__bucket = 0").collect()) == list(range(1, 21))
