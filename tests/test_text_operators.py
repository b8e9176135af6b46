"""Character, token and word techniques on small hand-made rows."""

from pyspark.sql import functions as F

from veil.operators import generalize, suppress


def one_col(spark, values, name="s"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id int, `{name}` string")


def values_of(df, name="s"):
    return [r[name] for r in df.orderBy("id").collect()]


def test_remove_chars_positions_and_invert(spark):
    # Names and phone numbers in these tests are made up.
    df = one_col(spark, ["ABCDEF", "", None, "김민서", "A"])
    assert values_of(suppress.remove_chars(df, "s", [0, 2])) == ["BDEF", "", None, "민", ""]
    assert values_of(suppress.remove_chars(df, "s", [0, 2], invert=True)) == ["AC", "", None, "김서", "A"]
    assert values_of(suppress.remove_chars(df, "s", [1])) == ["ACDEF", "", None, "김서", "A"]


def test_remove_chars_ignores_out_of_range_and_negative(spark):
    df = one_col(spark, ["abc"])
    assert values_of(suppress.remove_chars(df, "s", [-1, 7])) == ["abc"]


def test_remove_tokens(spark):
    df = one_col(spark, ["555-0100-42", "555-0100_42", "a--b", None, ""])
    assert values_of(suppress.remove_tokens(df, "s", "-", [0, 1])) == ["42", "", "b", None, ""]
    assert values_of(suppress.remove_tokens(df, "s", "-", [0, 1], invert=True)) == [
        "555-0100", "555-0100_42", "a-", None, "",
    ]


def test_remove_tokens_separator_is_literal(spark):
    df = one_col(spark, ["a.b.c", "a|b|c"])
    assert values_of(suppress.remove_tokens(df, "s", ".", [1])) == ["a.c", "a|b|c"]
    assert values_of(suppress.remove_tokens(df, "s", "|", [0])) == ["", "b|c"]


def test_mask_chars(spark):
    df = one_col(spark, ["가나다", "", None, "010-5501-0123", "ab"])
    assert values_of(suppress.mask_chars(df, "s", [1])) == ["가*다", "", None, "0*0-5501-0123", "a*"]
    assert values_of(suppress.mask_chars(df, "s", [1], invert=True)) == ["*나*", "", None, "*1***********", "*b"]
    masked = values_of(suppress.mask_chars(df, "s", [4, 5, 6, 7]))
    assert masked[3] == "010-****-0123"


def test_mask_counts_code_points_not_bytes(spark):
    # A character outside the Basic Multilingual Plane is one position.
    df = one_col(spark, ["a\U0001F600b"])
    assert values_of(suppress.mask_chars(df, "s", [1])) == ["a*b"]


def test_categorize_rules_chain_and_word_boundaries(spark):
    df = one_col(spark, ["a ab", "Republic of Korea", "South Korea", "KOREA", "Koreans", "대한민국", None])
    out = generalize.categorize_text(df, "s", [("a", "b"), ("b", "c")])
    assert values_of(out)[0] == "c ab"
    rules = [("대한민국", "한국"), ("South Korea", "한국"), ("Korea", "한국")]
    assert values_of(generalize.categorize_text(df, "s", rules))[1:] == [
        "Republic of 한국", "한국", "KOREA", "Koreans", "한국", None,
    ]


def test_categorize_treats_both_sides_literally(spark):
    df = one_col(spark, ["cost $5 (net)", "a.b"])
    out = generalize.categorize_text(df, "s", [("(net)", "$1\\x"), (".", "!")])
    # '(net)' starts and ends with non-word characters next to non-word
    # characters, so no boundary surrounds it; '.' between letters is bounded
    # and is replaced as a literal dot, not as "any character".
    assert values_of(out) == ["cost $5 (net)", "a!b"]
    out = generalize.categorize_text(df, "s", [("$5", "$1\\x")])
    assert values_of(out)[0] == "cost $5 (net)"
    out = generalize.categorize_text(df, "s", [("cost", "$1\\x")])
    assert values_of(out)[0] == "$1\\x $5 (net)"


def test_repeated_rule_keeps_first_place_and_last_value(spark):
    df = one_col(spark, ["x y"])
    out = generalize.categorize_text(df, "s", [("x", "1"), ("y", "x"), ("x", "2")])
    # Ordered mapping: x -> 2 first, then y -> x.
    assert values_of(out) == ["2 x"]


def test_awkward_column_names(spark):
    df = spark.createDataFrame([(1, "abc")], "id int, `a.b c 이름` string")
    out = suppress.mask_chars(df, "a.b c 이름", [0])
    assert out.columns == ["id", "a.b c 이름"]
    assert out.collect()[0][1] == "*bc"


def test_unknown_column_fails_before_running(spark):
    df = one_col(spark, ["x"])
    import pytest

    with pytest.raises(ValueError):
        suppress.mask_chars(df, "nope", [0])


def test_output_column_keeps_original(spark):
    df = one_col(spark, ["abc"])
    out = suppress.mask_chars(df, "s", [0], output="s_new")
    assert out.columns == ["id", "s", "s_new"]
    assert out.select("s", "s_new").collect()[0] == ("abc", "*bc")
    assert F is not None


def test_long_rule_lists_fold_the_same_way(spark):
    words = [f"w{i}" for i in range(300)]
    rules = [(w, f"c{i % 3}") for i, w in enumerate(words)] + [("c1", "x")]
    df = one_col(spark, [" ".join(words), "w1 w10", None])
    out = values_of(generalize.categorize_text(df, "s", rules))
    expected = " ".join("x" if i % 3 == 1 else f"c{i % 3}" for i in range(len(words)))
    assert out == [expected, "x x", None]
