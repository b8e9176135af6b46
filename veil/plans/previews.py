"""Preview jobs: what a technique or a privacy check does to the first rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.operators import generalize, preview, privacy, randomize, suppress
from veil.plans.randomization import DEFAULT_SEED
from veil.sources.tables import read_table

PHONE_MIDDLE = [4, 5, 6, 7]


def _mask_phone(df: DataFrame, out: str) -> DataFrame:
    return suppress.mask_chars(df, "phone", PHONE_MIDDLE, output=out)


def member_phone_mask_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Phones before and after masking the middle group, for the first members by number."""
    df = read_table(spark, folder, "members")
    return preview.preview_before_after(df, "phone", _mask_phone, "member_no", n)


_MASK = (
    "CASE WHEN phone IS NULL THEN NULL ELSE array_to_string(list_transform(range(length(phone)), "
    "lambda i: CASE WHEN i IN (4, 5, 6, 7) THEN '*' ELSE substring(phone, i + 1, 1) END), '') END"
)

MEMBER_PHONE_MASK_PREVIEW_SQL = f"""
SELECT member_no, phone AS phone_before, {_MASK} AS phone_after
FROM members ORDER BY member_no LIMIT 20
"""


def member_age_rounding_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Ages before and after rounding to tens, beside the member's sex, for the first members."""
    df = read_table(spark, folder, "members")
    return preview.preview_before_after(
        df, "age", lambda d, out: generalize.round_values(d, "age", -1, "nearest", output=out),
        "member_no", n, group="sex",
    )


MEMBER_AGE_ROUNDING_PREVIEW_SQL = """
SELECT member_no, sex, age AS age_before,
       CAST(sign(age) * floor(abs(age) / 10.0 + 0.5) * 10 AS BIGINT) AS age_after
FROM members ORDER BY member_no LIMIT 20
"""


def subscriber_k_verdict_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Up to 20 subscribers that pass and 20 that fail k = 5 over (age, sex)."""
    df = read_table(spark, folder, "subscribers").select("sub_id", "age", "sex")
    verdict = privacy.k_anonymity(df, ["age", "sex"], 5)
    return preview.preview_verdict(verdict, "k_anonymity", "sub_id", ["sub_id", "age", "sex"], n)


SUBSCRIBER_K_VERDICT_PREVIEW_SQL = """
WITH v AS (SELECT sub_id, age, sex, count(*) OVER (PARTITION BY age, sex) >= 5 AS ok FROM subscribers)
(SELECT 'enough_df' AS side, sub_id, age, sex FROM v WHERE ok ORDER BY sub_id LIMIT 20)
UNION ALL
(SELECT 'not_enough_df' AS side, sub_id, age, sex FROM v WHERE NOT ok ORDER BY sub_id LIMIT 20)
"""


def member_phone_mask_preview_json(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The phone-masking preview as one JSON document of before and after arrays."""
    df = read_table(spark, folder, "members")
    return preview.preview_json(df, "phone", _mask_phone, "member_no", n)


MEMBER_PHONE_MASK_PREVIEW_JSON_SQL = f"""
WITH p AS (SELECT member_no, phone AS b, {_MASK} AS a FROM members ORDER BY member_no LIMIT 20)
SELECT CAST(json_object('before', json_object('phone', list(b ORDER BY member_no)),
                        'after', json_object('phone', list(a ORDER BY member_no))) AS VARCHAR) AS result
FROM p
"""


def subscriber_height_shuffle_preview_json(spark: SparkSession, folder: str, n: int = 20, seed=DEFAULT_SEED) -> DataFrame:
    """Heights shuffled within each carrier: carrier, old and new height of the first subscribers as one JSON document."""

    def shuffled(df: DataFrame, out: str) -> DataFrame:
        return randomize.permute_within_group(df.withColumn(out, F.col("height")), out, "carrier", "sub_id", seed)

    df = read_table(spark, folder, "subscribers").select("sub_id", "carrier", "height")
    return preview.preview_json(df, "height", shuffled, "sub_id", n, group="carrier", after_name="height_new")


def subscriber_verdict_preview_json(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first subscribers that pass, and that fail, k = 5 and l = 3 over (age, sex), as one JSON document."""
    columns = ["sub_id", "age", "sex", "membership", "carrier"]
    df = read_table(spark, folder, "subscribers").select(*columns)
    models = [privacy.KAnonymity(["age", "sex"], 5), privacy.LDiversity(["age", "sex"], ["membership", "carrier"], 3)]
    return preview.preview_verdict_json(privacy.evaluate_models(df, models), "failed_model", "sub_id", columns, n)
