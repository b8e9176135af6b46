"""Generalization jobs: rounding, tail coding, age bands and nationality categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veil.operators import generalize
from veil.sources.tables import read_table

# Age groups used for subscriber releases: [low, high) and label.
AGE_GROUPS = [(0, 20, "Young"), (20, 30, "Adult"), (30, 50, "Middle-aged"), (50, float("inf"), "Senior")]

# Nationality spellings folded into one category, applied in this order.
KOREA_RULES = [("대한민국", "한국"), ("South Korea", "한국"), ("Korea", "한국")]


def subscriber_ages_to_tens(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriber ages rounded to the nearest ten, halves away from zero."""
    df = read_table(spark, folder, "subscribers").select("sub_id", "age")
    return generalize.round_values(df, "age", -1, "nearest")


SUBSCRIBER_AGES_TO_TENS_SQL = """
SELECT sub_id, CAST(sign(age) * floor(abs(age) / 10.0 + 0.5) * 10 AS BIGINT) AS age FROM subscribers
"""


def subscriber_ages_random_tens(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Subscriber ages rounded to tens in one seeded random direction for the whole column."""
    df = read_table(spark, folder, "subscribers").select("sub_id", "age")
    return generalize.random_round(df, "age", -1, seed)


def member_ages_tail_coded(spark: SparkSession, folder: str) -> DataFrame:
    """Member ages with the lowest and highest 30% replaced by their tail means."""
    df = read_table(spark, folder, "members").select("member_no", "age")
    return generalize.top_bottom_code(df, "age", 0.3)


MEMBER_AGES_TAIL_CODED_SQL = """
WITH counts AS (SELECT age, count(*) AS n FROM members WHERE age IS NOT NULL GROUP BY age),
     run AS (SELECT age, sum(n) OVER (ORDER BY age) AS cum, sum(n) OVER () AS total FROM counts),
     cut AS (SELECT min(age) FILTER (WHERE cum * 10 >= total * 3) AS lo,
                    min(age) FILTER (WHERE cum * 10 >= total * 7) AS hi FROM run),
     means AS (SELECT trunc(avg(age) FILTER (WHERE age <= lo)) AS low,
                      trunc(avg(age) FILTER (WHERE age >= hi)) AS high FROM members, cut)
SELECT member_no,
       CAST(CASE WHEN age <= lo THEN low WHEN age >= hi THEN high ELSE age END AS BIGINT) AS age
FROM members, cut, means
"""


def subscriber_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriber ages as ten-year bands from 20 to 65: '<20', '[a~b)', '>=65'."""
    df = read_table(spark, folder, "subscribers").select("sub_id", "age")
    return generalize.bin_fixed_width(df, "age", 20, 65, 10)


SUBSCRIBER_AGE_BANDS_SQL = """
SELECT sub_id,
       CASE WHEN age IS NULL THEN NULL WHEN age < 20 THEN '<20' WHEN age >= 65 THEN '>=65'
            ELSE '[' || CAST(20 + 10 * floor((age - 20) / 10) AS BIGINT) || '~'
                 || CAST(30 + 10 * floor((age - 20) / 10) AS BIGINT) || ')' END AS age
FROM subscribers
"""


def subscriber_age_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriber ages as life-stage labels, 'other' where no interval applies."""
    df = read_table(spark, folder, "subscribers").select("sub_id", "age")
    return generalize.bin_custom(df, "age", AGE_GROUPS, fallback="other")


SUBSCRIBER_AGE_LABELS_SQL = """
SELECT sub_id,
       CASE WHEN age IS NULL THEN NULL WHEN age >= 0 AND age < 20 THEN 'Young'
            WHEN age >= 20 AND age < 30 THEN 'Adult' WHEN age >= 30 AND age < 50 THEN 'Middle-aged'
            WHEN age >= 50 THEN 'Senior' ELSE 'other' END AS age
FROM subscribers
"""


def patient_nationality_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Nationality names with the Korean spellings folded to '한국' as whole words."""
    df = read_table(spark, folder, "patients").select("ptno", "ntnl_nm")
    return generalize.categorize_text(df, "ntnl_nm", KOREA_RULES)


# Word boundaries written out for RE2, which has no Unicode-aware \b.
_B0, _B1 = r"(^|[^\p{L}\p{N}_])", r"([^\p{L}\p{N}_]|$)"
PATIENT_NATIONALITY_CATEGORIES_SQL = f"""
SELECT ptno,
       regexp_replace(regexp_replace(regexp_replace(ntnl_nm,
           '{_B0}대한민국{_B1}', '\\1한국\\2', 'g'),
           '{_B0}South Korea{_B1}', '\\1한국\\2', 'g'),
           '{_B0}Korea{_B1}', '\\1한국\\2', 'g') AS ntnl_nm
FROM patients
"""
