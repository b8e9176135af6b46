"""Suppression jobs: removing and masking identifiers, and dropping or blanking outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veil.operators import suppress
from veil.sources.tables import read_table


def members_without_national_id(spark: SparkSession, folder: str) -> DataFrame:
    """The member list with the national id column removed."""
    return suppress.suppress_column(read_table(spark, folder, "members"), "national_id")


MEMBERS_WITHOUT_NATIONAL_ID_SQL = (
    "SELECT member_no, name, sex, age, nationality, birthday, phone, address, email, points FROM members"
)


def member_names_shortened(spark: SparkSession, folder: str) -> DataFrame:
    """Member names with their second character removed."""
    df = read_table(spark, folder, "members").select("member_no", "name")
    return suppress.remove_chars(df, "name", [1])


MEMBER_NAMES_SHORTENED_SQL = """
SELECT member_no,
       CASE WHEN length(name) < 2 THEN name ELSE substring(name, 1, 1) || substring(name, 3) END AS name
FROM members
"""


def subscriber_phone_tails(spark: SparkSession, folder: str) -> DataFrame:
    """Phone numbers with their first two '-'-separated groups removed."""
    df = read_table(spark, folder, "subscribers").select("sub_id", "phone")
    return suppress.remove_tokens(df, "phone", "-", [0, 1])


SUBSCRIBER_PHONE_TAILS_SQL = """
SELECT sub_id,
       array_to_string(list_slice(string_split(phone, '-'), 3, len(string_split(phone, '-'))), '-') AS phone
FROM subscribers
"""


def subscriber_heights_without_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers whose height lies within two standard deviations of the mean."""
    df = read_table(spark, folder, "subscribers").select("sub_id", "height")
    return suppress.drop_outlier_rows(df, "height", 2)


SUBSCRIBER_HEIGHTS_WITHOUT_OUTLIERS_SQL = """
WITH s AS (SELECT avg(height) AS m, stddev_samp(height) AS sd FROM subscribers)
SELECT sub_id, height FROM subscribers, s
WHERE height IS NOT NULL AND NOT coalesce(abs(height - m) > 2 * sd, false)
"""


def subscriber_heights_outliers_blanked(spark: SparkSession, folder: str) -> DataFrame:
    """Every subscriber, with heights beyond two standard deviations set to NULL."""
    df = read_table(spark, folder, "subscribers").select("sub_id", "height")
    return suppress.blank_outlier_cells(df, "height", 2)


SUBSCRIBER_HEIGHTS_OUTLIERS_BLANKED_SQL = """
WITH s AS (SELECT avg(height) AS m, stddev_samp(height) AS sd FROM subscribers)
SELECT sub_id, CASE WHEN coalesce(abs(height - m) > 2 * sd, false) THEN NULL ELSE height END AS height
FROM subscribers, s
"""


def member_phones_masked(spark: SparkSession, folder: str) -> DataFrame:
    """Member phone numbers with the middle group (positions 4-7) masked by '*'."""
    df = read_table(spark, folder, "members").select("member_no", "phone")
    return suppress.mask_chars(df, "phone", [4, 5, 6, 7])


MEMBER_PHONES_MASKED_SQL = """
SELECT member_no,
       CASE WHEN phone IS NULL THEN NULL ELSE array_to_string(
           list_transform(range(length(phone)),
                          lambda i: CASE WHEN i IN (4, 5, 6, 7) THEN '*' ELSE substring(phone, i + 1, 1) END), '')
       END AS phone
FROM members
"""


def member_points_without_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose points (text with thousands separators) are not outliers, as numbers."""
    df = read_table(spark, folder, "members").select("member_no", "points")
    return suppress.drop_outlier_rows(df, "points", 2, parse="number")


MEMBER_POINTS_WITHOUT_OUTLIERS_SQL = """
WITH v AS (SELECT member_no, TRY_CAST(regexp_replace(points, '[^0-9.\\-]', '', 'g') AS DOUBLE) AS points
           FROM members),
     s AS (SELECT avg(points) AS m, stddev_samp(points) AS sd FROM v)
SELECT member_no, points FROM v, s
WHERE points IS NOT NULL AND NOT coalesce(abs(points - m) > 2 * sd, false)
"""
