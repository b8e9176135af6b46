"""Statistical replacement jobs: member ages replaced by a column statistic, and
subscriber ages inside the working-age range [20, 70] replaced by a statistic of
that range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veil.operators import statistics
from veil.sources.tables import read_table

RANGE = (20, 70)


def _member_ages(spark: SparkSession, folder: str, name: str, method: str = "exact") -> DataFrame:
    df = read_table(spark, folder, "members").select("member_no", "age")
    return statistics.replace_with_statistic(df, "age", name, method)


def _subscriber_ages(spark: SparkSession, folder: str, name: str, method: str = "exact") -> DataFrame:
    df = read_table(spark, folder, "subscribers").select("sub_id", "age")
    return statistics.replace_range_with_statistic(df, "age", RANGE[0], RANGE[1], name, method)


def member_ages_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Every member's age replaced by the total of all ages."""
    return _member_ages(spark, folder, "sum")


def member_ages_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Every member's age replaced by the mean age."""
    return _member_ages(spark, folder, "avg")


def member_ages_max(spark: SparkSession, folder: str) -> DataFrame:
    """Every member's age replaced by the largest age."""
    return _member_ages(spark, folder, "max")


def member_ages_min(spark: SparkSession, folder: str) -> DataFrame:
    """Every member's age replaced by the smallest age."""
    return _member_ages(spark, folder, "min")


def member_ages_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Every member's age replaced by the most frequent age (smallest wins ties)."""
    return _member_ages(spark, folder, "mode")


def member_ages_approx_median(spark: SparkSession, folder: str) -> DataFrame:
    """Every member's age replaced by an approximate median (1% rank error)."""
    return _member_ages(spark, folder, "mode", "approx_median")


def member_ages_median(spark: SparkSession, folder: str) -> DataFrame:
    """Every member's age replaced by the exact median age."""
    return _member_ages(spark, folder, "median")


def subscriber_ages_range_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Ages 20-70 replaced by their total."""
    return _subscriber_ages(spark, folder, "sum")


def subscriber_ages_range_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Ages 20-70 replaced by their mean."""
    return _subscriber_ages(spark, folder, "avg")


def subscriber_ages_range_max(spark: SparkSession, folder: str) -> DataFrame:
    """Ages 20-70 replaced by the largest of them."""
    return _subscriber_ages(spark, folder, "max")


def subscriber_ages_range_min(spark: SparkSession, folder: str) -> DataFrame:
    """Ages 20-70 replaced by the smallest of them."""
    return _subscriber_ages(spark, folder, "min")


def subscriber_ages_range_median(spark: SparkSession, folder: str) -> DataFrame:
    """Ages 20-70 replaced by their exact median."""
    return _subscriber_ages(spark, folder, "median")


def subscriber_ages_range_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Ages 20-70 replaced by the most frequent of them."""
    return _subscriber_ages(spark, folder, "mode")


def subscriber_ages_range_approx_median(spark: SparkSession, folder: str) -> DataFrame:
    """Ages 20-70 replaced by an approximate median of them."""
    return _subscriber_ages(spark, folder, "mode", "approx_median")


def _member_sql(stat: str) -> str:
    return f"SELECT member_no, CAST((SELECT {stat} FROM members) AS DOUBLE) AS age FROM members"


def _range_sql(stat: str) -> str:
    lo, hi = RANGE
    return (
        f"SELECT sub_id, CASE WHEN age BETWEEN {lo} AND {hi} "
        f"THEN CAST((SELECT {stat} FROM subscribers WHERE age BETWEEN {lo} AND {hi}) AS DOUBLE) "
        f"ELSE CAST(age AS DOUBLE) END AS age FROM subscribers"
    )


MEMBER_AGES_SUM_SQL = _member_sql("sum(age)")
MEMBER_AGES_MEAN_SQL = _member_sql("avg(age)")
MEMBER_AGES_MAX_SQL = _member_sql("max(age)")
MEMBER_AGES_MIN_SQL = _member_sql("min(age)")
MEMBER_AGES_MEDIAN_SQL = _member_sql("median(age)")
MEMBER_AGES_MODE_SQL = (
    "SELECT member_no, CAST((SELECT age FROM members WHERE age IS NOT NULL GROUP BY age "
    "ORDER BY count(*) DESC, age ASC LIMIT 1) AS DOUBLE) AS age FROM members"
)
SUBSCRIBER_AGES_RANGE_SUM_SQL = _range_sql("sum(age)")
SUBSCRIBER_AGES_RANGE_MEAN_SQL = _range_sql("avg(age)")
SUBSCRIBER_AGES_RANGE_MAX_SQL = _range_sql("max(age)")
SUBSCRIBER_AGES_RANGE_MIN_SQL = _range_sql("min(age)")
SUBSCRIBER_AGES_RANGE_MEDIAN_SQL = _range_sql("median(age)")
SUBSCRIBER_AGES_RANGE_MODE_SQL = (
    "SELECT sub_id, CASE WHEN age BETWEEN 20 AND 70 THEN CAST((SELECT age FROM subscribers "
    "WHERE age BETWEEN 20 AND 70 GROUP BY age ORDER BY count(*) DESC, age ASC LIMIT 1) AS DOUBLE) "
    "ELSE CAST(age AS DOUBLE) END AS age FROM subscribers"
)
