"""Randomization jobs: a constant shift of ages, seeded shuffles of heights and random names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veil.operators import randomize
from veil.sources.tables import read_table

DEFAULT_SEED = 20240101


def member_ages_shifted(spark: SparkSession, folder: str) -> DataFrame:
    """Member ages plus 100, widened to bigint."""
    df = read_table(spark, folder, "members").select("member_no", "age")
    return randomize.perturb_constant(df, "age", "+", 100)


MEMBER_AGES_SHIFTED_SQL = "SELECT member_no, CAST(age AS BIGINT) + 100 AS age FROM members"


def subscriber_heights_shuffled(spark: SparkSession, folder: str, seed=DEFAULT_SEED) -> DataFrame:
    """Heights shuffled across all subscribers, repeatably under ``seed``."""
    df = read_table(spark, folder, "subscribers").select("sub_id", "height")
    return randomize.permute_column(df, "height", "sub_id", seed)


def subscriber_heights_shuffled_by_carrier(spark: SparkSession, folder: str, seed=DEFAULT_SEED) -> DataFrame:
    """Heights shuffled among the subscribers of each carrier."""
    df = read_table(spark, folder, "subscribers").select("sub_id", "carrier", "height")
    return randomize.permute_within_group(df, "height", "carrier", "sub_id", seed)


def member_names_randomized(spark: SparkSession, folder: str, seed=DEFAULT_SEED) -> DataFrame:
    """Member names replaced by random letters and digits of the same length."""
    df = read_table(spark, folder, "members").select("member_no", "name")
    return randomize.random_string(df, "name", "member_no", seed)
