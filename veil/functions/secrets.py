"""Keeping salts, passphrases, keys and seeds out of query plans.

A literal is printed in the logical and physical plan, and so in logs and
event files. A secret read from a one-row relation through a scalar subquery
is not: the plan shows only the subquery, and the value exists only while the
query runs. Every operator that takes a secret accepts such a column.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession


def secret(spark: SparkSession, value: str) -> Column:
    """A string column holding ``value`` without printing it in plans."""
    if value is None:
        raise ValueError("a secret needs a value")
    return spark.createDataFrame([(str(value),)], "v string").select("v").scalar()
