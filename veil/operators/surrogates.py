"""Lasting stand-ins for people: a number and a date shift each, kept in a table of their own.

Researchers can follow a person through a release, and through later ones, and
see the right intervals between dates, without learning who it is or when
anything happened. The register holds the key to that and must be guarded like
the original numbers. One run may extend it at a time.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.functions.secrets import secret
from veil.operators.ranking import with_hash_position

REGISTER = "person string, number long, shift int"
MOST_DAYS = 365


def _exists(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """``person``, its ``number`` and its ``shift`` in days; no rows if there is no register yet."""
    return spark.read.schema(REGISTER).parquet(path) if _exists(spark, path) else spark.createDataFrame([], REGISTER)


def extend_register(people: DataFrame, path: str) -> DataFrame:
    """Give every person in the only column of ``people`` a number and a shift, and return the whole register.

    Those already in the register keep theirs. New numbers go on from the highest one in
    random order; a shift is a random whole number of days up to a year either way,
    never 0. Both follow from a secret that is drawn for this call and forgotten.
    Missing people (NULL) have no number and share one shift.
    """
    spark = people.sparkSession
    register = read_register(spark, path)
    last, missing = register.agg(F.coalesce(F.max("number"), F.lit(0)), F.count_if(F.col("person").isNull())).first()
    new = people.toDF("person").where("person is not null").distinct().join(register.select("person"), "person", "left_anti")
    key = secret(spark, secrets.token_hex(32))

    def draw(purpose: str) -> Column:
        return F.xxhash64(F.sha2(F.concat(key, F.lit(purpose), F.coalesce("person", F.lit(""))), 256))

    day = F.pmod(draw("shift"), F.lit(2 * MOST_DAYS)) - MOST_DAYS
    shift = F.when(day < 0, day).otherwise(day + 1).cast("int").alias("shift")
    added = with_hash_position(new.withColumn("order", draw("order")), "order", ["person"], output="pos")
    added = added.select("person", (F.col("pos") + last).alias("number"), shift)
    if not missing:
        nobody = spark.createDataFrame([(None,)], "person string")
        added = added.union(nobody.select("person", F.lit(None).cast("long").alias("number"), shift))
    added.write.mode("append").parquet(path)
    return read_register(spark, path)
