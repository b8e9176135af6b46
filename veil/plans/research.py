"""Diagnosis lines for researchers, who follow patients over time without knowing them."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.functions.text import person_key
from veil.operators import surrogates
from veil.sources.checkpoints import checkpoint_dir
from veil.sources.checkpoints import removing_checkpoints
from veil.sources.files import write_parquet
from veil.sources.tables import read_table

#: A mobile number in a text, with or without hyphens, and what is left of it.
MOBILE, MASKED = r"(?<![0-9])010(-?)[0-9]{4}(-?)[0-9]{4}(?![0-9])", "***$1****$2****"


def diagnoses_research_extract(spark: SparkSession, folder: str, register: str | None = None) -> DataFrame:
    """Every diagnosis line with a surrogate patient number, shifted dates and masked phone numbers in its note.

    Numbers and shifts are kept in the Parquet folder ``register``: extracts made
    with the same one agree on every patient, and patients new to it are added
    while this is called. Without one, the extract's numbers are its own.
    """
    lines = read_table(spark, folder, "diagnoses").withColumn("person", person_key(F.col("ptno")))
    path = register or os.path.join(checkpoint_dir(spark), f"register-{uuid.uuid4().hex}")
    known = surrogates.extend_register(lines.select("person"), path).withColumnRenamed("person", "of")
    joined = lines.join(known, F.col("person").eqNullSafe(F.col("of")), "left")
    return joined.select(
        "dx_id",
        F.col("number").alias("patient_no"),
        "mcdp_cd",
        "scin_cd",
        (F.col("mdcr_dt") + F.make_dt_interval("shift")).alias("mdcr_dt"),
        F.date_add("frst_dx_ymd", "shift").alias("frst_dx_ymd"),
        F.regexp_replace("dx_memo", MOBILE, MASKED).alias("dx_memo"),
    )


@removing_checkpoints()
def write_research_extract(spark: SparkSession, folder: str, output: str, register: str) -> None:
    write_parquet(diagnoses_research_extract(spark, folder, register), output)
