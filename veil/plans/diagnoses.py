"""Release checks on the diagnosis table that count visits, not lines.

A visit has several diagnosis lines, so a class of ten lines may hold a single
visit. These jobs generalize the visit's quasi-identifiers and count distinct
visits per class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.operators import generalize, prepare, privacy
from veil.sources.tables import read_table

VISIT_QI = ["mcdp_cd", "codv_cd", "care_month"]


def visit_class_sizes(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Visits per (department band of 100000 codes, visit kind, care month), with a k verdict.

    Department codes become '[a~b)' bands, the care time its yyyyMM month; a
    class passes when at least ``k`` distinct visits (medical record numbers)
    fall in it. Repeated lines count once per visit.
    """
    df = read_table(spark, folder, "diagnoses").select("mdrp_no", "mcdp_cd", "codv_cd", "mdcr_dt")
    df = generalize.bin_fixed_width(df, "mcdp_cd", 100000, 400000, 100000)
    df = prepare.reformat_datetime(df, "mdcr_dt", "yyyy-MM-dd HH:mm:ss", "yyyyMM", output="care_month")
    out = privacy.class_sizes(df, VISIT_QI, entity="mdrp_no", k=k)
    return out.select(*[F.col(c) for c in VISIT_QI], "entity_count", "row_count", "k_anonymity").withColumnRenamed(
        "entity_count", "visit_count"
    ).withColumnRenamed("row_count", "line_count")


VISIT_CLASS_SIZES_SQL = """
WITH b AS (SELECT mdrp_no,
                  CASE WHEN mcdp_cd < 100000 THEN '<100000' WHEN mcdp_cd >= 400000 THEN '>=400000'
                       ELSE '[' || CAST(100000 + 100000 * floor((mcdp_cd - 100000) / 100000) AS BIGINT) || '~'
                            || CAST(200000 + 100000 * floor((mcdp_cd - 100000) / 100000) AS BIGINT) || ')' END
                      AS mcdp_cd,
                  codv_cd, strftime(mdcr_dt, '%Y%m') AS care_month
           FROM diagnoses)
SELECT mcdp_cd, codv_cd, care_month, count(DISTINCT mdrp_no) AS visit_count, count(*) AS line_count,
       CAST(count(DISTINCT mdrp_no) >= 5 AS INTEGER) AS k_anonymity
FROM b GROUP BY mcdp_cd, codv_cd, care_month
"""


def patient_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of patients whose set of (department band, visit kind, care year) is unique.

    Each patient's lines are generalized as they would be released; a patient
    whose set of combinations no other patient has can be re-identified from
    the release even when every line is in a large class. One row: patients,
    unique patients and their share.
    """
    df = read_table(spark, folder, "diagnoses").select("ptno", "mcdp_cd", "codv_cd", "mdcr_dt")
    df = generalize.bin_fixed_width(df, "mcdp_cd", 100000, 400000, 100000)
    df = df.withColumn("care_year", F.year("mdcr_dt"))
    per_patient = privacy.set_uniqueness(df, "ptno", ["mcdp_cd", "codv_cd", "care_year"])
    return per_patient.agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("unique").cast("bigint").alias("unique_patients"),
        (F.sum("unique") / F.count(F.lit(1))).alias("unique_share"),
    )


PATIENT_UNIQUENESS_SQL = """
WITH b AS (SELECT DISTINCT ptno,
                  CASE WHEN mcdp_cd < 100000 THEN '<100000' WHEN mcdp_cd >= 400000 THEN '>=400000'
                       ELSE '[' || CAST(100000 + 100000 * floor((mcdp_cd - 100000) / 100000) AS BIGINT) || '~'
                            || CAST(200000 + 100000 * floor((mcdp_cd - 100000) / 100000) AS BIGINT) || ')' END
                      || '|' || codv_cd || '|' || year(mdcr_dt) AS combo
           FROM diagnoses WHERE ptno IS NOT NULL),
     s AS (SELECT ptno, list_sort(list(combo)) AS combos FROM b GROUP BY ptno),
     c AS (SELECT combos, count(*) AS sharing FROM s GROUP BY combos)
SELECT count(*) AS patients, CAST(sum(CASE WHEN c.sharing = 1 THEN 1 ELSE 0 END) AS BIGINT) AS unique_patients,
       sum(CASE WHEN c.sharing = 1 THEN 1 ELSE 0 END) / count(*) AS unique_share
FROM s JOIN c USING (combos)
"""
