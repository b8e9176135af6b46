"""Release jobs: whole tables de-identified by a chain of techniques, with their verdicts.

Each ``*_release`` function returns the lazy result; each ``write_*`` function
runs it and writes Parquet, replacing earlier output. Seeds make reruns write
identical data, so a job stopped half-way can simply be run again.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.operators import generalize, prepare, privacy, pseudonymize, randomize, statistics, suppress
from veil.plans.generalization import AGE_GROUPS
from veil.plans.pipeline import release_pipeline
from veil.sources.checkpoints import materialize, removing_checkpoints
from veil.sources.files import write_parquet
from veil.sources.tables import read_table

# Skin-condition words folded into one category in diagnosis names.
SKIN_RULES = [("여드름", "피부병"), ("화상", "피부병"), ("습진", "피부병")]

RELEASE_SEED = 20240601


# ----------------------------------------------------------------- diagnoses


def diagnoses_release_steps(seed=RELEASE_SEED) -> list:
    """The nine column techniques applied to the diagnosis table, in order."""
    return [
        partial(suppress.remove_chars, column="ptno", positions=[0, 2], invert=True),
        partial(statistics.replace_with_statistic, column="mdrp_no", name="avg"),
        partial(generalize.top_bottom_code, column="ptnt_scin_sno", ratio=0.1),
        partial(generalize.bin_fixed_width, column="mcdp_cd", minimum=100000, maximum=400000, step=200000),
        partial(generalize.round_values, column="chdr_id", digit=-2, direction="nearest"),
        partial(generalize.categorize_text, column="scin_korn_nm2", rules=SKIN_RULES),
        partial(randomize.random_string, column="scin_cd", key="dx_id", seed=seed),
        partial(randomize.perturb_constant, column="adms_mcdp_cd", operation="*", value=2),
        # Line ids repeat for copied lines, so copies are numbered before the shuffle.
        partial(randomize.permute_column, column="scin_nm", key="dx_id", seed=seed, unique_key=False),
    ]


def diagnoses_release(spark: SparkSession, folder: str, seed=RELEASE_SEED) -> DataFrame:
    """The diagnosis table after the nine-step chain, every line kept, columns in place."""
    df = read_table(spark, folder, "diagnoses")
    # The final shuffle writes its input before it reads it several times, so the first eight steps run once.
    return release_pipeline(df, diagnoses_release_steps(seed))


@removing_checkpoints()
def write_diagnoses_release(spark: SparkSession, folder: str, output: str, seed=RELEASE_SEED) -> None:
    write_parquet(diagnoses_release(spark, folder, seed), output)


# ------------------------------------------------------------------- members


def members_release_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed names and ten-year age bands, with joint k = 4 then l = 2 on nationality."""
    df = read_table(spark, folder, "members")
    df = pseudonymize.hash_column(df, "name", "SHA256", "hex")
    df = generalize.bin_fixed_width(df, "age", 20, 70, 10)
    df = df.select("name", "sex", "age", "nationality")
    qi = ["sex", "age"]
    return privacy.evaluate_models(
        df, [privacy.KAnonymity(qi, 4), privacy.LDiversity(qi, ["nationality"], 2)]
    )


_AGE_BAND_70 = (
    "CASE WHEN age IS NULL THEN NULL WHEN age < 20 THEN '<20' WHEN age >= 70 THEN '>=70' "
    "ELSE '[' || CAST(20 + 10 * floor((age - 20) / 10) AS BIGINT) || '~' "
    "|| CAST(30 + 10 * floor((age - 20) / 10) AS BIGINT) || ')' END"
)

MEMBERS_RELEASE_VERDICT_SQL = f"""
WITH b AS (SELECT sha256(name) AS name, sex, {_AGE_BAND_70} AS age, nationality FROM members),
     k AS (SELECT *, count(*) OVER (PARTITION BY sex, age) >= 4 AS k_ok FROM b),
     l AS (SELECT sex, age, count(DISTINCT nationality) AS lv FROM k WHERE k_ok GROUP BY sex, age)
SELECT k.name, k.sex, k.age, k.nationality,
       CASE WHEN NOT k.k_ok THEN 'K' WHEN l.lv < 2 THEN 'L' END AS failed_model
FROM k LEFT JOIN l ON k.sex IS NOT DISTINCT FROM l.sex AND k.age IS NOT DISTINCT FROM l.age
"""


@removing_checkpoints()
def write_members_release(spark: SparkSession, folder: str, output: str) -> None:
    """Write the members that pass both models."""
    verdict = members_release_verdict(spark, folder)
    released, _ = privacy.split_verdict(verdict, "failed_model")
    write_parquet(released.drop("failed_model"), output)


def members_release_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Members with national id dropped, initials only, masked phones, age bands and hashed email."""
    df = read_table(spark, folder, "members")
    return release_pipeline(
        df,
        [
            partial(suppress.suppress_column, column="national_id"),
            partial(suppress.remove_chars, column="name", positions=[0], invert=True),
            partial(suppress.mask_chars, column="phone", positions=[4, 5, 6, 7]),
            partial(generalize.bin_fixed_width, column="age", minimum=20, maximum=70, step=10),
            partial(pseudonymize.hash_column, column="email", algorithm="SHA256", encoding="hex"),
        ],
    )


MEMBERS_RELEASE_CHAIN_SQL = f"""
SELECT member_no, substring(name, 1, 1) AS name, sex, {_AGE_BAND_70} AS age, nationality, birthday,
       CASE WHEN phone IS NULL THEN NULL ELSE array_to_string(list_transform(range(length(phone)),
           lambda i: CASE WHEN i IN (4, 5, 6, 7) THEN '*' ELSE substring(phone, i + 1, 1) END), '') END AS phone,
       address, sha256(email) AS email, points
FROM members
"""


@removing_checkpoints()
def write_members_release_chain(spark: SparkSession, folder: str, output: str) -> None:
    write_parquet(members_release_chain(spark, folder), output)


# ------------------------------------------------------------------ patients


def patients_release(spark: SparkSession, folder: str, salt: str = "p1") -> DataFrame:
    """Salted patient tokens, birth years, sex and province, with k = 5 over the last three."""
    df = read_table(spark, folder, "patients").select("ptno", "btdt", "gend_cd", "sido_nm")
    df = pseudonymize.hash_column(df, "ptno", "SHA256", "hex", salt=salt)
    df = prepare.reformat_datetime(df, "btdt", "yyyy-MM-dd", "yyyy", output="birth_year")
    df = df.select("ptno", "birth_year", "gend_cd", "sido_nm")
    out = privacy.k_anonymity(df, ["gend_cd", "birth_year", "sido_nm"], 5)
    return out.select("ptno", "birth_year", "gend_cd", "sido_nm", "k_anonymity")


PATIENTS_RELEASE_SQL = """
WITH b AS (SELECT sha256('p1' || ptno || 'p1') AS ptno, strftime(btdt, '%Y') AS birth_year, gend_cd, sido_nm
           FROM patients)
SELECT ptno, birth_year, gend_cd, sido_nm,
       CAST(count(*) OVER (PARTITION BY gend_cd, birth_year, sido_nm) >= 5 AS INTEGER) AS k_anonymity
FROM b
"""


@removing_checkpoints()
def write_patients_release(spark: SparkSession, folder: str, output: str) -> None:
    """Write the patients whose class reaches k."""
    out = patients_release(spark, folder)
    write_parquet(out.where(F.col("k_anonymity") == 1), output)


def pseudonymous_linkage(spark: SparkSession, folder: str, salt: str = "1234") -> DataFrame:
    """Diagnoses linked to patient birth year and sex under a salted patient token.

    An inner equi-join on the exact patient number; unmatched lines drop out. A
    patient holding a large share of all lines is split across tasks by
    adaptive skew handling.
    """
    dx = read_table(spark, folder, "diagnoses").select("ptno", "dx_id", "scin_cd", "mdcr_dt")
    pt = read_table(spark, folder, "patients").select(F.col("ptno").alias("__ptno"), "btdt", "gend_cd")
    joined = dx.join(pt, dx["ptno"] == F.col("__ptno"), "inner")
    joined = pseudonymize.hash_column(joined, "ptno", "SHA256", "hex", salt=salt, output="patient_token")
    return joined.select(
        "patient_token", "dx_id", "scin_cd", "mdcr_dt", F.year("btdt").alias("birth_year"), "gend_cd"
    )


PSEUDONYMOUS_LINKAGE_SQL = """
SELECT sha256('1234' || d.ptno || '1234') AS patient_token, d.dx_id, d.scin_cd, d.mdcr_dt,
       CAST(year(p.btdt) AS INTEGER) AS birth_year, p.gend_cd
FROM diagnoses d JOIN patients p ON d.ptno = p.ptno
"""


# --------------------------------------------------------------- subscribers


def subscribers_release(spark: SparkSession, folder: str) -> DataFrame:
    """Cut phones, blank implausible heights, life-stage age labels and a k = 5 verdict."""
    df = read_table(spark, folder, "subscribers").select("sub_id", "phone", "height", "age", "sex")
    df = release_pipeline(
        df,
        [
            partial(suppress.remove_tokens, column="phone", separator="-", positions=[0, 1]),
            partial(suppress.blank_outlier_cells, column="height", multiplier=2),
            partial(generalize.bin_custom, column="age", intervals=AGE_GROUPS),
        ],
    )
    out = privacy.k_anonymity(df, ["age", "sex"], 5)
    return out.select("sub_id", "phone", "height", "age", "sex", "k_anonymity")


SUBSCRIBERS_RELEASE_SQL = """
WITH s AS (SELECT avg(height) AS m, stddev_samp(height) AS sd FROM subscribers),
     b AS (SELECT sub_id,
                  array_to_string(list_slice(string_split(phone, '-'), 3, len(string_split(phone, '-'))), '-') AS phone,
                  CASE WHEN coalesce(abs(height - m) > 2 * sd, false) THEN NULL ELSE height END AS height,
                  CASE WHEN age IS NULL THEN NULL WHEN age >= 0 AND age < 20 THEN 'Young'
                       WHEN age >= 20 AND age < 30 THEN 'Adult' WHEN age >= 30 AND age < 50 THEN 'Middle-aged'
                       WHEN age >= 50 THEN 'Senior' ELSE CAST(age AS VARCHAR) END AS age,
                  sex
           FROM subscribers, s)
SELECT sub_id, phone, height, age, sex,
       CAST(count(*) OVER (PARTITION BY age, sex) >= 5 AS INTEGER) AS k_anonymity
FROM b
"""


def subscriber_privacy_check(spark: SparkSession, folder: str) -> DataFrame:
    """k = 5 over (age, sex), then l = 2 of membership and carrier among the survivors."""
    df = read_table(spark, folder, "subscribers")
    qi = ["age", "sex"]
    out = privacy.evaluate_models(
        df, [privacy.KAnonymity(qi, 5), privacy.LDiversity(qi, ["membership", "carrier"], 2)]
    )
    return out.select("sub_id", "age", "sex", "membership", "carrier", "failed_model")


SUBSCRIBER_PRIVACY_CHECK_SQL = """
WITH k AS (SELECT *, count(*) OVER (PARTITION BY age, sex) >= 5 AS k_ok FROM subscribers),
     l AS (SELECT age, sex, least(count(DISTINCT membership), count(DISTINCT carrier)) AS lv
           FROM k WHERE k_ok GROUP BY age, sex)
SELECT k.sub_id, k.age, k.sex, k.membership, k.carrier,
       CASE WHEN NOT k.k_ok THEN 'K' WHEN l.lv < 2 THEN 'L' END AS failed_model
FROM k LEFT JOIN l ON k.age IS NOT DISTINCT FROM l.age AND k.sex IS NOT DISTINCT FROM l.sex
"""


@removing_checkpoints()
def write_subscriber_privacy_check(spark: SparkSession, folder: str, output: str) -> None:
    """Passing rows (all input columns) to ``output/passing``, failing rows with the model to ``output/failing``."""
    df = read_table(spark, folder, "subscribers")
    qi = ["age", "sex"]
    verdict = privacy.evaluate_models(
        df, [privacy.KAnonymity(qi, 5), privacy.LDiversity(qi, ["membership", "carrier"], 2)]
    )
    # Both folders come from one evaluation of the models.
    passing, failing = privacy.split_verdict(materialize(verdict), "failed_model")
    write_parquet(passing.drop("failed_model"), os.path.join(output, "passing"))
    write_parquet(failing, os.path.join(output, "failing"))


# ----------------------------------------------------------------- companies


def companies_dates_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Founding, month and year columns as dates, and the stamp as yyyyMMddHHmmss text."""
    df = read_table(spark, folder, "companies")
    df = prepare.reformat_datetime(df, "da_build", "yyyyMMdd", "yyyy-MM-dd", output="build_date")
    df = prepare.reformat_datetime(df, "da_mon", "yyyyMM", "yyyy-MM-dd", output="month_date")
    df = prepare.reformat_datetime(df, "da_year", "yyyy", "yyyy-MM-dd", output="year_date")
    df = prepare.reformat_datetime(df, "da_stamp", "yyyy-MM-dd HH:mm:ss", "yyyyMMddHHmmss", output="stamp_text")
    return df.select("ccode", "build_date", "month_date", "year_date", "stamp_text")


COMPANIES_DATES_NORMALIZED_SQL = """
SELECT ccode,
       CAST(CASE WHEN regexp_full_match(CAST(da_build AS VARCHAR), '[0-9]{8}')
                 THEN try_strptime(CAST(da_build AS VARCHAR), '%Y%m%d') END AS DATE) AS build_date,
       CAST(CASE WHEN regexp_full_match(CAST(da_mon AS VARCHAR), '[0-9]{6}')
                 THEN try_strptime(CAST(da_mon AS VARCHAR), '%Y%m') END AS DATE) AS month_date,
       CAST(CASE WHEN regexp_full_match(CAST(da_year AS VARCHAR), '[0-9]{4}')
                 THEN try_strptime(CAST(da_year AS VARCHAR), '%Y') END AS DATE) AS year_date,
       strftime(da_stamp, '%Y%m%d%H%M%S') AS stamp_text
FROM companies
"""


def companies_release(spark: SparkSession, folder: str, salt: str = "c0") -> DataFrame:
    """The company register ready to share.

    The business number becomes a salted SHA-256 token (branches keep sharing
    one), the CEO name keeps only its first character, the address only its
    first word (the province or city), and the founding date only its year.
    Fiscal start and load stamps are dropped.
    """
    df = read_table(spark, folder, "companies")
    df = release_pipeline(
        df,
        [
            partial(pseudonymize.hash_column, column="no_biz", algorithm="SHA256", encoding="hex", salt=salt),
            partial(suppress.remove_chars, column="nm_ceo", positions=[0], invert=True),
            partial(suppress.remove_tokens, column="add_com", separator=" ", positions=[0], invert=True),
            partial(prepare.reformat_datetime, column="da_build", in_layout="yyyyMMdd", out_layout="yyyy",
                    output="build_year"),
        ],
    )
    return df.select("ccode", "no_biz", "nm_krcom", "yn_private", "nm_ceo", "add_com", "build_year")


COMPANIES_RELEASE_SQL = """
SELECT ccode, sha256('c0' || CAST(no_biz AS VARCHAR) || 'c0') AS no_biz, nm_krcom, yn_private,
       substring(nm_ceo, 1, 1) AS nm_ceo, string_split(add_com, ' ')[1] AS add_com,
       CASE WHEN regexp_full_match(CAST(da_build AS VARCHAR), '[0-9]{8}')
            THEN strftime(try_strptime(CAST(da_build AS VARCHAR), '%Y%m%d'), '%Y') END AS build_year
FROM companies
"""
