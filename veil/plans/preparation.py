"""Preparation jobs over the extracts: projections, filters, ordering, duplicates, casts, dates.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame. The SQL constants state the same results for DuckDB over views
named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.operators import prepare
from veil.sources.tables import read_table


def patient_core_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Patient number, sex code and birth date only, in that order."""
    return prepare.select_columns(read_table(spark, folder, "patients"), ["ptno", "gend_cd", "btdt"])


PATIENT_CORE_COLUMNS_SQL = "SELECT ptno, gend_cd, btdt FROM patients"


def members_without_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Members without national id, name, phone and email (an unknown name is ignored)."""
    return prepare.drop_columns(
        read_table(spark, folder, "members"), ["national_id", "name", "phone", "email", "no_such_col"]
    )


MEMBERS_WITHOUT_CONTACTS_SQL = (
    "SELECT member_no, sex, age, nationality, birthday, address, points FROM members"
)


def subscriber_bill_as_int(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly bill read as an integer where it is plain digits."""
    df = prepare.cast_column(read_table(spark, folder, "subscribers"), "bill", "int", output="bill_int")
    return df.select("sub_id", "bill", "bill_int")


SUBSCRIBER_BILL_AS_INT_SQL = """
SELECT sub_id, bill,
       CASE WHEN regexp_full_match(trim(bill), '[+-]?[0-9]+') THEN TRY_CAST(trim(bill) AS INTEGER) END AS bill_int
FROM subscribers
"""


def diagnosis_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every diagnosis line, copies included, with a unique row id."""
    df = prepare.row_id(read_table(spark, folder, "diagnoses"), output="row_id")
    return df.select("row_id", "dx_id")


def diagnosis_line_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Lines numbered 1, 2, ... within each visit, by line number then id."""
    df = read_table(spark, folder, "diagnoses").select("dx_id", "mdrp_no", "ptnt_scin_sno")
    return prepare.group_row_number(
        df, "mdrp_no", [F.col("ptnt_scin_sno").asc(), F.col("dx_id").asc()], output="rn"
    )


DIAGNOSIS_LINE_NUMBERS_SQL = """
SELECT dx_id, mdrp_no, ptnt_scin_sno,
       CAST(row_number() OVER (PARTITION BY mdrp_no ORDER BY ptnt_scin_sno, dx_id) AS INTEGER) AS rn
FROM diagnoses
"""


def company_build_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The founding date held as a yyyyMMdd integer, as a date."""
    df = read_table(spark, folder, "companies").select("ccode", "da_build")
    return prepare.reformat_datetime(df, "da_build", "yyyyMMdd", "yyyy-MM-dd", output="da_build_date")


COMPANY_BUILD_DATES_SQL = """
SELECT ccode, da_build,
       CAST(CASE WHEN regexp_full_match(CAST(da_build AS VARCHAR), '[0-9]{8}')
                 THEN try_strptime(CAST(da_build AS VARCHAR), '%Y%m%d') END AS DATE) AS da_build_date
FROM companies
"""


def departments_upper_case(spark: SparkSession, folder: str) -> DataFrame:
    """The department list with upper-case column names."""
    return prepare.column_name_case(read_table(spark, folder, "departments"), "upper")


DEPARTMENTS_UPPER_CASE_SQL = (
    "SELECT mcdp_cd AS MCDP_CD, mcdp_abrv AS MCDP_ABRV, mcdp_nm AS MCDP_NM, ward_nm AS WARD_NM FROM departments"
)


def patients_renamed(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with ``btdt`` renamed ``birth_date`` and ``gend_cd`` renamed ``sex_code``."""
    return prepare.rename_columns(
        read_table(spark, folder, "patients"), {"btdt": "birth_date", "gend_cd": "sex_code"}
    )


PATIENTS_RENAMED_SQL = """
SELECT ptno, btdt AS birth_date, gend_cd AS sex_code, ntnl_cd, ntnl_nm, zpcd, sido_nm, sggu_nm,
       bsis_adrs_nm, ovrs_rsdt_yn, deth_yn, deth_ymd, ptnt_infw_path_cd, ptnt_infw_path_nm, extc_dt,
       ldng_ymd, frst_rgst_dt, last_updt_dt, qlfc_acqs_ymd, qlfc_lose_ymd, prts_rsrn
FROM patients
"""


def inpatient_lines_upper_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Inpatient lines (visit kind 2) of departments coded 300000 and above."""
    return prepare.filter_rows(read_table(spark, folder, "diagnoses"), "codv_cd = 2 AND mcdp_cd >= 300000")


INPATIENT_LINES_UPPER_DEPARTMENTS_SQL = "SELECT * FROM diagnoses WHERE codv_cd = 2 AND mcdp_cd >= 300000"


def metropolitan_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose address names a metropolitan city (광역시)."""
    df = read_table(spark, folder, "members").select("member_no", "address")
    return prepare.filter_contains(df, "address", "광역시")


METROPOLITAN_MEMBERS_SQL = "SELECT member_no, address FROM members WHERE address LIKE '%광역시%'"


def patient_nationality_unified(spark: SparkSession, folder: str) -> DataFrame:
    """Nationality names with the exact spelling 'KOREA' replaced by '대한민국'."""
    df = read_table(spark, folder, "patients").select("ptno", "ntnl_nm")
    return prepare.replace_value(df, "ntnl_nm", "KOREA", "대한민국", output="ntnl_nm_new")


PATIENT_NATIONALITY_UNIFIED_SQL = """
SELECT ptno, ntnl_nm, CASE WHEN ntnl_nm = 'KOREA' THEN '대한민국' ELSE ntnl_nm END AS ntnl_nm_new
FROM patients
"""


def subscribers_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers in order of age (oldest first, unknown last) then id, with their position."""
    df = read_table(spark, folder, "subscribers").select("sub_id", "age")
    out = prepare.sort_rows(df, [("age", "desc"), ("sub_id", "asc")], position="pos")
    return out.select("pos", "sub_id", "age")


SUBSCRIBERS_BY_AGE_SQL = """
SELECT row_number() OVER (ORDER BY age DESC NULLS LAST, sub_id ASC) AS pos, sub_id, age
FROM subscribers
"""


def distinct_diagnosis_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The diagnosis extract with repeated lines removed."""
    return prepare.distinct_rows(read_table(spark, folder, "diagnoses"))


DISTINCT_DIAGNOSIS_LINES_SQL = "SELECT DISTINCT * FROM diagnoses"


def first_patient_per_region_and_sex(spark: SparkSession, folder: str) -> DataFrame:
    """For each (province, sex code), the patient with the smallest patient number."""
    df = read_table(spark, folder, "patients").select("sido_nm", "gend_cd", "ptno")
    return prepare.distinct_by(df, ["sido_nm", "gend_cd"], [("ptno", "asc")])


FIRST_PATIENT_PER_REGION_AND_SEX_SQL = """
SELECT sido_nm, gend_cd, min(ptno) AS ptno FROM patients GROUP BY sido_nm, gend_cd
"""


def members_with_age_and_email(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose age and email are both known."""
    df = read_table(spark, folder, "members").select("member_no", "age", "email")
    return prepare.drop_missing(df, ["age", "email"])


MEMBERS_WITH_AGE_AND_EMAIL_SQL = (
    "SELECT member_no, age, email FROM members WHERE age IS NOT NULL AND email IS NOT NULL"
)


def subscriber_age_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers with an age group: child, adult, senior or unknown."""
    df = read_table(spark, folder, "subscribers").select("sub_id", "age")
    return prepare.conditional_column(
        df,
        "age_group",
        [("age < 20", "child"), ("age < 65", "adult"), ("age >= 65", "senior")],
        otherwise="unknown",
    )


SUBSCRIBER_AGE_GROUPS_SQL = """
SELECT sub_id, age,
       CASE WHEN age < 20 THEN 'child' WHEN age < 65 THEN 'adult' WHEN age >= 65 THEN 'senior'
            ELSE 'unknown' END AS age_group
FROM subscribers
"""
