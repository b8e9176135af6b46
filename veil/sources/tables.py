"""Declared schemas of the extracts a de-identification job receives, and a checked reader.

Reading with a declared schema keeps types from drifting between extracts (a
code such as ``01`` stays text). Before any data is read, the merged schema of
all file footers is compared with the declaration, so a column that is missing,
or has another type in any file, fails the job. A column that only some of the
files lack isn't noticed; it reads as NULL there.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The column types the extracts use, by their SQL names.
_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def schema_of(columns: str) -> StructType:
    """A nullable schema from ``"name TYPE, name TYPE, ..."`` using the types above."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# Hospital diagnosis lines: one diagnosis of one visit.
DIAGNOSES = schema_of(
    "dx_id BIGINT, mdrp_no INT, ptnt_scin_sno INT, ptno STRING, mcdp_cd INT, mcdp_abrv STRING, "
    "mcdp_nm STRING, scin_cd STRING, scin_cd_vrsn_no STRING, scin_nm STRING, scin_korn_nm2 STRING, "
    "codv_cd INT, codv_nm STRING, chdr_id INT, chdr_nm STRING, main_scin_yn STRING, ptad_ipdv_cd STRING, "
    "mdcr_dt TIMESTAMP_NTZ, frst_dx_ymd DATE, adms_mcdp_cd INT, ldng_ymd DATE, frst_rgst_dt TIMESTAMP_NTZ, "
    "last_updt_dt TIMESTAMP_NTZ, dx_memo STRING"
)

# Hospital patient register: one row per patient.
PATIENTS = schema_of(
    "ptno STRING, btdt DATE, gend_cd STRING, ntnl_cd STRING, ntnl_nm STRING, zpcd INT, sido_nm STRING, "
    "sggu_nm STRING, bsis_adrs_nm STRING, ovrs_rsdt_yn STRING, deth_yn STRING, deth_ymd STRING, "
    "ptnt_infw_path_cd STRING, ptnt_infw_path_nm STRING, extc_dt TIMESTAMP_NTZ, ldng_ymd DATE, "
    "frst_rgst_dt TIMESTAMP_NTZ, last_updt_dt TIMESTAMP_NTZ, qlfc_acqs_ymd DATE, qlfc_lose_ymd DATE, "
    "prts_rsrn STRING"
)

# Loyalty-program member list.
MEMBERS = schema_of(
    "member_no BIGINT, national_id STRING, name STRING, sex STRING, age INT, nationality STRING, "
    "birthday STRING, phone STRING, address STRING, email STRING, points STRING"
)

# Telecom subscriber list.
SUBSCRIBERS = schema_of(
    "sub_id BIGINT, age INT, sex STRING, phone STRING, address STRING, company STRING, carrier STRING, "
    "bill STRING, membership STRING, period INT, combined STRING, height DOUBLE, weight DOUBLE"
)

# Company register.
COMPANIES = schema_of(
    "ccode STRING, no_biz BIGINT, nm_krcom STRING, yn_private INT, da_accbegin DATE, nm_ceo STRING, "
    "add_com STRING, da_build INT, da_year INT, da_mon INT, da_stamp TIMESTAMP_NTZ"
)

# Department code list.
DEPARTMENTS = schema_of("mcdp_cd INT, mcdp_abrv STRING, mcdp_nm STRING, ward_nm STRING")

SCHEMAS = {
    "diagnoses": DIAGNOSES,
    "patients": PATIENTS,
    "members": MEMBERS,
    "subscribers": SUBSCRIBERS,
    "companies": COMPANIES,
    "departments": DEPARTMENTS,
}


def check_schema(found: StructType, declared: StructType, where: str) -> None:
    """Raise ``ValueError`` if a declared column is missing or has another type."""
    have = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise ValueError(f"{where}: missing column(s) {missing}")
    wrong = [
        (f.name, have[f.name].simpleString(), f.dataType.simpleString())
        for f in declared.fields
        if have[f.name] != f.dataType
    ]
    if wrong:
        raise ValueError(f"{where}: column type(s) differ from the declaration: {wrong}")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema after checking the footers of all files against it."""
    try:
        found = spark.read.option("mergeSchema", True).parquet(path).schema
    except (PySparkException, Py4JJavaError) as error:
        if "merg" not in str(error).lower():
            raise
        raise ValueError(f"{path}: files differ in column types") from error
    check_schema(found, schema, path)
    return spark.read.schema(schema).parquet(path)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``, with its declared schema when there is one."""
    path = table_path(folder, name)
    if name in SCHEMAS:
        return read_parquet(spark, path, SCHEMAS[name])
    return spark.read.parquet(path)
