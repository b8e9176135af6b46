"""Jobs that make tables safe to share, or measure how safe they are.

Members and subscribers are brought to k-anonymity by generalizing whole columns
or by splitting the table into classes; points are averaged over neighbours;
counts get noise. Two jobs look at the risk: which columns hold identifiers, and
how many patients a known list of people would single out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.functions.numeric import fixed_width_label
from veil.functions.text import person_key
from veil.operators import lattice, linkage, noise, partition, profile, statistics
from veil.sources.checkpoints import removing_checkpoints
from veil.sources.files import write_parquet
from veil.sources.tables import read_table

K = 5


def subscribers_k_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Bills with the ranges of age and contract months in each subscriber's class of five or more."""
    df = read_table(spark, folder, "subscribers").select("sub_id", "age", "period", "bill")
    out = partition.k_partition(df, ["age", "period"], K)
    return out.select("sub_id", "age_low", "age_high", "period_low", "period_high", "class_size", "bill")


# ------------------------------------------------------------- generalized members


def _member_levels() -> dict:
    """Age by decades and address by its first words, down to nothing."""
    words = F.split(F.regexp_replace("address", r"(?U)^\s+|\s+$", ""), r"(?U)\s+")
    start = F.when(F.col("address").isNotNull(), F.array_join(F.slice(words, 1, 2), " "))
    return {
        "age": [F.col("age").cast("string"), fixed_width_label(F.col("age"), 20, 70, 10), F.lit("*")],
        "address": [F.col("address"), start, words[0], F.lit("*")],
    }


def _members(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "members").select("sex", "age", "address", "points")


def members_generalization(spark: SparkSession, folder: str) -> lattice.Generalization | None:
    """The least coarse levels of age and address at which 95 % of the members are 5-anonymous."""
    return lattice.least_generalization(_members(spark, folder), _member_levels(), ["sex"], K, most_withheld=0.05)


def members_generalize_to_k(spark: SparkSession, folder: str) -> DataFrame:
    """Sex, age, address and points of the members at those levels, without the others."""
    chosen = members_generalization(spark, folder)
    return lattice.generalized(_members(spark, folder), _member_levels(), ["sex"], K, chosen)


@removing_checkpoints()
def write_members_generalized(spark: SparkSession, folder: str, output: str) -> lattice.Generalization | None:
    """Write the release and return the chosen levels and the number of withheld members."""
    chosen = members_generalization(spark, folder)
    write_parquet(lattice.generalized(_members(spark, folder), _member_levels(), ["sex"], K, chosen), output)
    return chosen


MEMBERS_GENERALIZE_TO_K_SQL = r"""
WITH m AS (SELECT sex, age, address, points, regexp_split_to_array(trim(address), '\s+') AS w FROM members),
     a AS (SELECT unnest([0, 1, 2]) AS al), b AS (SELECT unnest([0, 1, 2, 3]) AS bl),
     g AS (SELECT al, bl, sex, points,
                  CASE al WHEN 0 THEN CAST(age AS VARCHAR) WHEN 2 THEN '*'
                       ELSE CASE WHEN age < 20 THEN '<20' WHEN age >= 70 THEN '>=70' WHEN age IS NULL THEN NULL
                                 ELSE '[' || (age // 10 * 10) || '~' || (age // 10 * 10 + 10) || ')' END END AS age,
                  CASE bl WHEN 0 THEN address WHEN 1 THEN array_to_string(w[1:2], ' ') WHEN 2 THEN w[1] ELSE '*' END AS address
           FROM m, a, b),
     n AS (SELECT *, count(*) OVER (PARTITION BY al, bl, sex, age, address) AS size FROM g),
     j AS (SELECT al, bl, count(*) FILTER (size < 5) AS withheld, count(*) AS total FROM n GROUP BY al, bl),
     c AS (SELECT al, bl FROM j WHERE 20 * withheld <= total ORDER BY al + bl, withheld, al LIMIT 1)
SELECT sex, age, address, points FROM n JOIN c USING (al, bl) WHERE size >= 5
"""


# ------------------------------------------------------------- single values


def microaggregate_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's points as the mean of at least five neighbouring values."""
    df = read_table(spark, folder, "members").select("member_no", "points")
    df = df.withColumn("points", F.replace("points", F.lit(","), F.lit("")).try_cast("double"))
    return statistics.replace_with_neighbour_mean(df, "points", 5, "member_no")


MICROAGGREGATE_POINTS_SQL = """
WITH v AS (SELECT member_no, TRY_CAST(replace(points, ',', '') AS DOUBLE) AS p FROM members),
     n AS (SELECT member_no, p, row_number() OVER (ORDER BY p, member_no) - 1 AS i, count(*) OVER () AS n
           FROM v WHERE p IS NOT NULL),
     g AS (SELECT member_no, avg(p) OVER (PARTITION BY least(i // 5, greatest(n // 5, 1) - 1)) AS points FROM n)
SELECT member_no, g.points FROM v LEFT JOIN g USING (member_no)
"""


def department_patients_private(spark: SparkSession, folder: str) -> DataFrame:
    """Patients per department with Laplace noise (epsilon 1).

    Each patient counts once, in the department with most of their lines (the
    smallest code if several have), so that one patient changes one count by one.
    """
    departments = read_table(spark, folder, "departments").select("mcdp_cd", "mcdp_nm")
    lines = read_table(spark, folder, "diagnoses").select(person_key(F.col("ptno")).alias("patient"), "mcdp_cd").where("patient is not null")
    lines = lines.groupBy("patient", "mcdp_cd").agg(F.count("*").alias("n")).join(departments.select("mcdp_cd"), "mcdp_cd")
    main = lines.groupBy("patient").agg((-F.max(F.struct("n", (-F.col("mcdp_cd")).alias("code"))).code).alias("mcdp_cd"))
    counts = main.groupBy("mcdp_cd").agg(F.count("*").alias("patients"))
    counted = departments.join(counts, "mcdp_cd", "left").fillna(0, ["patients"])
    return noise.add_laplace_noise(counted, "patients", "mcdp_cd", sensitivity=1, epsilon=1)


# ------------------------------------------------------------- risk


SCANNED_TABLES = ("diagnoses", "patients", "members", "subscribers", "companies")


def identifier_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the raw tables: NULLs, different values, and rows with phone, email or resident numbers."""
    profiles = [profile.profile_columns(read_table(spark, folder, name)).select(F.lit(name).alias("table_name"), "*") for name in SCANNED_TABLES]
    return reduce(DataFrame.union, profiles)


def linkage_attack(spark: SparkSession, folder: str) -> DataFrame:
    """For each patient, the members and patients alike in sex, birth year and province.

    A patient is ``linked`` if exactly one member is, and no other patient:
    whoever holds the member list would know who that is.
    """
    code = F.upper(F.regexp_replace("gend_cd", r"(?U)^\s+|\s+$", ""))
    patients = read_table(spark, folder, "patients").select(
        "ptno",
        F.when(code.isin("M", "1"), "M").when(code.isin("F", "2"), "F").alias("sex"),
        F.date_format("btdt", "yy").alias("birth_year"),
        F.col("sido_nm").alias("province"),
    )
    members = read_table(spark, folder, "members").select(
        F.when(F.col("sex") == "남", "M").when(F.col("sex") == "여", "F").alias("sex"),
        F.left("national_id", F.lit(2)).alias("birth_year"),
        F.regexp_extract("address", r"(?U)^\s*(\S+)", 1).alias("province"),
    )
    counts = linkage.linkage_counts(patients, members, ["sex", "birth_year", "province"])
    linked = ((F.col("known_matches") == 1) & (F.col("released_matches") == 1)).cast("int").alias("linked")
    return counts.select("ptno", F.col("known_matches").alias("member_matches"), F.col("released_matches").alias("patient_matches"), linked)


LINKAGE_ATTACK_SQL = r"""
WITH p AS (SELECT ptno, CASE WHEN upper(trim(gend_cd)) IN ('M', '1') THEN 'M' WHEN upper(trim(gend_cd)) IN ('F', '2') THEN 'F' END AS sex,
                  strftime(btdt, '%y') AS yy, sido_nm AS province FROM patients),
     m AS (SELECT CASE sex WHEN '남' THEN 'M' WHEN '여' THEN 'F' END AS sex, left(national_id, 2) AS yy,
                  regexp_extract(address, '^\s*(\S+)', 1) AS province FROM members),
     mc AS (SELECT sex, yy, province, count(*) AS n FROM m GROUP BY ALL), pc AS (SELECT sex, yy, province, count(*) AS n FROM p GROUP BY ALL)
SELECT ptno, coalesce(mc.n, 0) AS member_matches, coalesce(pc.n, 0) AS patient_matches,
       CAST(coalesce(mc.n, 0) = 1 AND coalesce(pc.n, 0) = 1 AS INTEGER) AS linked
FROM p LEFT JOIN mc USING (sex, yy, province) LEFT JOIN pc USING (sex, yy, province)
"""
