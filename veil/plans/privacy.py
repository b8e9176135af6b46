"""Privacy-model jobs: k-anonymity, l-diversity and t-closeness verdicts for the
subscriber list (QI age and sex) and the patient register (QI sex code and province)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veil.operators import privacy
from veil.sources.tables import read_table

SUBSCRIBER_QI = ["age", "sex"]
PATIENT_QI = ["gend_cd", "sido_nm"]


def subscriber_k_anonymity(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each subscriber's (age, sex) class size and whether it reaches k."""
    df = read_table(spark, folder, "subscribers")
    out = privacy.k_anonymity(df, SUBSCRIBER_QI, k)
    return out.select("sub_id", "class_size", "k_anonymity")


SUBSCRIBER_K_ANONYMITY_SQL = """
SELECT sub_id, count(*) OVER (PARTITION BY age, sex) AS class_size,
       CAST(count(*) OVER (PARTITION BY age, sex) >= 5 AS INTEGER) AS k_anonymity
FROM subscribers
"""


def subscriber_k_anonymity_per_column(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Fails a subscriber whose age or sex value alone is rarer than k."""
    df = read_table(spark, folder, "subscribers")
    out = privacy.k_anonymity(df, SUBSCRIBER_QI, k, scope="per_column")
    return out.select("sub_id", "k_anonymity")


SUBSCRIBER_K_ANONYMITY_PER_COLUMN_SQL = """
SELECT sub_id,
       CAST(count(*) OVER (PARTITION BY age) >= 5 AND count(*) OVER (PARTITION BY sex) >= 5 AS INTEGER)
           AS k_anonymity
FROM subscribers
"""


def subscriber_l_diversity(spark: SparkSession, folder: str, l: int = 3) -> DataFrame:
    """Distinct membership tiers in each subscriber's (age, sex) class, and whether they reach l."""
    df = read_table(spark, folder, "subscribers")
    out = privacy.l_diversity(df, SUBSCRIBER_QI, "membership", l)
    return out.select("sub_id", "l_value", "l_diversity")


SUBSCRIBER_L_DIVERSITY_SQL = """
WITH c AS (SELECT age, sex, count(DISTINCT membership) AS l_value FROM subscribers GROUP BY age, sex)
SELECT s.sub_id, c.l_value, CAST(c.l_value >= 3 AS INTEGER) AS l_diversity
FROM subscribers s JOIN c ON s.age IS NOT DISTINCT FROM c.age AND s.sex IS NOT DISTINCT FROM c.sex
"""


def subscriber_t_closeness(spark: SparkSession, folder: str, t: float = 0.1) -> DataFrame:
    """Total variation distance of each class's membership mix from the table's, within t or not."""
    df = read_table(spark, folder, "subscribers")
    out = privacy.t_closeness(df, SUBSCRIBER_QI, "membership", t)
    return out.select("sub_id", "t_distance", "t_closeness")


def subscriber_t_closeness_max_present(spark: SparkSession, folder: str, t: float = 0.1) -> DataFrame:
    """The largest share difference over tiers present in the class, within t or not."""
    df = read_table(spark, folder, "subscribers")
    out = privacy.t_closeness(df, SUBSCRIBER_QI, "membership", t, distance="max_present")
    return out.select("sub_id", "t_distance", "t_closeness")


def _t_sql(agg: str, t_num: int, t_den: int) -> str:
    """Class distances from integer counts; t = t_num / t_den is compared exactly."""
    return f"""
WITH total AS (SELECT count(*) AS n FROM subscribers),
     cls AS (SELECT age, sex, count(*) AS c FROM subscribers GROUP BY age, sex),
     val AS (SELECT membership, count(*) AS tv FROM subscribers WHERE membership IS NOT NULL GROUP BY membership),
     cv AS (SELECT age, sex, membership, count(*) AS cnt FROM subscribers
            WHERE membership IS NOT NULL GROUP BY age, sex, membership),
     d AS (SELECT cv.age, cv.sex, {agg} AS num
           FROM cv JOIN cls ON cv.age IS NOT DISTINCT FROM cls.age AND cv.sex IS NOT DISTINCT FROM cls.sex
                   JOIN val USING (membership), total
           GROUP BY cv.age, cv.sex),
     r AS (SELECT cls.age, cls.sex, coalesce(d.num, 0) AS num, CAST(cls.c AS HUGEINT) * total.n AS den
           FROM cls LEFT JOIN d ON cls.age IS NOT DISTINCT FROM d.age AND cls.sex IS NOT DISTINCT FROM d.sex,
                total)
SELECT s.sub_id, CAST(r.num AS DOUBLE) / CAST(r.den AS DOUBLE) AS t_distance,
       CAST(r.num * {t_den} <= r.den * {t_num} AS INTEGER) AS t_closeness
FROM subscribers s JOIN r ON s.age IS NOT DISTINCT FROM r.age AND s.sex IS NOT DISTINCT FROM r.sex
"""


_DIFF = "CAST(cv.cnt AS HUGEINT) * total.n - CAST(val.tv AS HUGEINT) * cls.c"
SUBSCRIBER_T_CLOSENESS_SQL = _t_sql(f"sum(greatest({_DIFF}, 0))", 1, 10)
SUBSCRIBER_T_CLOSENESS_MAX_PRESENT_SQL = _t_sql(f"max(abs({_DIFF}))", 1, 10)


def subscriber_weight_buckets(spark: SparkSession, folder: str, buckets: int = 10) -> DataFrame:
    """Weights cut into buckets holding equally many distinct values."""
    df = read_table(spark, folder, "subscribers").select("sub_id", "weight")
    return privacy.bucketize_distinct(df, "weight", buckets, output="bucket")


SUBSCRIBER_WEIGHT_BUCKETS_SQL = """
WITH d AS (SELECT weight, row_number() OVER (ORDER BY weight) - 1 AS i
           FROM (SELECT DISTINCT weight FROM subscribers WHERE weight IS NOT NULL)),
     n AS (SELECT count(*) AS n, least(10, count(*)) AS m FROM d),
     cuts AS (SELECT weight FROM d, n WHERE n.n > 0 AND i % (n.n // n.m) = 0
              AND i >= n.n // n.m AND i <= (n.m - 1) * (n.n // n.m))
SELECT sub_id, weight,
       CASE WHEN weight IS NULL THEN NULL
            ELSE CAST((SELECT count(*) FROM cuts WHERE cuts.weight <= s.weight) AS INTEGER) END AS bucket
FROM subscribers s
"""


def subscriber_weight_t_closeness(spark: SparkSession, folder: str, t: float = 0.05) -> DataFrame:
    """Ordered distance of each sex's weight distribution (10 distinct-value buckets) from the table's."""
    df = read_table(spark, folder, "subscribers")
    out = privacy.t_closeness_numeric(df, ["sex"], "weight", t, buckets=10)
    return out.select("sub_id", "t_distance", "t_closeness")


SUBSCRIBER_WEIGHT_T_CLOSENESS_SQL = """
WITH d AS (SELECT weight, row_number() OVER (ORDER BY weight) - 1 AS i
           FROM (SELECT DISTINCT weight FROM subscribers WHERE weight IS NOT NULL)),
     n AS (SELECT count(*) AS n, least(10, count(*)) AS m FROM d),
     cuts AS (SELECT weight FROM d, n WHERE n.n > 0 AND i % (n.n // n.m) = 0
              AND i >= n.n // n.m AND i <= (n.m - 1) * (n.n // n.m)),
     b AS (SELECT sex, (SELECT count(*) FROM cuts WHERE cuts.weight <= s.weight) AS j
           FROM subscribers s WHERE weight IS NOT NULL),
     total AS (SELECT count(*) AS tn FROM b),
     cls AS (SELECT sex, count(weight) AS nc FROM subscribers GROUP BY sex),
     grid AS (SELECT cls.sex, cls.nc, g.j FROM cls, n, range(0, 10) g(j) WHERE g.j < n.m),
     cb AS (SELECT sex, j, count(*) AS c FROM b GROUP BY sex, j),
     qb AS (SELECT j, count(*) AS q FROM b GROUP BY j),
     cells AS (SELECT grid.sex, grid.nc, grid.j,
                      CAST(coalesce(cb.c, 0) AS HUGEINT) * total.tn - CAST(coalesce(qb.q, 0) AS HUGEINT) * grid.nc AS diff
               FROM grid LEFT JOIN cb ON grid.sex IS NOT DISTINCT FROM cb.sex AND grid.j = cb.j
                         LEFT JOIN qb ON grid.j = qb.j, total),
     run AS (SELECT sex, nc, sum(diff) OVER (PARTITION BY sex ORDER BY j) AS cum FROM cells),
     per AS (SELECT sex, nc, sum(abs(cum)) AS num FROM run GROUP BY sex, nc),
     r AS (SELECT per.sex, CASE WHEN n.m <= 1 OR per.nc = 0 THEN 0.0
                                ELSE CAST(num AS DOUBLE) / CAST(CAST(per.nc AS HUGEINT) * total.tn * (n.m - 1) AS DOUBLE) END AS t_distance,
                  CASE WHEN n.m <= 1 OR per.nc = 0 THEN 1
                       ELSE CAST(num * 20 <= CAST(per.nc AS HUGEINT) * total.tn * (n.m - 1) AS INTEGER) END AS t_closeness
           FROM per, n, total)
SELECT s.sub_id, r.t_distance, CAST(r.t_closeness AS INTEGER) AS t_closeness
FROM subscribers s JOIN r ON s.sex IS NOT DISTINCT FROM r.sex
"""


def patients_k_then_l(spark: SparkSession, folder: str) -> DataFrame:
    """Patients checked for k = 5, then l = 2 on inflow path among the k survivors."""
    df = read_table(spark, folder, "patients")
    out = privacy.evaluate_models(
        df, [privacy.KAnonymity(PATIENT_QI, 5), privacy.LDiversity(PATIENT_QI, ["ptnt_infw_path_cd"], 2)]
    )
    return out.select("ptno", "failed_model")


PATIENTS_K_THEN_L_SQL = """
WITH k AS (SELECT *, count(*) OVER (PARTITION BY gend_cd, sido_nm) >= 5 AS k_ok FROM patients),
     l AS (SELECT gend_cd, sido_nm, count(DISTINCT ptnt_infw_path_cd) AS lv FROM k WHERE k_ok
           GROUP BY gend_cd, sido_nm)
SELECT k.ptno, CASE WHEN NOT k.k_ok THEN 'K' WHEN l.lv < 2 THEN 'L' END AS failed_model
FROM k LEFT JOIN l ON k.gend_cd IS NOT DISTINCT FROM l.gend_cd AND k.sido_nm IS NOT DISTINCT FROM l.sido_nm
"""


def patients_k_then_t(spark: SparkSession, folder: str) -> DataFrame:
    """Patients checked for k = 5, then t = 0.05 of inflow path by province among the survivors."""
    df = read_table(spark, folder, "patients")
    out = privacy.evaluate_models(
        df,
        [privacy.KAnonymity(PATIENT_QI, 5), privacy.TCloseness(["sido_nm"], ["ptnt_infw_path_cd"], 0.05)],
    )
    return out.select("ptno", "failed_model")


PATIENTS_K_THEN_T_SQL = """
WITH k AS (SELECT *, count(*) OVER (PARTITION BY gend_cd, sido_nm) >= 5 AS k_ok FROM patients),
     s AS (SELECT * FROM k WHERE k_ok),
     total AS (SELECT count(*) AS n FROM s),
     cls AS (SELECT sido_nm, count(*) AS c FROM s GROUP BY sido_nm),
     val AS (SELECT ptnt_infw_path_cd AS v, count(*) AS tv FROM s WHERE ptnt_infw_path_cd IS NOT NULL GROUP BY 1),
     cv AS (SELECT sido_nm, ptnt_infw_path_cd AS v, count(*) AS cnt FROM s
            WHERE ptnt_infw_path_cd IS NOT NULL GROUP BY 1, 2),
     d AS (SELECT cv.sido_nm, sum(greatest(CAST(cv.cnt AS HUGEINT) * total.n - CAST(val.tv AS HUGEINT) * cls.c, 0)) AS num
           FROM cv JOIN cls ON cv.sido_nm IS NOT DISTINCT FROM cls.sido_nm JOIN val USING (v), total
           GROUP BY cv.sido_nm),
     r AS (SELECT cls.sido_nm, coalesce(d.num, 0) * 20 <= CAST(cls.c AS HUGEINT) * total.n AS t_ok
           FROM cls LEFT JOIN d ON cls.sido_nm IS NOT DISTINCT FROM d.sido_nm, total)
SELECT k.ptno, CASE WHEN NOT k.k_ok THEN 'K' WHEN NOT r.t_ok THEN 'T' END AS failed_model
FROM k LEFT JOIN r ON k.sido_nm IS NOT DISTINCT FROM r.sido_nm
"""


def subscriber_class_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of (age, sex) and their rows by size band: how far the list is from k = 5 or 10."""
    df = read_table(spark, folder, "subscribers")
    return privacy.class_size_profile(df, SUBSCRIBER_QI, (2, 5, 10))


SUBSCRIBER_CLASS_SIZE_PROFILE_SQL = """
WITH c AS (SELECT age, sex, count(*) AS n FROM subscribers GROUP BY age, sex)
SELECT CASE WHEN n < 2 THEN '1' WHEN n < 5 THEN '2-4' WHEN n < 10 THEN '5-9' ELSE '10+' END AS size_band,
       count(*) AS classes, CAST(sum(n) AS BIGINT) AS rows, min(n) AS smallest
FROM c GROUP BY 1
"""
