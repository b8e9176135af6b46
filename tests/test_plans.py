"""Plan shape of the jobs: built-in expressions only, pruned scans, pushed filters."""

import importlib

import pytest

MODULES = ["preparation", "suppression", "statistics", "generalization", "pseudonymization",
           "randomization", "privacy", "previews", "releases", "diagnoses"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInArrow", "PythonUDF")


def _jobs():
    for m in MODULES:
        mod = importlib.import_module(f"veil.plans.{m}")
        for name in sorted(dir(mod)):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and not name.startswith(("_", "write_")):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "folder"):
                    yield pytest.param(fn, id=f"{m}.{name}")


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString() + df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", list(_jobs()))
def test_no_python_in_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for node in PYTHON_NODES:
        assert node not in plan


def test_projection_reaches_scan(spark, sf0001):
    from veil.plans import preparation

    plan = preparation.patient_core_columns(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<ptno:string,btdt:date,gend_cd:string>" in plan


def test_filter_reaches_scan(spark, sf0001):
    from veil.plans import preparation

    plan = preparation.inpatient_lines_upper_departments(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(codv_cd), IsNotNull(mcdp_cd), EqualTo(codv_cd,2)" in plan


def test_statistics_are_subqueries_not_driver_values(spark, sf0001):
    from veil.plans import statistics

    plan = statistics.member_ages_mean(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "scalar-subquery" in plan.lower() or "subquery" in plan.lower()


def test_hot_class_join_back_is_split_by_adaptive_execution(spark):
    from pyspark.sql import functions as F

    from veil.operators import privacy

    # One class holds a third of the rows; broadcasts are off so the join back shuffles.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = spark.range(300000).select(
            F.col("id"),
            F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 5000).cast("string")).alias("q"),
        )
        out = privacy.k_anonymity(df, ["q"], 5)
        rows = out.collect()
        assert len(rows) == 300000
        assert {r["class_size"] for r in rows if r["q"] == "hot"} == {100000}
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "skew=true" in plan
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
