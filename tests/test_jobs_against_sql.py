"""Every job with reference SQL gives the same rows as DuckDB, on sf0.01 and on the odd tables."""

import importlib
import os

import pytest

from oracle import assert_same, duck

MODULES = ["preparation", "suppression", "statistics", "generalization", "pseudonymization",
           "randomization", "privacy", "previews", "releases", "diagnoses", "anonymization"]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"veil.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and name.isupper():
                fn = getattr(mod, name[:-4].lower(), None)
                if fn is not None:
                    yield pytest.param(fn, getattr(mod, name), id=f"{m}.{name[:-4].lower()}")


CASES = list(_cases())


@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql_on_odd_tables(spark, job, sql):
    root = os.environ.get("TEST_DATA_DIR")
    odd = os.path.join(root or "", "odd")
    if not root or not os.path.isdir(odd):
        pytest.skip("odd tables not available")
    assert_same(job(spark, odd), duck(odd), sql)
