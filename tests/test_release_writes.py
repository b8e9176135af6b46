"""Release writers: the folders they write, and reruns that replace earlier output."""

import glob
import os

import pytest

from veil.plans import releases
from veil.sources import checkpoints


def copies(spark):
    """Checkpoints that lie in the session's folder."""
    folder = checkpoints.checkpoint_dir(spark).removeprefix("file:")
    return set(glob.glob(f"{folder}/rdd-*"))


def test_no_copy_of_the_rows_outlives_a_write_job(spark, sf0001, scratch):
    before = copies(spark)
    releases.write_diagnoses_release(spark, sf0001, os.path.join(scratch, "dx"))
    assert copies(spark) <= before
    kept = checkpoints.materialize(spark.range(3))
    assert len(copies(spark) - before) == 1
    with pytest.raises(ZeroDivisionError), checkpoints.removing_checkpoints():
        checkpoints.materialize(spark.range(4))
        assert len(copies(spark) - before) == 2
        1 / 0
    assert len(copies(spark) - before) == 1 and kept.count() == 3


def test_privacy_check_writes_both_sides(spark, sf0001, scratch):
    out = os.path.join(scratch, "check")
    releases.write_subscriber_privacy_check(spark, sf0001, out)
    passing = spark.read.parquet(os.path.join(out, "passing"))
    failing = spark.read.parquet(os.path.join(out, "failing"))
    total = spark.read.parquet(os.path.join(sf0001, "subscribers.parquet")).count()
    assert passing.count() + failing.count() == total
    assert "failed_model" not in passing.columns
    assert {r[0] for r in failing.select("failed_model").distinct().collect()} <= {"K", "L"}
    ids = [r[0] for r in passing.select("sub_id").union(failing.select("sub_id")).collect()]
    assert len(ids) == len(set(ids)) == total


def test_diagnoses_release_rerun_replaces_with_identical_output(spark, sf0001, scratch):
    out = os.path.join(scratch, "dx")
    releases.write_diagnoses_release(spark, sf0001, out)
    first = sorted(map(tuple, spark.read.parquet(out).collect()), key=repr)
    releases.write_diagnoses_release(spark, sf0001, out)
    second = sorted(map(tuple, spark.read.parquet(out).collect()), key=repr)
    assert first == second
    assert len(first) == spark.read.parquet(os.path.join(sf0001, "diagnoses.parquet")).count()


def test_member_and_patient_releases_keep_only_passing_rows(spark, sf0001, scratch):
    members = os.path.join(scratch, "members")
    releases.write_members_release(spark, sf0001, members)
    want = releases.members_release_verdict(spark, sf0001).where("failed_model IS NULL").count()
    assert spark.read.parquet(members).count() == want
    patients = os.path.join(scratch, "patients")
    releases.write_patients_release(spark, sf0001, patients)
    assert spark.read.parquet(patients).where("k_anonymity <> 1").count() == 0
    chain = os.path.join(scratch, "chain")
    releases.write_members_release_chain(spark, sf0001, chain)
    assert "national_id" not in spark.read.parquet(chain).columns
