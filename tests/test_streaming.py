"""Streaming jobs: exactly-once output across a stop and a restart."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from veil.sources.tables import DIAGNOSES
from veil.streaming import diagnoses as stream
from veil.streaming import holding


def _lines(spark, ids, ptno="AB12"):
    rows = []
    for i in ids:
        # Made-up diagnosis lines for the test.
        rows.append((i, 2_000_000_000 + i, 1, None if i % 5 == 0 else f" {ptno}{i % 3}", 100000 + (i % 2) * 200000,
                     "A", "dept", "X01", "8", "name", "이름", 1 + i % 2, "외래", 7, "doc", "Y", "O",
                     None, None, None, None, None, None, None))
    return spark.createDataFrame(rows, DIAGNOSES)


def _arrive(spark, source, ids, part):
    _lines(spark, ids).coalesce(1).write.mode("append").parquet(os.path.join(source, f"part={part}"))


def test_pseudonymized_feed_survives_restart(spark, scratch):
    source, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    os.makedirs(source)
    _arrive(spark, source, range(0, 10), 0)
    stream.run_until_done(stream.start_pseudonymized_lines(spark, source, out, ck, "s9"), 300)
    _arrive(spark, source, range(10, 25), 1)
    _arrive(spark, source, [3, 3], 2)  # repeated lines are kept, each once
    stream.run_until_done(stream.start_pseudonymized_lines(spark, source, out, ck, "s9"), 300)
    got = spark.read.parquet(out)
    assert got.columns == list(stream.FEED_COLUMNS)
    rows = got.collect()
    assert sorted(r["dx_id"] for r in rows) == sorted(list(range(25)) + [3, 3])
    for r in rows:
        if r["dx_id"] % 5 == 0:
            assert r["ptno"] is None
        else:
            raw = f"s9 AB12{r['dx_id'] % 3}s9".encode()
            assert r["ptno"] == hashlib.sha256(raw).hexdigest()


def test_class_counts_survive_restart(spark, scratch):
    source, table, ck = (os.path.join(scratch, x) for x in ("src", "table", "ck"))
    os.makedirs(source)
    _arrive(spark, source, range(0, 6), 0)
    stream.run_until_done(stream.start_class_counts(spark, source, table, ck, k=5, max_files_per_trigger=1), 300)
    first = {(r["mcdp_cd"], r["codv_cd"]): r["line_count"] for r in stream.read_published(spark, table).collect()}
    assert sum(first.values()) == 6
    _arrive(spark, source, range(6, 20), 1)
    stream.run_until_done(stream.start_class_counts(spark, source, table, ck, k=5, max_files_per_trigger=1), 300)
    got = stream.read_published(spark, table)
    want = _lines(spark, range(20)).groupBy("mcdp_cd", "codv_cd").agg(F.count(F.lit(1)).alias("line_count"))
    assert sorted(got.select("mcdp_cd", "codv_cd", "line_count").collect()) == sorted(want.collect())
    assert all(r["k_anonymity"] == int(r["line_count"] >= 5) for r in got.collect())
    # A stream that starts anew numbers its batches from 0; its table is the newest all the same.
    later = os.path.join(scratch, "later")
    os.makedirs(later)
    _arrive(spark, later, range(3), 0)
    stream.run_until_done(stream.start_class_counts(spark, later, table, ck + "-new", k=5), 300)
    assert sum(r["line_count"] for r in stream.read_published(spark, table).collect()) == 3


def _dated_lines(spark, items):
    # Made-up diagnosis lines: (line id, care time) pairs.
    rows = []
    for i, (dx, care) in enumerate(items):
        rows.append((dx, 2_000_000_000 + i, 1, "AB12", 100000, "A", "dept", "X01", "8", "name", "이름", 1, "외래",
                     7, "doc", "Y", "O", care, None, None, None, None, None, None))
    return spark.createDataFrame(rows, DIAGNOSES)


def test_settled_months_are_published_and_corrected(spark, scratch):
    import datetime as dt
    import time

    source, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    os.makedirs(source)
    jan, mar, jun = dt.datetime(2020, 1, 10), dt.datetime(2020, 3, 3), dt.datetime(2020, 6, 20)
    _dated_lines(spark, [(1, jan), (2, jan), (3, mar)]).coalesce(1).write.parquet(os.path.join(source, "p0"))

    def run():
        q = stream.start_monthly_class_counts(spark, os.path.join(source, "*"), out, ck, k=2, lateness="40 days",
                                              max_files_per_trigger=1)
        stream.run_until_done(q, 300)
        return sorted((r["care_month"], r["line_count"], r["k_anonymity"]) for r in stream.read_published(spark, out).collect())

    # Latest month end 2020-04-01, mark 2020-02-21: only January is final.
    assert run() == [(dt.date(2020, 1, 1), 2, 1)]
    time.sleep(1)
    # A line of March and one of June arrive, and a late one of January.
    _dated_lines(spark, [(4, mar), (5, jun), (6, jan)]).coalesce(1).write.parquet(os.path.join(source, "p1"))
    # Latest month end 2020-07-01, mark 2020-05-22: March is settled too; January's size is corrected.
    assert run() == [(dt.date(2020, 1, 1), 3, 1), (dt.date(2020, 3, 1), 2, 1)]


def _class_lines(spark, items):
    # Made-up diagnosis lines: (line id, patient, department, diagnosis).
    rows = [(dx, 1, 1, ptno, dept, "A", "dept", code, "8", "name", "이름", 1, "외래", 7, "doc", "Y", "O", None, None, None, None, None, None, None)
            for dx, ptno, dept, code in items]
    return spark.createDataFrame(rows, DIAGNOSES)


def test_lines_are_held_until_enough_patients_share_their_class(spark, scratch, monkeypatch):
    source, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    os.makedirs(source)

    def run(part, items):
        _class_lines(spark, items).coalesce(1).write.parquet(os.path.join(source, f"part={part}"))
        stream.run_until_done(holding.start_release_when_shared(spark, source, out, ck, k=3), 300)
        released = holding.read_released(spark, out)
        assert released.columns == list(holding.HELD_COLUMNS)
        return sorted(r["dx_id"] for r in released.collect())

    # " a1" and "A1 " are one patient, and a missing number is none.
    first = [(1, " a1", 7, "X"), (2, "A1 ", 7, "X"), (3, "b2", 7, "X"), (4, None, 7, "X"), (5, "c3", 8, "X"), (5, "c3", 8, "X")]
    assert run(0, first) == []
    assert run(1, [(6, "c3", 7, "X"), (7, "d4", 8, "X")]) == [1, 2, 3, 4, 6]
    # An open class releases at once; the job stops before the lines have moved to the output.
    publish = holding._Folders.publish
    monkeypatch.setattr(holding._Folders, "publish", lambda *_: 1 / 0)
    with pytest.raises(Exception, match="ZeroDivision|division"):
        run(2, [(8, None, 7, "X"), (9, "e5", 8, "X"), (10, "e5", 9, "X")])
    assert sorted(r["dx_id"] for r in holding.read_released(spark, out).collect()) == [1, 2, 3, 4, 6]
    monkeypatch.setattr(holding._Folders, "publish", publish)
    assert run(3, [(11, "a1", 8, "X"), (12, "f6", 9, "X")]) == [1, 2, 3, 4, 5, 5, 6, 7, 8, 9, 11]
    # Another stop, before the state is complete.
    seen = holding.seen_classes
    monkeypatch.setattr(holding, "seen_classes", lambda *_: 1 / 0)
    with pytest.raises(Exception, match="ZeroDivision|division"):
        run(4, [(13, "a1", 9, "X")])
    monkeypatch.setattr(holding, "seen_classes", seen)
    assert run(5, [(14, "zz", 99, "X")]) == [*range(1, 6), *range(5, 14)]
