"""Classes, averages, noise, registers and risk measures against plain versions. All people and numbers are made up for the tests."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from oracle import duck
from veil.operators import lattice, linkage, noise, partition, profile, statistics, surrogates
from veil.plans import anonymization, research


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(os.environ.get("TEST_DATA_DIR") or "", request.param)
    if not os.environ.get("TEST_DATA_DIR") or not os.path.isdir(path):
        pytest.skip(f"{path} not available")
    return path


# ------------------------------------------------------------- splitting into classes


def plain_partition(points, k):
    """The class of each combination of values, splitting one class after another."""
    spans = [max(p[i] for p in points) - min(p[i] for p in points) for i in range(len(points[0]))]
    found, waiting = {}, [Counter(points)]
    while waiting:
        rows = waiting.pop()
        total = sum(rows.values())
        ranges = [(min(p[i] for p in rows), max(p[i] for p in rows)) for i in range(len(spans))]
        for i in sorted(range(len(spans)), key=lambda i: (-Fraction(ranges[i][1] - ranges[i][0], spans[i] or 1), i)):
            median = next(v for v in sorted({p[i] for p in rows}) if 2 * sum(n for p, n in rows.items() if p[i] <= v) >= total)
            low = Counter({p: n for p, n in rows.items() if p[i] <= median})
            if k <= sum(low.values()) <= total - k:
                waiting += [low, rows - low]
                break
        else:
            found.update(dict.fromkeys(rows, (*ranges, total)))
    return found


def test_k_partition_equals_plain_splits(spark):
    draw = random.Random(3)
    rows = [(i, draw.choice([None, *range(9)]), draw.choice([0, 0, 0, 5, 7, 1000]), draw.randrange(3), "x") for i in range(300)]
    df = spark.createDataFrame(rows, "id long, a int, b long, `c d` int, v0 string")
    out = partition.k_partition(df, ["a", "b", "c d"], 4)
    assert out.columns == ["id", "a", "b", "c d", "v0", "a_low", "a_high", "b_low", "b_high", "c d_low", "c d_high", "class_size"]
    want = plain_partition([(a or 0, b, c) for _, a, b, c, _ in rows], 4)
    assert len(want) > 20
    got = {r["id"]: ((r["a_low"], r["a_high"]), (r["b_low"], r["b_high"]), (r["c d_low"], r["c d_high"]), r["class_size"]) for r in out.collect()}
    assert got == {i: want[a or 0, b, c] for i, a, b, c, _ in rows}


def test_k_partition_of_few_and_no_rows(spark):
    few = spark.createDataFrame([(1, 5), (2, 9)], "id long, a int")
    assert sorted(map(tuple, partition.k_partition(few, ["a"], 5).collect())) == [(1, 5, 5, 9, 2), (2, 9, 5, 9, 2)]
    assert partition.k_partition(few.limit(0), ["a"], 5).collect() == []


def test_subscribers_k_partition(spark, folder):
    source = dict((i, (a or 0, p or 0, b)) for i, a, p, b in duck(folder).sql("SELECT sub_id, age, period, bill FROM subscribers").fetchall())
    want = plain_partition([v[:2] for v in source.values()], 5)
    out = anonymization.subscribers_k_partition(spark, folder)
    assert dict(out.dtypes) == {"sub_id": "bigint", "age_low": "int", "age_high": "int", "period_low": "int", "period_high": "int", "class_size": "bigint", "bill": "string"}
    rows = out.collect()
    assert len(rows) == len(source)
    for sub_id, a, b, c, d, size, bill in rows:
        age, period, its_bill = source[sub_id]
        assert ((a, b), (c, d), size) == want[age, period] and bill == its_bill and size >= 5


# ------------------------------------------------------------- generalizing columns


def test_least_generalization(spark):
    rows = [("f", 31, "x"), ("f", 34, "x"), ("f", 38, "x"), ("m", 52, "y"), ("m", 52, "z"), ("m", None, None)]
    df = spark.createDataFrame(rows, "sex string, age int, place string")
    levels = {"age": [F.col("age").cast("string"), (F.floor(F.col("age") / 10) * 10).cast("string"), F.lit("*")], "place": [F.col("place"), F.lit("*")]}

    def choose(share):
        return lattice.least_generalization(df, levels, ["sex"], 2, share)

    assert choose(1.0) == lattice.Generalization({"age": 0, "place": 0}, 6, 6)
    assert choose(0.5) == lattice.Generalization({"age": 1, "place": 0}, 3, 6)
    assert choose(0.2) == lattice.Generalization({"age": 1, "place": 1}, 1, 6)
    assert choose(0.1) == lattice.Generalization({"age": 2, "place": 1}, 0, 6)
    kept = lattice.generalized(df, levels, ["sex"], 2, choose(0.2))
    assert sorted(map(tuple, kept.collect())) == [("f", "30", "*")] * 3 + [("m", "50", "*")] * 2
    # One person can't be hidden, and nobody needs to be in an empty table.
    assert lattice.least_generalization(df.limit(1), levels, ["sex"], 2, 0.5) is None
    assert lattice.generalized(df, levels, ["sex"], 2, None).count() == 0
    assert lattice.least_generalization(df.limit(0), levels, ["sex"], 2) == lattice.Generalization({"age": 0, "place": 0}, 0, 0)


def test_members_generalized_are_written_and_reported(spark, folder, scratch):
    chosen = anonymization.write_members_generalized(spark, folder, f"{scratch}/out")
    assert chosen.withheld <= 0.05 * chosen.rows
    assert spark.read.parquet(f"{scratch}/out").count() == chosen.rows - chosen.withheld


# ------------------------------------------------------------- averages and noise


@pytest.mark.parametrize("n", [0, 1, 4, 5, 9, 10, 53])
def test_neighbour_mean(spark, n):
    draw = random.Random(n)
    values = [(i, float(draw.randrange(12)), 7) for i in range(n)]
    df = spark.createDataFrame([*values, (900, None, 7), (901, None, 7)], "id long, v double, __pos int")
    got = {r["id"]: r["v"] for r in statistics.replace_with_neighbour_mean(df, "v", 5, "id").collect()}
    order = sorted(values, key=lambda r: (r[1], r[0]))
    want: dict = {900: None, 901: None}
    for g in range(max(1, n // 5)):
        group = order[5 * g : 5 * g + 5] if g < n // 5 - 1 else order[5 * g :]
        want |= {i: pytest.approx(sum(v for _, v, _ in group) / len(group)) for i, _, _ in group}
    assert got == want


def test_laplace_noise_has_its_mean_and_spread_and_never_repeats(spark):
    df = spark.range(20_000).select("id", F.lit(100).cast("long").alias("n"))
    once, again = ({r["id"]: r["n"] - 100 for r in noise.add_laplace_noise(df, "n", "id").collect()} for _ in range(2))
    differences = list(once.values())
    assert abs(sum(differences) / 20_000) < 0.06
    assert 0.9 < sum(map(abs, differences)) / 20_000 < 1.05  # 0.96 once rounded to whole numbers
    assert max(map(abs, differences)) <= 30 and len(set(differences)) > 12
    assert sum(once[i] == again[i] for i in once) < 0.4 * 20_000
    wide = [r["n"] - 100 for r in noise.add_laplace_noise(df, "n", "id", epsilon=0.1).collect()]
    assert 9.5 < sum(map(abs, wide)) / 20_000 < 10.5
    assert "secret" not in noise.add_laplace_noise(df, "n", "id")._jdf.queryExecution().toString()


def test_department_patients(spark, folder):
    true = duck(folder).sql("""
        WITH l AS (SELECT lower(trim(ptno)) AS p, mcdp_cd, count(*) AS n FROM diagnoses JOIN departments USING (mcdp_cd) WHERE ptno IS NOT NULL GROUP BY ALL),
             m AS (SELECT p, first(mcdp_cd ORDER BY n DESC, mcdp_cd) AS mcdp_cd FROM l GROUP BY p)
        SELECT d.mcdp_cd, mcdp_nm, count(p) FROM departments d LEFT JOIN m USING (mcdp_cd) GROUP BY ALL""").fetchall()
    rows = anonymization.department_patients_private(spark, folder).collect()
    assert len(rows) == len(true)
    differences = {(r["mcdp_cd"], r["mcdp_nm"]): r["patients"] for r in rows}
    differences = [differences[code, name] - n for code, name, n in true]
    assert 0 < max(map(abs, differences)) <= 30
    assert abs(sum(differences)) / len(true) < 1.2


# ------------------------------------------------------------- surrogates


def test_register_keeps_what_it_gave(spark, scratch):
    def extend(names):
        rows = surrogates.extend_register(spark.createDataFrame([(n,) for n in names], "p string"), f"{scratch}/register").collect()
        assert len(rows) == len({r["person"] for r in rows})
        return {r["person"]: (r["number"], r["shift"]) for r in rows}

    first = extend([f"p{i}" for i in range(300)] + ["p1", None])
    second = extend(["p1", "new", None, "newer"])
    assert first.items() <= second.items() and set(second) - set(first) == {"new", "newer"}
    assert {n for n, _ in first.values()} == {None, *range(1, 301)} and first[None][0] is None
    assert {second["new"][0], second["newer"][0]} == {301, 302}
    shifts = [s for _, s in first.values()]
    assert all(1 <= abs(s) <= 365 for s in shifts) and len(set(shifts)) > 150
    # Numbers don't follow the order of the names.
    assert [n for _, (n, _) in sorted((p, v) for p, v in first.items() if p)] != list(range(1, 301))


def test_research_extract(spark, folder, scratch):
    source = duck(folder).sql("SELECT dx_id, lower(trim(ptno)) AS p, mcdp_cd, scin_cd, mdcr_dt, frst_dx_ymd, dx_memo FROM diagnoses").fetchall()
    research.write_research_extract(spark, folder, f"{scratch}/out", f"{scratch}/register")
    rows = spark.read.parquet(f"{scratch}/out").collect()
    person = {s[0]: s[1] for s in source}
    numbers, shifts = defaultdict(set), {r["person"]: r["shift"] for r in surrogates.read_register(spark, f"{scratch}/register").collect()}
    for r in rows:
        numbers[person[r["dx_id"]]].add(r["patient_no"])
    assert numbers.pop(None, {None}) == {None}
    assert all(len(n) == 1 for n in numbers.values()) and len(set().union(*numbers.values())) == len(numbers)

    def moved(dx_id, p, dept, code, care, first, memo):
        days = dt.timedelta(shifts[p])
        return dx_id, dept, code, care + days, first + days, memo

    import re

    masked = [(*s[:6], s[6] and re.sub(r"(?<![0-9])010-?[0-9]{4}-?[0-9]{4}(?![0-9])", lambda m: re.sub("[0-9]", "*", m[0]), s[6])) for s in source]
    assert Counter(moved(*s) for s in masked) == Counter((r["dx_id"], r["mcdp_cd"], r["scin_cd"], r["mdcr_dt"], r["frst_dx_ymd"], r["dx_memo"]) for r in rows)
    again = research.diagnoses_research_extract(spark, folder, f"{scratch}/register").collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))


# ------------------------------------------------------------- risk


def test_profile_finds_identifiers(spark):
    rows = [("010-1234-5678", 1, -0.0), ("call 010 1234_5678!", 1, 0.0), ("9010-1234-5678", 2, None), ("a.b@c.d and 123456-1234567", None, 1.5), (None, 1012345678, 2.5)]
    out = {r[0]: tuple(r)[1:] for r in profile.profile_columns(spark.createDataFrame(rows, "t string, `n.m` long, d double")).collect()}
    assert out == {"t": (5, 1, 4, 2, 1, 1), "n.m": (5, 1, 3, 0, 0, 0), "d": (5, 1, 3, 0, 0, 0)}
    empty = profile.profile_columns(spark.createDataFrame([], "t string, n long")).collect()
    assert {tuple(r) for r in empty} == {("t", 0, 0, 0, 0, 0, 0), ("n", 0, 0, 0, 0, 0, 0)}


def test_identifier_scan(spark, folder):
    con, want = duck(folder), set()
    patterns = [r"(^|[^0-9])010[-_ ]?[0-9]{4}[-_ ]?[0-9]{4}([^0-9]|$)", r"[A-Za-z0-9._-]+@[A-Za-z0-9]+\.[A-Za-z0-9]+", r"(^|[^0-9])[0-9]{6}-[0-9]{7}([^0-9]|$)"]
    for table in anonymization.SCANNED_TABLES:
        for name, kind, *_ in con.sql(f"DESCRIBE {table}").fetchall():
            hits = [f"count(*) FILTER (regexp_matches({name}, '{p}'))" if kind == "VARCHAR" else "0" for p in patterns]
            want.add((table, name, *con.sql(f"SELECT count(*), count(*) - count({name}), count(DISTINCT {name}), {', '.join(hits)} FROM {table}").fetchall()[0]))
    assert {tuple(r) for r in anonymization.identifier_scan(spark, folder).collect()} == want


def test_linkage_counts_join_counts_only(spark):
    released = spark.createDataFrame([(1, "a", 1), (2, "a", 1), (3, "b", 2), (4, None, 2), (5, "c", 3)], "id long, x string, y int")
    known = spark.createDataFrame([("a", 1)] * 3 + [("b", 2), (None, 2), ("d", 4)], "x string, y int")
    got = {tuple(r) for r in linkage.linkage_counts(released, known, ["x", "y"]).select("id", "known_matches", "released_matches").collect()}
    assert got == {(1, 3, 2), (2, 3, 2), (3, 1, 1), (4, 0, 0), (5, 0, 1)}
