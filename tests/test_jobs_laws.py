"""Jobs whose result is not fixed: checked by their laws on the real tables."""

import os
import string
from collections import Counter

import pytest

from oracle import duck
from veil.plans import generalization, preparation, pseudonymization, randomization, releases, statistics


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not available")
    return path


def _sql(folder, sql):
    return duck(folder).sql(sql).fetchall()


ALNUM = set(string.ascii_letters + string.digits)


def _round_half_away(x: int, unit: int) -> int:
    q, r = divmod(abs(x), unit)
    q += 1 if 2 * r >= unit else 0
    return (q if x >= 0 else -q) * unit


def test_diagnoses_release(spark, folder):
    out = releases.diagnoses_release(spark, folder)
    assert [f"{n}:{t}" for n, t in out.dtypes][:6] == [
        "dx_id:bigint", "mdrp_no:double", "ptnt_scin_sno:bigint", "ptno:string", "mcdp_cd:string", "mcdp_abrv:string"
    ]
    rows = out.collect()
    src = _sql(folder, "SELECT dx_id, scin_cd, scin_nm, ptno, adms_mcdp_cd, chdr_id, mcdp_cd FROM diagnoses")
    assert len(rows) == len(src)
    # Columns with a fixed rule, compared as a multiset keyed by line id.
    want = Counter(
        (d, None if p is None else "".join(p[i] for i in (0, 2) if i < len(p)),
         None if a is None else 2 * a, _round_half_away(c, 100))
        for d, _, _, p, a, c, _ in src
    )
    got = Counter((r["dx_id"], r["ptno"], r["adms_mcdp_cd"], r["chdr_id"]) for r in rows)
    assert got == want
    assert {r["mcdp_cd"] for r in rows} <= {"<100000", ">=400000", "[100000~300000)", "[300000~500000)"}
    # Random text of the same length, and a shuffle that keeps the multiset.
    lengths = Counter((d, None if s is None else len(s)) for d, s, *_ in src)
    assert Counter((r["dx_id"], None if r["scin_cd"] is None else len(r["scin_cd"])) for r in rows) == lengths
    assert all(set(r["scin_cd"]) <= ALNUM for r in rows if r["scin_cd"])
    assert Counter(r["scin_nm"] for r in rows) == Counter(s for _, _, s, *_ in src)
    mean = _sql(folder, "SELECT avg(mdrp_no) FROM diagnoses")[0][0]
    assert all(r["mdrp_no"] == pytest.approx(mean) for r in rows)
    again = releases.diagnoses_release(spark, folder).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))


def test_shuffles_keep_multisets(spark, folder):
    src = _sql(folder, "SELECT sub_id, carrier, height FROM subscribers")
    out = randomization.subscriber_heights_shuffled(spark, folder).collect()
    assert sorted(r["sub_id"] for r in out) == sorted(s for s, _, _ in src)
    assert Counter(r["height"] for r in out) == Counter(h for _, _, h in src)
    grouped = randomization.subscriber_heights_shuffled_by_carrier(spark, folder).collect()
    assert Counter((r["carrier"], r["height"]) for r in grouped) == Counter((c, h) for _, c, h in src)
    assert Counter((r["sub_id"], r["carrier"]) for r in grouped) == Counter((s, c) for s, c, _ in src)


def test_random_names_and_rounding(spark, folder):
    src = dict(_sql(folder, "SELECT member_no, name FROM members"))
    out = {r["member_no"]: r["name"] for r in randomization.member_names_randomized(spark, folder).collect()}
    assert out.keys() == src.keys()
    for k, v in src.items():
        assert (out[k] is None) == (v is None)
        if v is not None:
            assert len(out[k]) == len(v) and set(out[k]) <= ALNUM
    ages = dict(_sql(folder, "SELECT sub_id, age FROM subscribers"))
    got = {r["sub_id"]: r["age"] for r in generalization.subscriber_ages_random_tens(spark, folder).collect()}
    options = [
        {k: None if a is None else int(a / 10 + (0.5 if a >= 0 else -0.5)) * 10 for k, a in ages.items()},
        {k: None if a is None else -((-a) // 10) * 10 for k, a in ages.items()},
        {k: None if a is None else (a // 10) * 10 for k, a in ages.items()},
    ]
    assert got in options


def test_tokens_keep_format_and_invert(spark, folder):
    src = dict(_sql(folder, "SELECT member_no, phone FROM members"))
    out = {r["member_no"]: r["phone"] for r in pseudonymization.member_phones_tokenized(spark, folder).collect()}
    for k, v in src.items():
        if v is None:
            assert out[k] is None
            continue
        assert len(out[k]) == len(v)
        assert all(a.isdigit() == b.isdigit() and (a.isdigit() or a == b) for a, b in zip(v, out[k]))
    by_value = {}
    for k, v in src.items():
        if v is not None:
            by_value.setdefault(v, set()).add(out[k])
    assert all(len(t) == 1 for t in by_value.values())
    assert len({next(iter(t)) for t in by_value.values()}) == len(by_value)
    enc = {r["member_no"]: r["national_id"] for r in pseudonymization.member_national_ids_encrypted(spark, folder).collect()}
    assert all((enc[k] is None) == (v is None) for k, v in _sql(folder, "SELECT member_no, national_id FROM members"))


def test_approximate_medians_within_rank_error(spark, folder):
    ages = sorted(a for (a,) in _sql(folder, "SELECT age FROM members WHERE age IS NOT NULL"))
    vals = {r["age"] for r in statistics.member_ages_approx_median(spark, folder).collect()}
    assert len(vals) == 1
    v = vals.pop()
    n = len(ages)
    ranks = [i + 1 for i, a in enumerate(ages) if a == v]
    assert any(abs(r - 0.5 * n) <= 0.01 * n + 1 for r in ranks)
    original = dict(_sql(folder, "SELECT sub_id, age FROM subscribers"))
    inside = sorted(a for a in original.values() if a is not None and 20 <= a <= 70)
    out = {r["sub_id"]: r["age"] for r in statistics.subscriber_ages_range_approx_median(spark, folder).collect()}
    replaced = {out[k] for k, a in original.items() if a is not None and 20 <= a <= 70}
    assert len(replaced) == 1
    x = replaced.pop()
    m = len(inside)
    assert any(abs(i + 1 - 0.5 * m) <= 0.01 * m + 1 for i, a in enumerate(inside) if a == x)
    kept = {k: out[k] for k, a in original.items() if a is None or not 20 <= a <= 70}
    assert kept == {k: (None if original[k] is None else float(original[k])) for k in kept}


def test_row_ids_unique(spark, folder):
    rows = preparation.diagnosis_row_ids(spark, folder).collect()
    assert len(rows) == _sql(folder, "SELECT count(*) FROM diagnoses")[0][0]
    assert len({r["row_id"] for r in rows}) == len(rows)
