"""Property tests: random text against brute force, ciphers against their inverses."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from veil.operators import pseudonymize, suppress

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Random text, including empty strings, line breaks and characters beyond the BMP.
TEXTS = st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=40)
POSITIONS = st.lists(st.integers(min_value=-2, max_value=14), max_size=5)


def frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, s string")


def column(df):
    return [r["s"] for r in df.orderBy("id").collect()]


@SETTINGS
@given(values=TEXTS, positions=POSITIONS, invert=st.booleans())
def test_mask_and_remove_match_brute_force(spark, values, positions, invert):
    chosen = set(positions)

    def listed(i):
        return (i in chosen) != invert

    df = frame(spark, values)
    masked = column(suppress.mask_chars(df, "s", positions, invert))
    removed = column(suppress.remove_chars(df, "s", positions, invert))
    for v, m, r in zip(values, masked, removed):
        if v is None:
            assert m is None and r is None
            continue
        assert m == "".join("*" if listed(i) else ch for i, ch in enumerate(v))
        assert r == "".join(ch for i, ch in enumerate(v) if not listed(i))


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet="0123456789-ab", max_size=40)), min_size=1, max_size=40),
       key=st.text(min_size=1, max_size=8))
def test_format_preserving_round_trip(spark, values, key):
    df = frame(spark, values)
    enc = pseudonymize.fpe_encrypt(df, "s", key, "digits", "t")
    out = column(enc)
    assert column(pseudonymize.fpe_decrypt(enc, "s", key, "digits", "t")) == values
    for v, e in zip(values, out):
        if v is not None:
            assert len(e) == len(v)
            assert all(a.isdigit() == b.isdigit() and (a.isdigit() or a == b) for a, b in zip(v, e))


@SETTINGS
@given(values=TEXTS, passphrase=st.text(min_size=1, max_size=10))
def test_aes_round_trip(spark, values, passphrase):
    df = frame(spark, values)
    enc = pseudonymize.encrypt_column(df, "s", passphrase, "base64")
    assert column(pseudonymize.decrypt_column(enc, "s", passphrase, "base64")) == values
