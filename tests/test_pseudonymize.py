"""Digests against hashlib, AES known answer and round trips, format-preserving laws."""

import base64
import hashlib
import itertools

import pytest

from veil.operators import pseudonymize


def texts(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, s string")


def col_of(df, name="s"):
    return [r[name] for r in df.orderBy("id").collect()]


@pytest.mark.parametrize("algorithm", ["SHA224", "SHA256", "SHA384", "SHA512"])
@pytest.mark.parametrize("encoding", ["hex", "base64"])
@pytest.mark.parametrize("prefix,suffix", list(itertools.product([False, True], repeat=2)))
def test_hash_layouts_match_hashlib(spark, algorithm, encoding, prefix, suffix):
    values = ["v", "김민서", "", None]
    out = col_of(pseudonymize.hash_column(texts(spark, values), "s", algorithm, encoding, "s", prefix, suffix))
    for v, got in zip(values, out):
        if v is None:
            assert got is None
            continue
        s, a = "s", algorithm
        text = {
            (False, False): s + v + s,
            (True, False): f"{a}:{s}{s}{v}{s}",
            (False, True): f"{s}{s}{v}{s}:{a}",
            (True, True): f"{a}:{s}{s}{v}{s}{s}:{a}",
        }[(prefix, suffix)]
        raw = hashlib.new(algorithm.lower(), text.encode("utf-8")).digest()
        assert got == (raw.hex() if encoding == "hex" else base64.b64encode(raw).decode())


def test_composite_key(spark):
    df = spark.createDataFrame([(1, "a", "bc"), (2, "ab", "c"), (3, None, "c")], "id int, x string, y string")
    out = pseudonymize.hash_composite_key(df, ["x", "y"], "k")
    assert out.columns == ["id", "k"]
    keys = col_of(out, "k")
    assert keys[0] == keys[1] == hashlib.sha256(b"abc").hexdigest()
    assert keys[2] is None
    sep = col_of(pseudonymize.hash_composite_key(df, ["x", "y"], "k", separator="|"), "k")
    assert sep[0] != sep[1]


def test_aes_known_answer_and_round_trip(spark):
    # The id-like text is made up for the test.
    df = texts(spark, ["hello", "", "주민번호 900101-1234567", None, "x" * 100])
    enc = pseudonymize.encrypt_column(df, "s", "secret", "hex")
    got = col_of(enc)
    assert got[0] == "2b4d2165bbf90aa80e583f8c86de7b4f"
    assert got[3] is None
    assert col_of(pseudonymize.decrypt_column(enc, "s", "secret", "hex")) == col_of(df)
    b64 = pseudonymize.encrypt_column(df, "s", "secret", "base64")
    assert all("\n" not in v for v in col_of(b64) if v)
    assert col_of(pseudonymize.decrypt_column(b64, "s", "secret", "base64")) == col_of(df)


def test_aes_wrong_passphrase_gives_null(spark):
    enc = pseudonymize.encrypt_column(texts(spark, ["hello"]), "s", "secret", "hex")
    assert col_of(pseudonymize.decrypt_column(enc, "s", "other", "hex")) == [None]


def test_aes_custom_iv(spark):
    df = texts(spark, ["hello"])
    iv = "0102030405060708090a0b0c0d0e0f10"
    enc = pseudonymize.encrypt_column(df, "s", "secret", "hex", iv=iv)
    assert col_of(enc)[0] != "2b4d2165bbf90aa80e583f8c86de7b4f"
    assert col_of(pseudonymize.decrypt_column(enc, "s", "secret", "hex", iv=iv)) == ["hello"]


def test_fpe_is_a_permutation_of_three_digit_strings(spark):
    values = [f"{i:03d}" for i in range(1000)]
    df = texts(spark, values)
    enc = pseudonymize.fpe_encrypt(df, "s", "k1", "digits", "t")
    out = col_of(enc)
    assert sorted(out) == values
    assert out != values
    assert col_of(pseudonymize.fpe_decrypt(enc, "s", "k1", "digits", "t")) == values


@pytest.mark.parametrize("alphabet", ["digits", "letters", "alphanumeric", "uppercase_letters", "ascii"])
def test_fpe_laws(spark, alphabet):
    from veil.functions.crypto import FPE_ALPHABETS

    symbols = FPE_ALPHABETS[alphabet]
    # Made-up phone-like values; long runs take the position-by-position rounds,
    # short ones the integer halves.
    values = ["010-5501-0123", "AbC-9", "", "-", "7", None, "가나다 12", "x" * 70, "1" * 45, "Zz" * 20]
    df = texts(spark, values)
    enc = pseudonymize.fpe_encrypt(df, "s", "key", alphabet, "tw")
    out = col_of(enc)
    for v, e in zip(values, out):
        if v is None:
            assert e is None
            continue
        assert len(e) == len(v)
        for a, b in zip(v, e):
            assert (a in symbols) == (b in symbols)
            if a not in symbols:
                assert a == b
    assert col_of(pseudonymize.fpe_decrypt(enc, "s", "key", alphabet, "tw")) == values
    other = col_of(pseudonymize.fpe_encrypt(df, "s", "key2", alphabet, "tw"))
    assert other != out


def test_single_expression_cipher_matches_operator(spark):
    from pyspark.sql import functions as F

    from veil.functions.crypto import format_preserving

    # Made-up phone-like values, short and long.
    df = texts(spark, ["010-5501-0123", "1" * 40, "", None, "a1b2"])
    staged = col_of(pseudonymize.fpe_encrypt(df, "s", "k", "digits", "t"))
    single = col_of(df.withColumn("s", format_preserving(F.col("s"), "k", "digits", "t")))
    assert staged == single


def test_secrets_stay_out_of_plans(spark):
    from veil.functions.secrets import secret
    from veil.operators import generalize, randomize

    # Made-up secrets for the test.
    df = texts(spark, ["010-5501-0123", "abc", None])
    checks = [
        (pseudonymize.encrypt_column(df, "s", secret(spark, "pass-XYZZY"), "hex"),
         pseudonymize.encrypt_column(df, "s", "pass-XYZZY", "hex")),
        (pseudonymize.fpe_encrypt(df, "s", secret(spark, "key-XYZZY"), "digits", secret(spark, "tw-XYZZY")),
         pseudonymize.fpe_encrypt(df, "s", "key-XYZZY", "digits", "tw-XYZZY")),
        (pseudonymize.hash_column(df, "s", salt=secret(spark, "salt-XYZZY")),
         pseudonymize.hash_column(df, "s", salt="salt-XYZZY")),
        (randomize.random_string(df, "s", "id", secret(spark, "seed-XYZZY")),
         randomize.random_string(df, "s", "id", "seed-XYZZY")),
        (randomize.permute_column(df, "s", "id", secret(spark, "seed-XYZZY")),
         randomize.permute_column(df, "s", "id", "seed-XYZZY")),
    ]
    for hidden, plain in checks:
        assert sorted(map(tuple, hidden.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
        qe = hidden._jdf.queryExecution()
        assert "XYZZY" not in qe.toString() + qe.executedPlan().toString()
    nums = spark.createDataFrame([(1, 25)], "id int, x int")
    a = generalize.random_round(nums, "x", -1, secret(spark, "seed-XYZZY")).collect()
    b = generalize.random_round(nums, "x", -1, "seed-XYZZY").collect()
    assert a == b


def test_fpe_is_one_construction_whatever_the_length(spark):
    lengths = [1, 2, 29, 30, 31, 32, 61, 62, 200]  # halves of one number, around its limit, and of several
    values = [("12345678901234567890" * 10)[:n] for n in lengths]
    enc = pseudonymize.fpe_encrypt(texts(spark, values), "s", "k", "digits", "t")
    tokens = col_of(enc)
    assert [len(t) for t in tokens] == lengths and all(t.isdigit() for t in tokens)
    assert col_of(pseudonymize.fpe_decrypt(enc, "s", "k", "digits", "t")) == values
    # A change of the last digit reaches every part of a long value.
    changed = col_of(pseudonymize.fpe_encrypt(texts(spark, [values[-1][:-1] + "9"]), "s", "k", "digits", "t"))[0]
    assert all(changed[i : i + 20] != tokens[-1][i : i + 20] for i in range(0, 200, 20))
