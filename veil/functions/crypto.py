"""Digest and cipher expressions built on Spark's ``sha2`` and ``aes_*`` functions.

Secrets (salts, passphrases, keys) may be passed as a ``Column`` instead of a
Python string: a literal secret is printed in the physical plan and so reaches
logs, while one from :func:`veil.functions.secrets.secret` is not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from veil.functions.text import code_points

# The documented digest names and their SHA-2 sizes.
SHA2_BITS = {"SHA224": 224, "SHA256": 256, "SHA384": 384, "SHA512": 512}

ENCODINGS = ("hex", "base64")


def as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def encode_binary(b: Column, encoding: str) -> Column:
    """Lower-case hex, or standard base64 on one line (Spark's base64 wraps at 76)."""
    if encoding == "hex":
        return F.lower(F.hex(b))
    if encoding == "base64":
        return F.regexp_replace(F.base64(b), "[\\r\\n]", "")
    raise ValueError(f"encoding must be one of {ENCODINGS}, got {encoding!r}")


def decode_text(c: Column, encoding: str) -> Column:
    if encoding == "hex":
        return F.unhex(c)
    if encoding == "base64":
        return F.unbase64(c)
    raise ValueError(f"encoding must be one of {ENCODINGS}, got {encoding!r}")


def sha2_bits(algorithm: str) -> int:
    bits = SHA2_BITS.get(algorithm.upper().replace("-", "").replace("_", ""))
    if bits is None:
        raise ValueError(f"algorithm must be one of {sorted(SHA2_BITS)}, got {algorithm!r}")
    return bits


def salted_text(value: Column, salt, algorithm: str, prefix: bool = False, suffix: bool = False) -> Column:
    """The text that is hashed for one value, in one of four salt layouts.

    With V the value, S the salt and A the algorithm name as given:
    neither flag ``S+V+S``; prefix ``A:SSVS``; suffix ``SSVS:A``; both ``A:SSVSS:A``.
    NULL stays NULL.
    """
    s = as_column(salt)
    v = value.cast("string")
    if not prefix and not suffix:
        parts = [s, v, s]
    elif prefix and not suffix:
        parts = [F.lit(algorithm + ":"), s, s, v, s]
    elif suffix and not prefix:
        parts = [s, s, v, s, F.lit(":" + algorithm)]
    else:
        parts = [F.lit(algorithm + ":"), s, s, v, s, s, F.lit(":" + algorithm)]
    return F.concat(*parts)


def digest(text: Column, algorithm: str = "SHA256", encoding: str = "hex") -> Column:
    """SHA-2 digest of the UTF-8 text, as lower-case hex or one-line base64."""
    hexed = F.sha2(text, sha2_bits(algorithm))
    if encoding == "hex":
        return hexed
    return encode_binary(F.unhex(hexed), encoding)


# AES-CBC with a zero IV unless one is given: 16 zero bytes.
ZERO_IV_HEX = "00" * 16


def _aes_key(passphrase) -> Column:
    """The AES-256 key: the SHA-256 digest of the passphrase."""
    return F.unhex(F.sha2(as_column(passphrase).cast("string"), 256))


def _iv_bytes(iv) -> Column:
    if iv is None:
        return F.unhex(F.lit(ZERO_IV_HEX))
    if isinstance(iv, (bytes, bytearray)):
        if len(iv) != 16:
            raise ValueError("iv must be 16 bytes")
        return F.unhex(F.lit(bytes(iv).hex()))
    if isinstance(iv, str):
        if len(iv) != 32:
            raise ValueError("iv must be given as 32 hex digits")
        return F.unhex(F.lit(iv))
    return iv


def aes_encrypt_text(value: Column, passphrase, encoding: str = "hex", iv=None) -> Column:
    """Deterministic AES-256-CBC (PKCS#7) of the UTF-8 text; the IV is not emitted.

    Spark prepends the IV to its output, so the first 16 bytes are cut off. A
    fixed IV keeps tokens joinable but reveals equal values and equal leading
    blocks, and there is no integrity check.
    """
    ct = F.aes_encrypt(value.cast("string").cast("binary"), _aes_key(passphrase), F.lit("CBC"), F.lit("PKCS"), _iv_bytes(iv))
    body = F.substring(ct, 17, 2147483647)
    return encode_binary(body, encoding)


def aes_decrypt_text(value: Column, passphrase, encoding: str = "hex", iv=None) -> Column:
    """Inverse of :func:`aes_encrypt_text`; text that does not decrypt gives NULL."""
    body = decode_text(value, encoding)
    plain = F.try_aes_decrypt(F.concat(_iv_bytes(iv), body), _aes_key(passphrase), F.lit("CBC"), F.lit("PKCS"))
    return plain.cast("string")


# Alphabets for format-preserving encryption, in code-point order.
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_DIGITS = "0123456789"
FPE_ALPHABETS = {
    "uppercase_letters": _UPPER,
    "lowercase_letters": _LOWER,
    "letters": _UPPER + _LOWER,
    "digits": _DIGITS,
    "alphanumeric": _UPPER + _LOWER + _DIGITS,
    "ascii": "".join(chr(i) for i in range(128)),
}

FPE_ROUNDS = 10


def _alphabet(alphabet: str) -> str:
    if alphabet not in FPE_ALPHABETS:
        raise ValueError(f"alphabet must be one of {sorted(FPE_ALPHABETS)}, got {alphabet!r}")
    return FPE_ALPHABETS[alphabet]


def fpe_tag(value: Column, alphabet: str) -> Column:
    """Each code point as (position, alphabet index or -1, character)."""
    sym = F.lit(_alphabet(alphabet))
    return F.transform(
        code_points(value),
        lambda ch, i: F.struct(i.alias("pos"), (F.instr(sym, ch) - 1).alias("d"), ch.alias("ch")),
    )


def fpe_rounds(tagged: Column, key, alphabet: str, tweak="", decrypt: bool = False) -> Column:
    """The enciphered (or deciphered) alphabet indices of the tagged value's members."""
    return fpe_cipher(fpe_digits(tagged), key, alphabet, tweak, decrypt)


def fpe_digits(tagged: Column) -> Column:
    """The alphabet indices of the tagged value's member characters, in order."""
    return F.transform(F.filter(tagged, lambda t: t["d"] >= 0), lambda t: t["d"])


# Halves are enciphered as whole numbers below this, which a double holds exactly,
# so that taking digits by division is exact too. Longer halves take several.
_NUMBER_LIMIT = 2 ** 52


def _digits_per_number(radix: int) -> int:
    k = 0
    while radix ** (k + 1) <= _NUMBER_LIMIT:
        k += 1
    return k


def _power(radix: int, exponent: Column) -> Column:
    """radix ** exponent as a bigint, for exponents up to the digits of a number."""
    return F.element_at(F.array(*[F.lit(radix ** w).cast("bigint") for w in range(_digits_per_number(radix) + 1)]), exponent + 1)


def _length_at(length: Column, i: Column, radix: int) -> Column:
    """Digits in number ``i`` of a part with ``length`` digits."""
    return F.least(F.lit(_digits_per_number(radix)), length - i * _digits_per_number(radix))


def _to_numbers(part: Column, length: Column, radix: int) -> Column:
    """An array of digits (most significant first) as numbers, at least one."""
    k = _digits_per_number(radix)
    last = F.greatest(F.ceil(length / k).cast("int"), F.lit(1)) - 1
    return F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.aggregate(F.slice(part, i * k + 1, F.lit(k)), F.lit(0).cast("bigint"), lambda acc, d: acc * F.lit(radix) + d),
    )


def _to_digits(numbers: Column, length: Column, radix: int) -> Column:
    """The ``length`` digits that ``_to_numbers`` made the numbers of."""

    def digits(x: Column, i: Column) -> Column:
        size = _length_at(length, i, radix)
        return F.transform(
            F.array_repeat(F.lit(0), size),
            lambda _, j: F.pmod(F.floor(x.cast("double") / _power(radix, size - j - 1).cast("double")), F.lit(radix)).cast("int"),
        )

    return F.flatten(F.transform(numbers, digits))


def fpe_cipher(digits: Column, key, alphabet: str, tweak="", decrypt: bool = False) -> Column:
    """Encipher (or decipher) an array of alphabet indices by alternating Feistel rounds.

    The first n div 2 indices and the others are read as numbers to the base of
    the alphabet's size. A round adds to every number of one half a 60-bit value from the
    SHA-256 of key, tweak, length, round, the number's place and the other half; even
    rounds change the first half, odd ones the second. Decryption subtracts in
    reverse order. The halves travel through ``aggregate`` as one struct, so that the
    expression does not grow with the number of rounds.
    """
    radix = len(_alphabet(alphabet))
    k, t = as_column(key).cast("string"), as_column(tweak).cast("string")
    n = F.size(digits)
    u = F.floor(n / 2).cast("int")
    rounds = list(range(FPE_ROUNDS))
    order = F.array(*[F.lit(r) for r in (reversed(rounds) if decrypt else rounds)])

    def changed(half: Column, length: Column, other: Column, r: Column, side: str) -> Column:
        material = F.concat_ws("\u001f", k, t, n.cast("string"), r.cast("string"), F.lit(side), F.array_join(other.cast("array<string>"), ","))

        def add(x: Column, i: Column) -> Column:
            h = F.sha2(F.concat_ws("\u001f", material, i.cast("string")), 256)
            modulus = _power(radix, _length_at(length, i, radix))
            value = F.pmod(F.conv(F.substr(h, F.lit(1), F.lit(15)), 16, 10).cast("bigint"), modulus)
            return F.pmod(x - value if decrypt else x + value, modulus)

        return F.transform(half, add)

    def step(state: Column, r: Column) -> Column:
        a, b = state["a"], state["b"]
        # Only the branch taken is evaluated.
        return F.when(F.pmod(r, F.lit(2)) == 0, F.struct(changed(a, u, b, r, "a").alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), changed(b, n - u, a, r, "b").alias("b"))
        )

    halves = F.struct(_to_numbers(F.slice(digits, 1, u), u, radix).alias("a"), _to_numbers(F.slice(digits, u + 1, n - u), n - u, radix).alias("b"))
    return F.aggregate(order, halves, step, lambda s: F.concat(_to_digits(s["a"], u, radix), _to_digits(s["b"], n - u, radix)))


def fpe_assemble(value: Column, tagged: Column, digits: Column, alphabet: str) -> Column:
    """Put the new alphabet characters back in place; other code points stay where they were."""
    sym = F.lit(_alphabet(alphabet))
    members = F.filter(tagged, lambda t: t["d"] >= 0)
    others = F.filter(tagged, lambda t: t["d"] < 0)
    placed = F.zip_with(
        members, digits,
        lambda t, d: F.struct(t["pos"].alias("pos"), F.substr(sym, (d + 1).cast("int"), F.lit(1)).alias("ch")),
    )
    kept = F.transform(others, lambda t: F.struct(t["pos"].alias("pos"), t["ch"].alias("ch")))
    merged = F.array_sort(F.concat(placed, kept))
    result = F.array_join(F.transform(merged, lambda t: t["ch"]), "")
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(result)


def format_preserving(value: Column, key, alphabet: str = "digits", tweak="", decrypt: bool = False) -> Column:
    """Reversible keyed encryption that keeps length and alphabet membership.

    Characters of the chosen alphabet are enciphered together with ten Feistel
    rounds keyed by SHA-256 (in the style of Bellare et al., 2009); every other
    code point stays in place. This is not NIST FF1, and short values can be
    enumerated by anyone who can query the cipher. As one expression the
    tagging is repeated; the operators project the stages separately.
    """
    tagged = fpe_tag(value, alphabet)
    return fpe_assemble(value, tagged, fpe_rounds(tagged, key, alphabet, tweak, decrypt), alphabet)


__all__ = [
    "SHA2_BITS", "FPE_ALPHABETS", "digest", "salted_text", "aes_encrypt_text",
    "aes_decrypt_text", "format_preserving", "encode_binary", "code_points",
]
