"""Pseudonymization: salted hashes, composite linkage keys, AES and format-preserving tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.functions import crypto
from veil.functions.columns import col, fresh_names, replace_column, require_columns


def hash_column(
    df: DataFrame,
    column: str,
    algorithm: str = "SHA256",
    encoding: str = "hex",
    salt="",
    prefix: bool = False,
    suffix: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Replace a column by the salted SHA-2 digest of its text.

    The four salt layouts are described in :func:`veil.functions.crypto.salted_text`.
    Digests are lower-case hex or one-line base64. NULL stays NULL. Equal digests
    with other tools are promised for text and integer columns.
    """
    require_columns(df, column)
    crypto.sha2_bits(algorithm)
    text = crypto.salted_text(col(column), salt, algorithm, prefix, suffix)
    return replace_column(df, column, crypto.digest(text, algorithm, encoding), output)


def hash_composite_key(
    df: DataFrame,
    columns: Sequence[str],
    output: str = "link_key",
    algorithm: str = "SHA256",
    encoding: str = "hex",
    salt="",
    separator: str = "",
    prefix: bool = False,
    suffix: bool = False,
) -> DataFrame:
    """Hash several columns together into one linkage key and drop them.

    The texts are concatenated with ``separator`` (empty by default, so ``(1, 23)``
    and ``(12, 3)`` collide unless a separator is given). NULL in any column
    gives a NULL key. The key is appended after the remaining columns.
    """
    columns = require_columns(df, columns)
    if not columns:
        raise ValueError("at least one column is needed")
    parts = []
    for i, c in enumerate(columns):
        if i and separator:
            parts.append(F.lit(separator))
        parts.append(col(c).cast("string"))
    joined = F.concat(*parts)
    key = crypto.digest(crypto.salted_text(joined, salt, algorithm, prefix, suffix), algorithm, encoding)
    rest = [col(c) for c in df.columns if c not in columns and c != output]
    return df.select(*rest, key.alias(output))


def encrypt_column(
    df: DataFrame, column: str, passphrase, encoding: str = "hex", iv=None, output: str | None = None
) -> DataFrame:
    """Deterministic AES-256-CBC of the column's UTF-8 text under a passphrase.

    Key = SHA-256 of the passphrase, IV = 16 zero bytes unless given, PKCS#7
    padding; the IV is not part of the output. NULL stays NULL.
    """
    require_columns(df, column)
    return replace_column(df, column, crypto.aes_encrypt_text(col(column), passphrase, encoding, iv), output)


def decrypt_column(
    df: DataFrame, column: str, passphrase, encoding: str = "hex", iv=None, output: str | None = None
) -> DataFrame:
    """Inverse of :func:`encrypt_column`; returns text, NULL where decryption fails."""
    require_columns(df, column)
    return replace_column(df, column, crypto.aes_decrypt_text(col(column), passphrase, encoding, iv), output)


def _fpe(df: DataFrame, column: str, key, alphabet: str, tweak, output: str | None, decrypt: bool) -> DataFrame:
    """Tag, encipher and reassemble in three projections, so each stage runs once per row."""
    require_columns(df, column)
    tag, plain, digits, kc, tc = fresh_names(df, ["fpe_tag", "fpe_plain", "fpe_digits", "fpe_key", "fpe_tweak"])
    # Key and tweak become columns first: the rounds use them inside lambdas,
    # where a secret held in a subquery cannot be read directly.
    staged = df.withColumn(kc, crypto.as_column(key).cast("string")).withColumn(tc, crypto.as_column(tweak).cast("string"))
    key, tweak = F.col(kc), F.col(tc)
    staged = staged.withColumn(tag, crypto.fpe_tag(col(column), alphabet))
    staged = staged.withColumn(plain, crypto.fpe_digits(F.col(tag)))
    staged = staged.withColumn(digits, crypto.fpe_cipher(F.col(plain), key, alphabet, tweak, decrypt))
    result = crypto.fpe_assemble(col(column), F.col(tag), F.col(digits), alphabet)
    return replace_column(staged, column, result, output).drop(tag, plain, digits, kc, tc)


def fpe_encrypt(
    df: DataFrame, column: str, key, alphabet: str = "digits", tweak="", output: str | None = None
) -> DataFrame:
    """Format-preserving encryption: same length, alphabet characters stay in the alphabet.

    See :func:`veil.functions.crypto.format_preserving` for the construction.
    """
    return _fpe(df, column, key, alphabet, tweak, output, decrypt=False)


def fpe_decrypt(
    df: DataFrame, column: str, key, alphabet: str = "digits", tweak="", output: str | None = None
) -> DataFrame:
    """Inverse of :func:`fpe_encrypt` under the same key, alphabet and tweak."""
    return _fpe(df, column, key, alphabet, tweak, output, decrypt=True)
