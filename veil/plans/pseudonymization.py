"""Pseudonymization jobs over the member list: salted digests, linkage keys, AES and
format-preserving tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veil.operators import pseudonymize
from veil.sources.tables import read_table


def member_phone_digests(spark: SparkSession, folder: str, salt: str = "1234") -> DataFrame:
    """Member phones replaced by the base64 SHA-256 of the salted number."""
    df = read_table(spark, folder, "members").select("member_no", "phone")
    return pseudonymize.hash_column(df, "phone", "SHA256", "base64", salt=salt)


MEMBER_PHONE_DIGESTS_SQL = (
    "SELECT member_no, to_base64(unhex(sha256('1234' || phone || '1234'))) AS phone FROM members"
)


def member_link_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Members with name and phone replaced by one hashed linkage key."""
    return pseudonymize.hash_composite_key(read_table(spark, folder, "members"), ["name", "phone"], "link_key")


MEMBER_LINK_KEYS_SQL = """
SELECT member_no, national_id, sex, age, nationality, birthday, address, email, points,
       sha256(name || phone) AS link_key
FROM members
"""


def member_national_ids_encrypted(spark: SparkSession, folder: str, passphrase="secret") -> DataFrame:
    """National ids as hex AES-256-CBC ciphertext under a passphrase (zero IV)."""
    df = read_table(spark, folder, "members").select("member_no", "national_id")
    return pseudonymize.encrypt_column(df, "national_id", passphrase, "hex")


def member_phones_tokenized(spark: SparkSession, folder: str, key="k1", tweak="members") -> DataFrame:
    """Member phones with their digits format-preservingly encrypted ('-' stays in place)."""
    df = read_table(spark, folder, "members").select("member_no", "phone")
    return pseudonymize.fpe_encrypt(df, "phone", key, "digits", tweak)
