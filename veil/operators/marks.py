"""Tell which rows may have a key out of many, without moving the rows.

A join on a large set of keys moves every row, even if it keeps few. Here the keys
are turned into bits, by their hash, and only the bits are sent to the rows. Their
number is fixed, so they stay small however many keys there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.functions.columns import col, fresh_names, require_columns

#: Bits that tell keys apart; 64 of them to a row.
MARKS = 1 << 26


def with_mark(df: DataFrame, key: str | Sequence[str], marked: DataFrame, output: str = "marked") -> DataFrame:
    """Add ``output``: true for rows whose key is in ``marked``, and for few others, those with the hash of one that is.

    ``marked`` has the key columns under the same names and with the same types. Rows with equal keys,
    NULL equal to NULL, are marked alike.
    """
    key = require_columns(df, key)
    word, bits = fresh_names([*df.columns, *marked.columns], ["word", "bits"])
    place = F.pmod(F.xxhash64(*[col(k) for k in key]), F.lit(MARKS))
    at, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    marks = marked.groupBy(at.alias(word)).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias(bits))
    found = df.withColumn(word, at).join(F.broadcast(marks), word, "left")
    return found.select(*[col(c) for c in df.columns], F.coalesce(F.getbit(bits, bit) == 1, F.lit(False)).alias(output))
