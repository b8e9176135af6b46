"""Conversion among the six compact and standard date/time layouts.

The output layout alone fixes the result type: the compact layouts give text,
``yyyy-MM-dd`` gives a date, and ``yyyy-MM-dd HH:mm:ss`` gives a timestamp
without time zone. Missing fields become January, day 1, midnight. Text that
does not form a valid value in the input layout gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

# The supported layouts, in Spark datetime pattern letters.
LAYOUTS = ("yyyy", "yyyyMM", "yyyyMMdd", "yyyyMMddHHmmss", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")
_DATE_ONLY = ("yyyy", "yyyyMM", "yyyyMMdd", "yyyy-MM-dd")
# Digits each compact layout must have, so '2024' cannot pass for a yyyyMMdd date.
_DIGIT_PATTERN = {
    "yyyy": r"^[0-9]{4}$",
    "yyyyMM": r"^[0-9]{6}$",
    "yyyyMMdd": r"^[0-9]{8}$",
    "yyyyMMddHHmmss": r"^[0-9]{14}$",
}
# Fractions of a second are allowed after the seconds.
_STANDARD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"


def _parse(c: Column, dtype: DataType, layout: str) -> Column:
    """The value as a ``timestamp_ntz``, or NULL."""
    if isinstance(dtype, (TimestampNTZType,)):
        return c
    if isinstance(dtype, TimestampType):
        return c.cast("timestamp_ntz")
    if isinstance(dtype, DateType):
        return c.cast("timestamp_ntz")
    text = F.trim(c.cast("string"))
    if layout in _DIGIT_PATTERN:
        text = F.when(text.rlike(_DIGIT_PATTERN[layout]), text)
    if layout in _DATE_ONLY:
        return F.try_to_date(text, layout).cast("timestamp_ntz")
    if layout == "yyyyMMddHHmmss":
        text = F.regexp_replace(text, "^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3 $4:$5:$6")
    # A cast reads the wall-clock time itself, also one that a change to summer time skips.
    return F.when(text.rlike(_STANDARD), text).try_cast("timestamp_ntz")


def reformat(c: Column, dtype: DataType, in_layout: str, out_layout: str) -> Column:
    """Convert ``c`` (text, integer, date or timestamp) from ``in_layout`` to ``out_layout``."""
    for layout in (in_layout, out_layout):
        if layout not in LAYOUTS:
            raise ValueError(f"layout must be one of {LAYOUTS}, got {layout!r}")
    ts = _parse(c, dtype, in_layout)
    if out_layout == "yyyy-MM-dd":
        return F.to_date(ts)
    if out_layout == "yyyy-MM-dd HH:mm:ss":
        return ts
    # `date_format` would go through the session's time zone.
    digits = F.regexp_replace(F.left(ts.cast("string"), F.lit(19)), "[- :]", "")
    return F.left(digits, F.lit(len(out_layout)))
