"""Suppression: removing columns, characters, tokens and outliers, and masking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veil.functions import text
from veil.functions.columns import col, fresh_names, is_numeric_type, replace_column, require_columns

PARSE_MODES = ("number", "digits")


def suppress_column(df: DataFrame, column: str, placeholder: str | None = None) -> DataFrame:
    """Remove a column, or with ``placeholder`` keep it with that text in every row."""
    require_columns(df, column)
    if placeholder is None:
        return df.select(*[col(c) for c in df.columns if c != column])
    return replace_column(df, column, F.lit(placeholder))


def remove_chars(
    df: DataFrame, column: str, positions: Sequence[int], invert: bool = False, output: str | None = None
) -> DataFrame:
    """Delete the code points at 0-based ``positions``; with ``invert`` keep only those.

    Out-of-range and negative positions match nothing. NULL stays NULL.
    """
    require_columns(df, column)
    return replace_column(df, column, text.drop_positions(col(column), positions, invert), output)


def remove_tokens(
    df: DataFrame,
    column: str,
    separator: str,
    positions: Sequence[int],
    invert: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Split on a literal separator, delete tokens at ``positions`` (or keep only them), rejoin."""
    require_columns(df, column)
    return replace_column(df, column, text.drop_tokens(col(column), separator, positions, invert), output)


def mask_chars(
    df: DataFrame,
    column: str,
    positions: Sequence[int],
    invert: bool = False,
    mask: str = "*",
    output: str | None = None,
) -> DataFrame:
    """Put ``mask`` at 0-based code-point ``positions`` (or at all others); length unchanged."""
    require_columns(df, column)
    return replace_column(df, column, text.mask_positions(col(column), positions, invert, mask), output)


def _numeric_value(df: DataFrame, column: str, parse: str | None) -> Column:
    """The column as a number.

    Numeric columns are used as they are. Text keeps digits, sign and point and
    is read as a double (``'71,000'`` gives 71000.0); ``parse='digits'`` keeps
    only digits and reads a long, dropping signs and points.
    """
    c = col(column)
    if parse is None:
        if is_numeric_type(df, column):
            return c
        parse = "number"
    if parse == "number":
        return F.regexp_replace(c.cast("string"), r"[^0-9.\-]", "").try_cast("double")
    if parse == "digits":
        return F.regexp_replace(c.cast("string"), r"[^0-9]", "").try_cast("bigint")
    raise ValueError(f"parse must be one of {PARSE_MODES} or None, got {parse!r}")


def _outlier_flag(df: DataFrame, value: Column, multiplier: float) -> tuple[DataFrame, str, Column]:
    """The table with the parsed value, and a test that is true for outliers.

    Mean and sample standard deviation of the non-null values come from one
    scalar subquery. With fewer than two values the deviation is NULL and
    nothing is an outlier.
    """
    if multiplier is None or multiplier < 0:
        raise ValueError("multiplier must be non-negative")
    (v,) = fresh_names(df, ["value"])
    with_value = df.withColumn(v, value)
    stats = with_value.select(F.col(v).cast("double").alias(v)).agg(
        F.struct(F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd")).alias("s")
    ).scalar()
    x = F.col(v).cast("double")
    outlier = F.coalesce(F.abs(x - stats["mean"]) > F.lit(float(multiplier)) * stats["sd"], F.lit(False))
    return with_value, v, outlier


def drop_outlier_rows(
    df: DataFrame, column: str, multiplier: float, parse: str | None = None
) -> DataFrame:
    """Keep rows with ``|x - mean| <= multiplier * stddev_samp``; rows with NULL are dropped.

    The parsed value replaces a text column (see ``parse``).
    """
    require_columns(df, column)
    with_value, v, outlier = _outlier_flag(df, _numeric_value(df, column, parse), multiplier)
    kept = with_value.where(F.col(v).isNotNull() & ~outlier)
    return kept.select(*[F.col(v).alias(c) if c == column else col(c) for c in df.columns])


def blank_outlier_cells(
    df: DataFrame, column: str, multiplier: float, parse: str | None = None, blank=None
) -> DataFrame:
    """Set outlier cells to NULL (or to ``blank``, which makes the column text); keep every row."""
    require_columns(df, column)
    with_value, v, outlier = _outlier_flag(df, _numeric_value(df, column, parse), multiplier)
    if blank is None:
        cell = F.when(outlier, F.lit(None)).otherwise(F.col(v))
    else:
        cell = F.when(outlier, F.lit(str(blank))).otherwise(F.col(v).cast("string"))
    return with_value.select(*[cell.alias(c) if c == column else col(c) for c in df.columns])
