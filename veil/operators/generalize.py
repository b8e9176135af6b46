"""Generalization: rounding, tail coding, interval labels and word categories."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veil.functions import numeric, text
from veil.functions.columns import col, fresh_names, is_integral_type, is_numeric_type, replace_column, require_columns
from veil.operators.statistics import exact_quantile_pair


def _require_numeric(df: DataFrame, column: str) -> None:
    require_columns(df, column)
    if not is_numeric_type(df, column):
        raise ValueError(f"column {column!r} is not numeric")


def round_values(
    df: DataFrame, column: str, digit: int = 0, direction: str = "nearest", output: str | None = None
) -> DataFrame:
    """Round at ``digit`` (-1 means tens): ``nearest`` (halves away from zero), ``up`` or ``down``.

    Integer input gives ``bigint``, other input ``double``. NULL stays NULL.
    """
    _require_numeric(df, column)
    expr = numeric.round_at(col(column), digit, direction, is_integral_type(df, column))
    return replace_column(df, column, expr, output)


def random_round(
    df: DataFrame, column: str, digit: int = 0, seed: int | str = 0, output: str | None = None
) -> DataFrame:
    """Round the whole column in one direction drawn from ``seed`` and the column name.

    The draw is a hash of literals, which Spark folds into a constant, so every
    row uses the same direction and the same seed always gives the same one.
    """
    _require_numeric(df, column)
    integral = is_integral_type(df, column)
    seed_text = seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed))
    draw = F.pmod(F.xxhash64(seed_text, F.lit("random_round"), F.lit(column)), F.lit(3))
    c = col(column)
    expr = (
        F.when(draw == 0, numeric.round_at(c, digit, "nearest", integral))
        .when(draw == 1, numeric.round_at(c, digit, "up", integral))
        .otherwise(numeric.round_at(c, digit, "down", integral))
    )
    return replace_column(df, column, expr, output)


def top_bottom_code(df: DataFrame, column: str, ratio: float, output: str | None = None) -> DataFrame:
    """Replace each tail of the column with that tail's mean.

    The column is truncated to an integer. Over its non-null values, ``lo`` is the
    smallest value whose cumulative share reaches ``ratio`` and ``hi`` the
    smallest reaching ``1 - ratio`` (exact, not interpolated). Values ``<= lo``
    become the mean of all values ``<= lo`` and other values ``>= hi`` the mean of
    all values ``>= hi``, both truncated toward zero; the lower tail wins an
    overlap. The result is ``bigint``; NULL stays NULL.
    """
    _require_numeric(df, column)
    if not 0 <= ratio <= 0.5:
        raise ValueError("ratio must be between 0 and 0.5")
    (v,) = fresh_names(df, ["v"])
    values = df.select(col(column).cast("double").cast("bigint").alias(v))
    cut = exact_quantile_pair(values, v, ratio, 1 - Decimal(str(ratio)))
    x = F.col(v)
    # The cut-offs are projected first, so the aggregate reads them as columns.
    tails = values.select(x, F.when(x <= cut["lo"], x).alias("__low"), F.when(x >= cut["hi"], x).alias("__high"))
    means = tails.agg(
        F.struct(
            F.avg("__low").cast("bigint").alias("low"),
            F.avg("__high").cast("bigint").alias("high"),
        )
    ).scalar()
    c = col(column).cast("double").cast("bigint")
    expr = F.when(c <= cut["lo"], means["low"]).when(c >= cut["hi"], means["high"]).otherwise(c)
    return replace_column(df, column, expr, output)


def bin_fixed_width(
    df: DataFrame, column: str, minimum, maximum, step, output: str | None = None
) -> DataFrame:
    """Label values ``'<min'``, ``'[a~b)'`` or ``'>=max'`` in steps of ``step`` from ``minimum``."""
    _require_numeric(df, column)
    return replace_column(df, column, numeric.fixed_width_label(col(column), minimum, maximum, step), output)


def bin_custom(
    df: DataFrame, column: str, intervals: Sequence[tuple], fallback=None, output: str | None = None
) -> DataFrame:
    """Label of the first ``(low, high, label)`` interval with ``low <= v < high``.

    Unmatched values get ``fallback``, or their own text when there is none.
    """
    _require_numeric(df, column)
    return replace_column(df, column, numeric.interval_label(col(column), intervals, fallback), output)


def categorize_text(
    df: DataFrame, column: str, rules: Iterable[tuple[str, str]], output: str | None = None
) -> DataFrame:
    """Replace whole words or phrases by category names, one rule after another."""
    require_columns(df, column)
    return replace_column(df, column, text.categorize_words(col(column), rules), output)
