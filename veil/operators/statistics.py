"""Replacing values with a statistic of their column.

``replace_with_statistic`` overwrites every cell (NULLs included) with one
statistic of the whole column; ``replace_range_with_statistic`` computes the
statistic over the values inside a closed range and overwrites only those.

Each statistic is a scalar subquery: Spark runs one distributed aggregate and
inlines its single value into the projection, so no join and no driver
round-trip is needed. The exact median and quantiles avoid Spark's
``percentile`` (which buffers every distinct value in one task): they count
distinct values, take a distributed running total and pick the value whose
cumulative count first reaches the target rank.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veil.functions.columns import as_list, col, fresh_names, is_integral_type, is_numeric_type, replace_column, require_columns
from veil.operators.ranking import with_position, with_running_total

STATISTICS = ("sum", "avg", "max", "min", "mode", "median")
MODE_METHODS = ("exact", "approx_median")
# Relative error of the approximate median: 1 / accuracy.
APPROX_ACCURACY = 100


def _value_counts(values: DataFrame, v: str) -> DataFrame:
    """One row per distinct non-null value with its count (combined map-side first)."""
    return values.where(F.col(v).isNotNull()).groupBy(v).agg(F.count(F.lit(1)).alias("__n"))


def _running_counts(values: DataFrame, v: str) -> DataFrame:
    counts = _value_counts(values, v)
    return with_running_total(counts, [F.col(v).asc()], "__n", output="__cum")


def _reaches(cum: Column, fraction, n: Column) -> Column:
    """Whether cum / n >= fraction, with the fraction taken exactly as written."""
    over, under = Decimal(str(fraction)).as_integer_ratio()
    whole = "decimal(38,0)"
    return cum.cast(whole) * F.lit(Decimal(under)).cast(whole) >= F.lit(Decimal(over)).cast(whole) * n.cast(whole)


def exact_quantile(values: DataFrame, v: str, fraction) -> Column:
    """The smallest value whose cumulative share of non-null rows reaches ``fraction``.

    The comparison ``cum >= fraction * n`` is done on integers, so a share of
    exactly 3/10 reaches 0.3. NULL when there are no values.
    """
    n = values.where(F.col(v).isNotNull()).agg(F.count(F.lit(1))).scalar()
    run = _running_counts(values, v)
    return run.where(_reaches(F.col("__cum"), fraction, n)).agg(F.min(v)).scalar()


def exact_quantile_pair(values: DataFrame, v: str, low, high) -> Column:
    """Struct ``(lo, hi)`` of two exact quantiles computed from one running total."""
    n = values.where(F.col(v).isNotNull()).agg(F.count(F.lit(1))).scalar()
    run = _running_counts(values, v)
    return run.agg(
        F.struct(
            F.min(F.when(_reaches(F.col("__cum"), low, n), F.col(v))).alias("lo"),
            F.min(F.when(_reaches(F.col("__cum"), high, n), F.col(v))).alias("hi"),
        )
    ).scalar()


def exact_median(values: DataFrame, v: str) -> Column:
    """The middle value, or the mean of the two middle values, as a double."""
    n = values.where(F.col(v).isNotNull()).agg(F.count(F.lit(1))).scalar()
    run = _running_counts(values, v)
    k1 = F.floor((n + 1) / 2)
    k2 = F.floor(n / 2) + 1
    pair = run.agg(
        F.struct(
            F.min(F.when(F.col("__cum") >= k1, F.col(v))).alias("a"),
            F.min(F.when(F.col("__cum") >= k2, F.col(v))).alias("b"),
        ).alias("m")
    ).scalar()
    return (pair["a"].cast("double") + pair["b"].cast("double")) / 2


def most_frequent(values: DataFrame, v: str) -> Column:
    """The most frequent non-null value; the smallest wins ties.

    Counted with a grouped aggregate and a top-1, so no task holds a map of all
    distinct values.
    """
    counts = _value_counts(values, v)
    return counts.orderBy(F.col("__n").desc(), F.col(v).asc()).limit(1).select(v).scalar()


def statistic(values: DataFrame, v: str, name: str, method: str = "exact", integral: bool = False) -> Column:
    """A scalar subquery computing statistic ``name`` of column ``v`` of ``values``.

    Integer sums are exact (decimal), so they cannot overflow.
    """
    if name not in STATISTICS:
        raise ValueError(f"statistic must be one of {STATISTICS}, got {name!r}")
    x = F.col(v)
    if name == "sum":
        return values.agg(F.sum(x.cast("decimal(38,0)") if integral else x)).scalar()
    if name == "avg":
        return values.agg(F.avg(x)).scalar()
    if name == "max":
        return values.agg(F.max(x)).scalar()
    if name == "min":
        return values.agg(F.min(x)).scalar()
    if name == "median":
        return exact_median(values, v)
    if method == "exact":
        return most_frequent(values, v)
    if method == "approx_median":
        return values.agg(F.percentile_approx(x, 0.5, APPROX_ACCURACY)).scalar()
    raise ValueError(f"method must be one of {MODE_METHODS}, got {method!r}")


def _values(df: DataFrame, column: str) -> tuple[DataFrame, str]:
    (v,) = fresh_names(df, ["v"])
    return df.select(col(column).alias(v)), v


def replace_with_statistic(
    df: DataFrame, column: str, name: str, method: str = "exact", output: str | None = None
) -> DataFrame:
    """Overwrite every cell, NULLs included, with one statistic of the column as a double.

    ``mode`` is the most frequent value (smallest wins ties); ``method='approx_median'``
    gives an approximate median with 1% rank error instead. With no non-null
    value every cell becomes NULL.
    """
    require_columns(df, column)
    if not is_numeric_type(df, column):
        raise ValueError(f"column {column!r} is not numeric")
    values, v = _values(df, column)
    stat = statistic(values, v, name, method, is_integral_type(df, column))
    return replace_column(df, column, stat.cast("double"), output)


def replace_range_with_statistic(
    df: DataFrame, column: str, start, end, name: str, method: str = "exact", output: str | None = None
) -> DataFrame:
    """Replace the values inside the closed range ``[start, end]`` with their statistic.

    Values outside the range keep their value (as a double) and NULL stays NULL.
    """
    require_columns(df, column)
    if not is_numeric_type(df, column):
        raise ValueError(f"column {column!r} is not numeric")
    if start > end:
        raise ValueError("start must not exceed end")
    values, v = _values(df, column)
    values = values.where(F.col(v).between(F.lit(start), F.lit(end)))
    stat = statistic(values, v, name, method, is_integral_type(df, column))
    c = col(column)
    inside = c.between(F.lit(start), F.lit(end))
    return replace_column(df, column, F.when(inside, stat.cast("double")).otherwise(c.cast("double")), output)


def replace_with_neighbour_mean(df: DataFrame, column: str, size: int, key: str | Sequence[str]) -> DataFrame:
    """Replace each number by the mean of ``size`` neighbouring ones, so that none is a single person's.

    Values are put in order, equal ones by ``key``, and cut into consecutive groups of
    ``size``; up to ``size - 1`` left over join the last group. The sum stays the
    same. NULL stays NULL and joins no group.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    keys = require_columns(df, [column, *as_list(key)])[1:]
    pos, group = fresh_names(df, ["pos", "group"])
    value = col(column).cast("double")
    placed = with_position(df, [value.asc_nulls_last(), *[col(k) for k in keys]], output=pos)
    groups = F.greatest(F.floor(df.agg(F.count(value)).scalar() / size), F.lit(1))
    of = F.when(value.isNotNull(), F.least(F.floor((F.col(pos) - 1) / size), groups - 1)).otherwise(-F.col(pos))
    # A group has fewer than 2 * size rows.
    mean = F.avg(value).over(Window.partitionBy(group))
    return replace_column(placed.withColumn(group, of), column, mean).drop(pos, group)
