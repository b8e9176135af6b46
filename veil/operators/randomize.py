"""Randomization: constant perturbation, seeded shuffles and random strings.

Randomness is repeatable: every draw is a hash of a seed, the column name and
a row key, never ``rand()``, whose values depend on partitioning. The seed is a
secret: with it and the keys, a shuffle can be undone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from veil.functions import numeric, text
from veil.functions.columns import (
    as_list,
    col,
    fresh_names,
    is_integral_type,
    is_numeric_type,
    null_safe_on,
    replace_column,
    require_columns,
)
from veil.operators.marks import with_mark
from veil.operators.prepare import group_row_number
from veil.operators.ranking import with_hash_position
from veil.sources.checkpoints import materialize


def perturb_constant(df: DataFrame, column: str, operation: str, value, output: str | None = None) -> DataFrame:
    """Apply ``+``, ``-``, ``*``, ``/`` or ``%`` with one constant.

    This is a deterministic shift or scale, not random noise. Integer input is
    widened to ``bigint`` first; overflow and division by zero give NULL.
    """
    require_columns(df, column)
    if not is_numeric_type(df, column):
        raise ValueError(f"column {column!r} is not numeric")
    expr = numeric.apply_constant(col(column), operation, value, is_integral_type(df, column))
    return replace_column(df, column, expr, output)


def _seed(seed) -> Column:
    """The seed as text; a ``Column`` (for example from :func:`veil.functions.secrets.secret`) is kept."""
    return seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed))


def _draw(seed, purpose: str, column: str, key: list[str]):
    return F.xxhash64(_seed(seed), F.lit(purpose), F.lit(column), *[col(k) for k in key])


def _with_copy_number(rows: DataFrame, key: list[str], order: list[Column], output: str) -> DataFrame:
    """Number the rows of each key in ``order``; rows whose key stands alone get 1 without being sorted or moved."""
    count, several = fresh_names(rows, ["count", "several"])
    counts = rows.groupBy(*[col(k) for k in key]).agg(F.count(F.lit(1)).alias(count))
    marked = with_mark(rows, key, materialize(counts.where(F.col(count) > 1)), output=several)
    alone = marked.where(~F.col(several)).withColumn(output, F.lit(1))
    return alone.unionByName(group_row_number(marked.where(several), key, order, output=output))


def permute_column(
    df: DataFrame,
    column: str,
    key: str | Sequence[str],
    seed=0,
    group: str | Sequence[str] = (),
    unique_key: bool = True,
) -> DataFrame:
    """Shuffle one column's values across rows (or within each ``group``), repeatably.

    Rows are numbered in the order of one seeded hash of their key and values in
    the order of another; row number i receives value number i. Both numberings
    are distributed over hash buckets (see :mod:`veil.operators.ranking`), and
    the final equi-join on (group, number) spreads evenly because the numbers
    are unique. With ``unique_key=False`` the copies of each key are numbered
    first (skew-safe, see :func:`veil.operators.prepare.group_row_number`) and the
    number joins the key, so even a key repeated across a third of the table is
    spread over all buckets. The rows are then written once, when the plan is
    built; only their keys and values are shuffled, and each row moves once, to
    meet its new value. Row count,
    type and the multiset of values, NULLs included, are kept per group. Output
    row order is not promised.
    """
    key = require_columns(df, key)
    group = require_columns(df, as_list(group))
    require_columns(df, column)
    if column in key or column in group:
        raise ValueError("the shuffled column cannot be part of the key or group")
    if not unique_key:
        row, row2, copy, val = fresh_names(df, ["row", "row2", "copy", "val"])
        # Copies are numbered in the order of all their values, so only fully
        # identical rows tie, and those are interchangeable.
        orderable = [f.name for f in df.schema.fields if not isinstance(f.dataType, MapType)]
        rows = materialize(df.withColumn(row, F.monotonically_increasing_id()))
        numbered = _with_copy_number(rows, key, [col(c).asc() for c in orderable], copy)
        narrow = materialize(numbered.select(*[col(c) for c in dict.fromkeys([row, *group, *key, copy, column])]))
        shuffled = permute_column(narrow, column, [*key, copy], seed, group, unique_key=True)
        values = shuffled.select(F.col(row).alias(row2), col(column).alias(val))
        joined = rows.join(values, F.col(row) == F.col(row2), "inner")
        return joined.select(*[F.col(val).alias(c) if c == column else col(c) for c in df.columns])
    hr, hv, pos, val, pos2 = fresh_names(df, ["hr", "hv", "pos", "val", "pos2"])
    gk = fresh_names(list(df.columns) + [hr, hv, pos, val, pos2], [f"g{i}" for i in range(len(group))])
    kk = fresh_names(list(df.columns) + [hr, hv, pos, val, pos2] + gk, [f"k{i}" for i in range(len(key))])
    rows = df.withColumn(hr, _draw(seed, "row", column, key))
    rows = with_hash_position(rows, hr, key, within=group, output=pos)
    values = df.select(*[col(g).alias(k) for g, k in zip(group, gk)], col(column).alias(val),
                       _draw(seed, "value", column, key).alias(hv), *[col(k).alias(a) for k, a in zip(key, kk)])
    values = with_hash_position(values, hv, kk, within=gk, output=pos2)
    values = values.select(*[F.col(k) for k in gk], F.col(val), F.col(pos2))
    cond = (F.col(pos) == F.col(pos2)) & null_safe_on(group, gk)
    joined = rows.join(values, cond, "inner")
    return joined.select(*[F.col(val).alias(c) if c == column else col(c) for c in df.columns])


def permute_within_group(df: DataFrame, column: str, group: str | Sequence[str], key: str | Sequence[str], seed=0) -> DataFrame:
    """Shuffle one column's values inside each group (NULL forms its own group)."""
    return permute_column(df, column, key, seed, group=group)


def random_string(df: DataFrame, column: str, key: str | Sequence[str], seed=0, output: str | None = None) -> DataFrame:
    """Replace each value with seeded random letters and digits, one per code point.

    NULL stays NULL and ``''`` stays ``''``. The same seed and key give the same text.
    """
    require_columns(df, column)
    key = require_columns(df, key)
    (sc,) = fresh_names(df, ["seed"])
    # The seed becomes a column first: it is read inside a lambda.
    staged = df.withColumn(sc, _seed(seed))
    expr = text.random_alphanumeric(col(column), F.col(sc), [col(k) for k in key], "random_string:" + column)
    return replace_column(staged, column, expr, output).drop(sc)
