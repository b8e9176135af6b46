"""Data preparation: projections, filters, ordering, duplicates, casts and dates.

Every function takes a DataFrame and returns a new lazy DataFrame; nothing runs
until the caller acts on it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veil.functions import dates
from veil.functions.columns import (
    as_list,
    col,
    fresh_name,
    fresh_names,
    null_or_literal,
    null_safe_on,
    replace_column,
    require_columns,
)
from veil.operators.ranking import with_position


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns, in the listed order."""
    require_columns(df, columns)
    return df.select(*[col(c) for c in columns])


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove the listed columns; names the table does not have are ignored."""
    drop = set(as_list(columns))
    return df.select(*[col(c) for c in df.columns if c not in drop])


def cast_column(df: DataFrame, column: str, to_type: str, output: str | None = None) -> DataFrame:
    """Cast into ``output`` (or in place); values that do not convert become NULL."""
    require_columns(df, column)
    return replace_column(df, column, col(column).try_cast(to_type), output)


def row_id(df: DataFrame, output: str = "row_id", order_by: Sequence[Column] | None = None) -> DataFrame:
    """Add a unique, non-null ``bigint`` id.

    Without ``order_by`` the ids are unique but neither consecutive nor ordered
    (no shuffle at all). With ``order_by`` they are the consecutive positions
    1..n in that order, computed without funnelling rows through one task.
    """
    if output in df.columns:
        raise ValueError(f"column {output!r} already exists")
    if order_by:
        return with_position(df, order_by, output=output)
    return df.withColumn(output, F.monotonically_increasing_id())


def group_row_number(
    df: DataFrame, group: str | Sequence[str], order_by: Sequence[Column], output: str = "row_number"
) -> DataFrame:
    """Number the rows of each group 1, 2, 3, ... in ``order_by`` order.

    Groups of every size are numbered alike, by
    :func:`veil.operators.ranking.with_position`: rows are range-split over many
    tasks, so no task holds more than its share of a group. NULL group values
    form their own group.
    """
    group = require_columns(df, group)
    if output in df.columns:
        raise ValueError(f"column {output!r} already exists")
    return with_position(df, order_by, within=group, output=output).withColumn(output, F.col(output).cast("int"))


def reformat_datetime(
    df: DataFrame, column: str, in_layout: str, out_layout: str, output: str | None = None
) -> DataFrame:
    """Convert a date or time between the six supported layouts (see :mod:`veil.functions.dates`)."""
    require_columns(df, column)
    expr = dates.reformat(col(column), df.schema[column].dataType, in_layout, out_layout)
    return replace_column(df, column, expr, output)


def column_name_case(df: DataFrame, mode: str = "upper") -> DataFrame:
    """Upper- or lower-case every column name."""
    if mode not in ("upper", "lower"):
        raise ValueError("mode must be 'upper' or 'lower'")
    names = [c.upper() if mode == "upper" else c.lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError("changing the case would give two columns the same name")
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by a mapping, applied one entry after another."""
    out = df
    for old, new in mapping.items():
        require_columns(out, old)
        out = out.withColumnRenamed(old, new)
    return out


def filter_rows(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Keep rows for which the predicate is true (false and unknown are dropped)."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(cond)


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Keep rows whose column matches ``LIKE '%text%'``; ``%`` and ``_`` stay wildcards."""
    require_columns(df, column)
    return df.where(col(column).cast("string").like(f"%{text}%"))


def replace_value(df: DataFrame, column: str, old, new, output: str | None = None) -> DataFrame:
    """Replace one exact whole value with another; either may be NULL.

    ``None`` and the spellings Null, NULL, null, None, NONE, none all mean NULL.
    """
    require_columns(df, column)
    c = col(column)
    old, new = null_or_literal(old), null_or_literal(new)
    dtype = df.schema[column].dataType
    match = c.isNull() if old is None else c.eqNullSafe(F.lit(old).cast(dtype))
    repl = F.lit(new) if new is not None else F.lit(None).cast(dtype)
    return replace_column(df, column, F.when(match, repl).otherwise(c), output)


def sort_rows(df: DataFrame, rules: Sequence[tuple[str, str]], position: str | None = None) -> DataFrame:
    """Sort on several keys; a direction other than ``"asc"`` means descending.

    Ascending puts NULL first and descending puts it last, as Spark does. With
    ``position`` the 1-based place in that order is added as a column, which
    keeps the order through later shuffles and writes.
    """
    require_columns(df, [r[0] for r in rules])
    order = [col(c).asc() if d == "asc" else col(c).desc() for c, d in rules]
    if position:
        return with_position(df, order, output=position)
    return df.orderBy(*order)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates (NULL equal to NULL); copies collapse map-side first."""
    return df.distinct()


def _order_key(c: str):
    """A sortable struct placing NULL first ascending and last descending, as Spark sorts."""
    return F.struct(col(c).isNotNull().alias("present"), col(c).alias("value"))


def distinct_by(df: DataFrame, columns: Sequence[str], order_by: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Keep one row per combination of ``columns``, the first in ``order_by``.

    With all sort keys in one direction this is a single aggregation with
    ``min_by``/``max_by`` over the sort keys. With mixed directions each key in
    turn keeps the rows that hold the group's best value for it (a grouped
    minimum or maximum joined back null-safely). Both forms combine partially
    before the shuffle, so a hot combination never piles up in one task.
    Without an order the surviving row is arbitrary; rows tied on every sort
    key are interchangeable.
    """
    columns = require_columns(df, columns)
    if not order_by:
        return df.dropDuplicates(columns)
    require_columns(df, [c for c, _ in order_by])
    directions = {d == "asc" for _, d in order_by}
    rest = [c for c in df.columns if c not in columns]
    if not rest:
        return df.dropDuplicates(columns)
    if len(directions) == 1:
        pick = F.min_by if directions == {True} else F.max_by
        row = fresh_name(df, "row")
        key = F.struct(*[_order_key(c) for c, _ in order_by])
        agg = df.groupBy(*[col(c) for c in columns]).agg(pick(F.struct(*[col(c) for c in rest]), key).alias(row))
        return agg.select(*[col(c) if c in columns else F.col(row).getField(c).alias(c) for c in df.columns])
    survivors = df
    for c, d in order_by:
        (best,) = fresh_names(survivors, ["best"])
        gk = fresh_names(list(survivors.columns) + [best], [f"g{i}" for i in range(len(columns))])
        ordered = _order_key(c)
        agg = F.min(ordered) if d == "asc" else F.max(ordered)
        bests = survivors.groupBy(*[col(g).alias(k) for g, k in zip(columns, gk)]).agg(agg.alias(best))
        joined = survivors.join(bests, null_safe_on(columns, gk), "inner")
        survivors = joined.where(ordered.eqNullSafe(F.col(best))).select(*[col(x) for x in df.columns])
    return survivors.dropDuplicates(columns)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with NULL (or NaN) in any listed column, for every column type."""
    columns = require_columns(df, columns)
    cond = F.lit(True)
    for c in columns:
        x = col(c)
        if df.schema[c].dataType.typeName() in ("float", "double"):
            cond = cond & x.isNotNull() & ~F.isnan(x)
        else:
            cond = cond & x.isNotNull()
    return df.where(cond)


def conditional_column(
    df: DataFrame, output: str, conditions: Sequence[tuple], otherwise=None
) -> DataFrame:
    """Add ``output``: the value of the first true condition, else ``otherwise``.

    A condition is a ``Column`` or a SQL string; a value is a literal or a
    ``Column``. A condition that is NULL counts as not true.
    """
    if not conditions:
        raise ValueError("at least one condition is needed")
    expr = None
    for cond, value in conditions:
        c = F.expr(cond) if isinstance(cond, str) else cond
        v = value if isinstance(value, Column) else F.lit(null_or_literal(value))
        expr = F.when(c, v) if expr is None else expr.when(c, v)
    other = otherwise if isinstance(otherwise, Column) else F.lit(null_or_literal(otherwise))
    return replace_column(df, output, expr.otherwise(other))
