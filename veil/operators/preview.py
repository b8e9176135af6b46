"""Previews: a few rows of a technique's effect, or of a privacy verdict.

Statistics behind a technique are always computed over the whole table; only
the display is limited. ``n`` rows are chosen by an ordered limit, which Spark
plans as a distributed top-k.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.functions.columns import as_list, col, fresh_name, require_columns

Technique = Callable[[DataFrame, str], DataFrame]
"""A function ``(df, output_column) -> df`` that writes its result into ``output_column``."""

PREVIEW_ROWS = 20


def preview_before_after(
    df: DataFrame,
    column: str,
    technique: Technique,
    order_by: str | Sequence[str],
    n: int | None = PREVIEW_ROWS,
    group: str | Sequence[str] = (),
    before: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """One row per previewed row: the order key, any group columns, old and new value.

    ``n=None`` compares the whole table.
    """
    order_by = require_columns(df, order_by)
    group = require_columns(df, as_list(group))
    require_columns(df, column)
    before = before or f"{column}_before"
    after = after or f"{column}_after"
    tmp = fresh_name(df, "after")
    applied = technique(df, tmp)
    keep = [c for c in order_by + group if c != column]
    out = applied.select(*[col(c) for c in keep], col(column).alias(before), F.col(tmp).alias(after))
    if n is None:
        return out
    return out.orderBy(*[col(c).asc() for c in order_by]).limit(int(n))


def preview_json(
    df: DataFrame,
    column: str,
    technique: Technique,
    order_by: str | Sequence[str],
    n: int = PREVIEW_ROWS,
    group: str | None = None,
    output: str = "result",
    after_name: str | None = None,
) -> DataFrame:
    """One row, one column: ``{"before": {col: [...]}, "after": {col: [...]}}`` as JSON.

    The arrays follow ``order_by``; NULL appears as JSON null in its place. With
    ``group`` a ``"group_column"`` object is added. ``n`` must be bounded, since
    the preview is gathered into one row.
    """
    if n is None or n < 1:
        raise ValueError("a JSON preview needs a positive row count")
    order_by = require_columns(df, order_by)
    rows = preview_before_after(df, column, technique, order_by, n, as_list(group) if group else (), "__b", "__a")
    ordered = F.array_sort(F.collect_list(F.struct(*[col(c) for c in order_by], F.col("__b"), F.col("__a"),
                                                   *([col(group)] if group else []))))
    gathered = rows.agg(ordered.alias("__rows"))
    name_after = after_name or column
    parts = [
        F.struct(F.transform(F.col("__rows"), lambda r: r["__b"]).alias(column)).alias("before"),
        F.struct(F.transform(F.col("__rows"), lambda r: r["__a"]).alias(name_after)).alias("after"),
    ]
    if group:
        parts.append(F.struct(F.transform(F.col("__rows"), lambda r: r[group]).alias(group)).alias("group_column"))
    return gathered.select(F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}).alias(output))


def preview_verdict(
    verdict: DataFrame,
    flag_column: str,
    order_by: str | Sequence[str],
    columns: Sequence[str] | None = None,
    n: int | None = PREVIEW_ROWS,
    side: str = "side",
    passing: str = "enough_df",
    failing: str = "not_enough_df",
) -> DataFrame:
    """Up to ``n`` passing and ``n`` failing rows, each the first by ``order_by``, tagged by ``side``.

    A row passes when its flag is 1 (or, for a text flag such as ``failed_model``, NULL).
    """
    order_by = require_columns(verdict, order_by)
    columns = list(columns) if columns is not None else [c for c in verdict.columns if c != flag_column]
    require_columns(verdict, columns)
    flag = F.col(flag_column)
    if verdict.schema[flag_column].dataType.typeName() == "string":
        ok = flag.isNull()
    else:
        ok = F.coalesce(flag == 1, F.lit(False))

    def take(cond, label):
        part = verdict.where(cond).select(F.lit(label).alias(side), *[col(c) for c in columns])
        if n is None:
            return part
        return part.orderBy(*[col(c).asc() for c in order_by]).limit(int(n))

    return take(ok, passing).unionByName(take(~ok, failing))


def preview_verdict_json(
    verdict: DataFrame,
    flag_column: str,
    order_by: str | Sequence[str],
    columns: Sequence[str],
    n: int = PREVIEW_ROWS,
    output: str = "result",
) -> DataFrame:
    """One row, one column: ``{"enough_df": {col: [...]}, "not_enough_df": {col: [...]}}`` as JSON.

    Each side holds up to ``n`` rows, first by ``order_by``; columns are listed in
    the given order with NULL as JSON null in its place.
    """
    if n is None or n < 1:
        raise ValueError("a JSON preview needs a positive row count")
    order_by = require_columns(verdict, order_by)
    columns = list(columns)
    tagged = preview_verdict(verdict, flag_column, order_by, list(dict.fromkeys(order_by + columns)), n)
    row = F.struct(*[col(c) for c in order_by], *[col(c).alias(f"__v{i}") for i, c in enumerate(columns)])

    def field(name: str):
        return lambda r: r[name]

    def side(label: str):
        rows = F.array_sort(F.collect_list(F.when(F.col("side") == label, row)))
        return F.struct(*[F.transform(rows, field(f"__v{i}")).alias(c) for i, c in enumerate(columns)])

    gathered = tagged.agg(side("enough_df").alias("enough_df"), side("not_enough_df").alias("not_enough_df"))
    return gathered.select(F.to_json(F.struct("enough_df", "not_enough_df"), {"ignoreNullFields": "false"}).alias(output))
