"""Column-name helpers shared by every operator.

Operators address columns by name. Names may hold dots, spaces or Korean text, so
they are always quoted with back-ticks before Spark resolves them, and helper
columns get names that cannot collide with the caller's.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType


def quote(name: str) -> str:
    """Back-tick quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A reference to the column called exactly ``name``."""
    return F.col(quote(name))


def as_list(names: str | Iterable[str]) -> list[str]:
    if isinstance(names, str):
        return [names]
    return list(names)


def require_columns(df: DataFrame, names: str | Iterable[str]) -> list[str]:
    """Fail before any data is read if a named column is missing.

    A typo in a column name must not silently leave an identifier in the output,
    so every operator checks its arguments against the schema.
    """
    names = as_list(names)
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"unknown column(s) {missing}; table has {df.columns}")
    return names


def fresh_name(taken: DataFrame | Iterable[str], base: str) -> str:
    """A column name starting with ``base`` that is not in ``taken``."""
    names = set(taken.columns if isinstance(taken, DataFrame) else taken)
    lowered = {n.lower() for n in names}
    candidate = f"__{base}"
    i = 0
    while candidate in names or candidate.lower() in lowered:
        i += 1
        candidate = f"__{base}_{i}"
    return candidate


def fresh_names(taken: DataFrame | Iterable[str], bases: Sequence[str]) -> list[str]:
    names = set(taken.columns if isinstance(taken, DataFrame) else taken)
    out = []
    for b in bases:
        n = fresh_name(names, b)
        names.add(n)
        out.append(n)
    return out


def replace_column(df: DataFrame, name: str, value: Column, output: str | None = None) -> DataFrame:
    """Write ``value`` over column ``name`` in place, or into ``output``.

    Replacing in place keeps the column's position; a new ``output`` column is
    appended at the end (or overwritten in place if it already exists).
    """
    target = output or name
    if target in df.columns:
        return df.select(
            *[value.alias(c) if c == target else col(c) for c in df.columns]
        )
    return df.select(*[col(c) for c in df.columns], value.alias(target))


def null_safe_on(left_names: Sequence[str], right_names: Sequence[str]) -> Column:
    """Join condition treating NULL as equal to NULL, column by column."""
    cond = None
    for a, b in zip(left_names, right_names):
        c = col(a).eqNullSafe(col(b))
        cond = c if cond is None else cond & c
    return cond if cond is not None else F.lit(True)


def is_integral_type(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, IntegralType)


def is_numeric_type(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


# Spellings of SQL NULL accepted wherever a user passes a value as text.
NULL_SPELLINGS = ("Null", "NULL", "null", "None", "NONE", "none")


def null_or_literal(value):
    """``None`` (or one of the NULL spellings) becomes SQL NULL; anything else a literal."""
    if value is None or (isinstance(value, str) and value in NULL_SPELLINGS):
        return None
    return value
