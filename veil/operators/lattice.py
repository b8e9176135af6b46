"""Reach k-anonymity by coarsening whole columns, as little as possible.

Each quasi-identifier has levels, from its own values to a single one. Every
combination of levels is judged from one table with a count per combination of
values, written once; the rows are read again only for the release.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veil.functions.columns import col, fresh_names, replace_column, require_columns
from veil.operators.privacy import k_anonymity
from veil.sources.checkpoints import materialize


@dataclass(frozen=True)
class Generalization:
    """The chosen level of each column, and the rows withheld there out of all."""

    levels: dict[str, int]
    withheld: int
    rows: int


def least_generalization(
    df: DataFrame, levels: Mapping[str, Sequence[Column]], fixed: Sequence[str], k: int, most_withheld: float = 0.05
) -> Generalization | None:
    """The least coarse combination of levels at which few enough rows are in classes below ``k``.

    ``levels`` lists expressions for each column, finest first; ``fixed`` columns belong
    to the classes as they are. Among the combinations that withhold at most the share
    ``most_withheld`` of all rows, the lowest sum of levels wins, then the fewest
    withheld rows, then the lower levels in the order of the columns. None if no
    combination is allowed.
    """
    require_columns(df, [*levels, *fixed])
    (n,) = fresh_names(df, ["n"])
    counts = materialize(df.groupBy(*[col(c) for c in [*fixed, *levels]]).agg(F.count("*").alias(n)))
    choices = list(product(*[range(len(of)) for of in levels.values()]))
    each = F.array(*[F.struct(F.lit(i).alias("choice"), *[of[level].alias(f"q{j}") for j, (of, level) in enumerate(zip(levels.values(), chosen))]) for i, chosen in enumerate(choices)])
    coarse = counts.select(*[col(c) for c in fixed], col(n), F.explode(each).alias("c"))
    classes = coarse.groupBy("c", *[col(c) for c in fixed]).agg(F.sum(n).alias(n))
    judged = classes.groupBy("c.choice").agg(F.sum(F.when(F.col(n) < k, F.col(n)).otherwise(0)).alias("withheld"), F.sum(n).alias("rows"))
    # One row per combination of levels, or none for an empty table.
    found = [(sum(choices[r.choice]), r.withheld, choices[r.choice], r.rows) for r in judged.collect()] or [(0, 0, choices[0], 0)]
    allowed = [f for f in found if f[1] <= Fraction(str(most_withheld)) * f[3]]
    if not allowed:
        return None
    _, withheld, chosen, rows = min(allowed)
    return Generalization(dict(zip(levels, chosen)), withheld, rows)


def generalized(df: DataFrame, levels: Mapping[str, Sequence[Column]], fixed: Sequence[str], k: int, chosen: Generalization | None) -> DataFrame:
    """The rows at the chosen levels, without those in classes below ``k``; no rows if nothing was allowed."""
    if chosen is None:
        return df.limit(0)
    size, flag = fresh_names(df, ["size", "flag"])
    coarse = reduce(lambda d, c: replace_column(d, c, levels[c][chosen.levels[c]]), levels, df)
    return k_anonymity(coarse, [*fixed, *levels], k, size_column=size, flag_column=flag).where(F.col(flag) == 1).drop(size, flag)
