"""What someone with a list of known people could find out from a release."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.functions.columns import col, fresh_names, require_columns
from veil.sources.checkpoints import materialize


def linkage_counts(released: DataFrame, known: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Add to each released row ``known_matches`` and ``released_matches``, the rows equal to it in all attributes.

    A row is singled out if both are 1. Rows with a missing attribute match
    nothing, themselves included. Both tables are counted per combination of
    attributes, and only the counts are joined, never matching rows.
    """
    for table in (released, known):
        require_columns(table, attributes)
    keys = fresh_names(released, attributes)

    def ones(table: DataFrame, name: str) -> DataFrame:
        counted = [F.lit(int(name == c)).alias(c) for c in ("known_matches", "released_matches")]
        return table.select(*[col(a).alias(key) for a, key in zip(attributes, keys)], *counted).dropna(subset=keys)

    both = ones(released, "released_matches").unionByName(ones(known, "known_matches"))
    counts = both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("known_matches", "released_matches")])
    # Written first, so that the join can split a combination that very many rows have.
    counts = materialize(counts.where("released_matches > 0"))
    same = [col(a) == F.col(key) for a, key in zip(attributes, keys)]
    return released.join(counts, same, "left").drop(*keys).fillna(0, ["known_matches", "released_matches"])
