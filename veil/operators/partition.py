"""Reach k-anonymity by splitting a table into ever smaller classes.

All rows start in one class. A class is split at the median of the column in
which it is widest, as long as both halves keep ``k`` rows (LeFevre, DeWitt and
Ramakrishnan, 2006), so dense regions get narrow ranges and sparse ones wide ones.

Only counts per combination of values take part. All classes of a level are
split together: their values stand in one global order, and one running total
over it gives every median. No task holds a class, and the number of jobs
follows the depth of the splits, not the number of classes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.functions.columns import col, fresh_names, require_columns
from veil.operators.ranking import with_running_total
from veil.sources.checkpoints import materialize


def _splits(cells: DataFrame, values: list[str], spans: list[int], k: int) -> DataFrame:
    """For each class that can be split: the column's position ``which`` and its median ``at``.

    The median is the smallest value with at least half of the class's rows at or below it.
    """
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("which"), col(v).alias("value")) for i, v in enumerate(values)]))
    counts = cells.select("class", "n", each.alias("v")).groupBy("class", "v.which", "v.value").agg(F.sum("n").alias("n"))
    running = with_running_total(counts, [F.col("class"), F.col("which"), F.col("value")], "n", "upto")
    whole = running.groupBy("class", "which").agg(
        F.sum("n").alias("rows"), F.max("upto").alias("end"), (F.max("value") - F.min("value")).cast("decimal(38,0)").alias("width")
    )
    below = F.col("upto") - (F.col("end") - F.col("rows"))
    medians = running.drop("n").join(whole, ["class", "which"]).withColumn("below", below).where(2 * F.col("below") >= F.col("rows"))
    medians = medians.groupBy("class", "which", "rows", "width").agg(F.min(F.struct("value", "below")).alias("median"))
    # Widths as shares of the table's widths, brought to a common denominator so that they compare exactly.
    shares = [reduce(lambda a, b: a * b, [s or 1 for j, s in enumerate(spans) if j != i], 1) if span else 0 for i, span in enumerate(spans)]
    share = F.col("width") * F.element_at(F.array(*[F.lit(s).cast("decimal(38,0)") for s in shares]), F.col("which") + 1)
    both = (F.col("median.below") >= k) & (F.col("rows") - F.col("median.below") >= k)
    best = medians.where(both).groupBy("class").agg(F.max(F.struct(share.alias("share"), (-F.col("which")).alias("first"), F.col("median.value").alias("at"))).alias("best"))
    return best.select("class", (-F.col("best.first")).alias("which"), "best.at")


def k_partition(df: DataFrame, columns: Sequence[str], k: int, size: str = "class_size") -> DataFrame:
    """Add each row's class: ``<column>_low`` and ``<column>_high`` for every column, and the class size.

    ``columns`` hold whole numbers; NULL counts as 0. Of two columns equally wide
    the first is split. If the widest can't be split, the next one is tried.
    Rows with equal values always share a class. A table of fewer than ``k`` rows
    stays one class.
    """
    columns = require_columns(df, columns)
    values = [f"v{i}" for i in range(len(columns))]
    filled = [F.coalesce(col(c).cast("long"), F.lit(0).cast("long")) for c in columns]
    cells = materialize(df.groupBy(*[c.alias(v) for c, v in zip(filled, values)]).agg(F.count("*").alias("n")).withColumn("class", F.lit("")))
    bounds = cells.agg(*[F.max(v) - F.min(v) for v in values]).first()
    spans, done, still = [int(b or 0) for b in bounds], [], cells
    while not still.isEmpty():
        split = still.join(_splits(still, values, spans, k), "class", "left")
        value = F.element_at(F.array(*[col(v) for v in values]), F.col("which") + 1)
        side = F.when(value <= F.col("at"), "0").when(value > F.col("at"), "1").otherwise("")
        level = materialize(split.select(*values, "n", F.concat("class", side).alias("class"), F.col("at").isNotNull().alias("split")))
        done.append(level.where("not split").drop("split"))
        still = level.where("split").drop("split")
    placed = reduce(DataFrame.union, done, cells.limit(0))
    lows, highs = [f"{c}_low" for c in columns], [f"{c}_high" for c in columns]
    ranges = [F.min(v).alias(low) for v, low in zip(values, lows)] + [F.max(v).alias(high) for v, high in zip(values, highs)]
    classes = placed.groupBy("class").agg(*ranges, F.sum("n").alias(size))
    keys = fresh_names([*df.columns, *lows, *highs, size], values)
    classes = placed.select("class", *[col(v).alias(key) for v, key in zip(values, keys)]).join(classes, "class").drop("class")
    joined = df.join(classes, reduce(lambda a, b: a & b, [c == col(key) for c, key in zip(filled, keys)]))
    types = [df.schema[c].dataType for c in columns]
    added = [col(x).cast(t).alias(x) for c, t in zip(columns, types) for x in (f"{c}_low", f"{c}_high")]
    return joined.select(*[col(c) for c in df.columns], *added, col(size))
