"""Distributed positions and running totals.

A window without a partition key, or one partitioned by a hot group, sends all
of its rows to one task. These helpers number rows without that funnel:

* ``with_hash_position`` orders rows by a seeded hash. Rows fall into buckets
  by the hash itself, so bucketing needs no sampling and is the same in every
  branch of a plan and on every retry. Each bucket is numbered by a window and
  a small table of bucket counts gives every bucket its offset.
* ``with_position`` and ``with_running_total`` follow arbitrary sort keys. They
  range-partition the rows, number each partition, and add offsets from a
  table of per-partition counts. The sorted table is written once as a
  reliable checkpoint, so the rows and the counts come from identical data
  even when the input order is not repeatable or an executor is lost.

No task ever holds more than one bucket's or one partition's share of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veil.functions.columns import as_list, col, fresh_names, null_safe_on
from veil.sources.checkpoints import materialize


def _partitions(df: DataFrame) -> int:
    try:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except Exception:
        n = 200
    return max(n, 1)


def _offsets(counts: DataFrame, within_keys: list[str], part: str, cnt: str, off: str) -> DataFrame:
    """Rows before each chunk of a group: a running sum over at most one row per chunk."""
    spec = Window.partitionBy(*[F.col(k) for k in within_keys]) if within_keys else Window
    w = spec.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn(off, F.coalesce(F.sum(cnt).over(w), F.lit(0)))


def _attach(rows: DataFrame, chunks: DataFrame, within: list[str], keys: list[str], part: str, part2: str) -> DataFrame:
    cond = F.col(part) == F.col(part2)
    if within:
        return rows.join(chunks, cond & null_safe_on(within, keys), "inner")
    # At most one row per bucket or partition: a size bound known before running.
    return rows.join(F.broadcast(chunks), cond, "inner")


def with_hash_position(
    df: DataFrame,
    hash_column: str,
    tie_break: Sequence[str],
    within: str | Sequence[str] = (),
    output: str = "pos",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``output``: 1-based positions in a seeded-hash order, per ``within`` group.

    The order is (hash, tie_break...), a total order that only depends on row
    values. Buckets are contiguous ranges of the 64-bit hash, so the bucket
    count (taken from the session by default) changes how the work is split but
    never the positions. Rows identical in hash and tie-break columns get
    consecutive positions in either order.
    """
    within = as_list(within)
    n = buckets or _partitions(df)
    b, b2, rn, cnt, off = fresh_names(df, ["bucket", "bucket2", "rn", "cnt", "off"])
    keys = fresh_names(list(df.columns) + [b, b2, rn, cnt, off], [f"g{i}" for i in range(len(within))])
    # Monotone in the hash: bucket = floor(n * (hash / 2^64 + 1/2)), clamped.
    share = F.col(hash_column).cast("double") / F.lit(float(2 ** 64)) + F.lit(0.5)
    bucket = F.least(F.greatest(F.floor(share * F.lit(n)), F.lit(0)), F.lit(n - 1)).cast("int")
    tagged = df.withColumn(b, bucket)
    w = Window.partitionBy(*[col(c) for c in within], F.col(b)).orderBy(
        F.col(hash_column), *[col(c) for c in tie_break]
    )
    numbered = tagged.withColumn(rn, F.row_number().over(w))
    counts = tagged.groupBy(F.col(b).alias(b2), *[col(c).alias(k) for c, k in zip(within, keys)]).agg(
        F.count(F.lit(1)).alias(cnt)
    )
    chunks = _offsets(counts, keys, b2, cnt, off)
    joined = _attach(numbered, chunks, within, keys, b, b2)
    position = (F.col(rn) + F.col(off)).cast("bigint")
    return joined.select(*[col(c) for c in df.columns], position.alias(output))


def _sorted_with_ids(df: DataFrame, order: Sequence[Column], within: list[str], pid: str, mid: str, partitions: int | None):
    n = partitions or _partitions(df)
    # The id comes last among the range keys, so that rows alike in all others can still be split.
    keys = [*[col(c) for c in within], *order]
    ordered = df.withColumn(mid, F.monotonically_increasing_id()).repartitionByRange(n, *keys, F.col(mid))
    ordered = ordered.sortWithinPartitions(*keys)
    tagged = ordered.withColumn(pid, F.spark_partition_id()).withColumn(mid, F.monotonically_increasing_id())
    return materialize(tagged)


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    within: str | Sequence[str] = (),
    output: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``output``: the 1-based position of each row in ``order`` within each ``within`` group.

    ``order`` is a list of sort expressions (``F.col('x').desc()`` etc.). Rows that
    tie on every sort key get consecutive positions in an unspecified order. NULL
    group values form their own group. The sorted rows are checkpointed once
    (see the module notes), which runs a job when the plan is built.
    """
    within = as_list(within)
    pid, mid, pid2, m0, cnt, off = fresh_names(df, ["pid", "mid", "pid2", "m0", "cnt", "off"])
    keys = fresh_names(list(df.columns) + [pid, mid, pid2, m0, cnt, off], [f"g{i}" for i in range(len(within))])
    tagged = _sorted_with_ids(df, order, within, pid, mid, partitions)
    # One row per (partition, group) chunk: where its ids start and how many rows it has.
    chunks = tagged.groupBy(F.col(pid).alias(pid2), *[col(c).alias(k) for c, k in zip(within, keys)]).agg(
        F.min(mid).alias(m0), F.count(F.lit(1)).alias(cnt)
    )
    chunks = _offsets(chunks, keys, pid2, cnt, off)
    joined = _attach(tagged, chunks, within, keys, pid, pid2)
    position = (F.col(mid) - F.col(m0) + F.col(off) + 1).cast("bigint")
    return joined.select(*[col(c) for c in df.columns], position.alias(output))


def with_running_total(
    df: DataFrame,
    order: Sequence[Column],
    weight: str,
    output: str = "running_total",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``output``: the inclusive running sum of ``weight`` over the whole table in ``order``.

    Ties on the sort keys are summed in an unspecified order, so callers should
    sort on a unique key (for example the distinct values of a column).
    """
    pid, mid, pid2, loc, tot, off = fresh_names(df, ["pid", "mid", "pid2", "loc", "tot", "off"])
    tagged = _sorted_with_ids(df, order, [], pid, mid, partitions)
    # Running sum inside each partition (one partition's rows per window task).
    local_w = Window.partitionBy(pid).orderBy(mid).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn(loc, F.sum(col(weight)).over(local_w))
    totals = tagged.groupBy(F.col(pid).alias(pid2)).agg(F.sum(col(weight)).alias(tot))
    totals = _offsets(totals, [], pid2, tot, off)
    joined = _attach(local, totals, [], [], pid, pid2)
    return joined.select(*[col(c) for c in df.columns], (F.col(loc) + F.col(off)).alias(output))
