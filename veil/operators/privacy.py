"""Privacy models: k-anonymity, l-diversity, t-closeness and their combination.

A class is the set of rows sharing one combination of quasi-identifier (QI)
values, NULL equal to NULL and text compared exactly. Every model is one
grouped aggregate over classes, joined back to the rows on the QI columns with a
null-safe equi-join. There is no window over a class, so a class holding a
third of the table is still aggregated map-side and its join is split by
adaptive skew handling rather than landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veil.functions.columns import as_list, col, fresh_names, is_numeric_type, null_safe_on, require_columns
from veil.operators.ranking import with_position
from veil.sources.checkpoints import materialize

SCOPES = ("joint", "per_column")
DISTANCES = ("variational", "max_present")
_DEC = "decimal(38,0)"


def _within(num: Column, den: Column, t: float) -> Column:
    """Whether num / den <= t, decided on integers: t is taken as an exact fraction."""
    over, under = Decimal(str(t)).as_integer_ratio()
    return num * F.lit(Decimal(under)).cast(_DEC) <= F.lit(Decimal(over)).cast(_DEC) * den


def _keys(df: DataFrame, qi: Sequence[str], extra: Sequence[str] = ()) -> list[str]:
    return fresh_names(list(df.columns) + list(extra), [f"qi{i}" for i in range(len(qi))])


def _join_back(df: DataFrame, classes: DataFrame, qi: Sequence[str], keys: Sequence[str], how: str = "left") -> DataFrame:
    """Attach class measures to each row; the helper key columns are dropped."""
    joined = df.join(classes, null_safe_on(qi, keys), how)
    return joined.drop(*keys)


# ---------------------------------------------------------------- class tables
# ``weight`` names a column with the number of rows that each row stands for; by default each is one.


def _row_count(weight: str | None) -> Column:
    return F.sum(col(weight)) if weight else F.count(F.lit(1))


def k_classes(rows: DataFrame, qi: Sequence[str], keys: Sequence[str], size: str, weight: str | None = None) -> DataFrame:
    """One row per class: the QI values (as ``keys``) and the class size."""
    return rows.groupBy(*[col(q).alias(k) for q, k in zip(qi, keys)]).agg(_row_count(weight).alias(size))


def l_classes(rows: DataFrame, qi: Sequence[str], keys: Sequence[str], sensitive: Sequence[str], measure: str) -> DataFrame:
    """One row per class with the fewest distinct non-null values over the sensitive columns."""
    counts = [F.count_distinct(col(s)) for s in sensitive]
    least = counts[0] if len(counts) == 1 else F.least(*counts)
    return rows.groupBy(*[col(q).alias(k) for q, k in zip(qi, keys)]).agg(least.cast("bigint").alias(measure))


def _t_one(rows: DataFrame, qi, keys, s: str, distance: str, weight: str | None = None) -> DataFrame:
    """Per class: numerator and denominator of the distance for sensitive column ``s``.

    With c_v the class's rows holding v, c the class size, T_v the table's rows
    holding v and T the table size, p - q = (c_v*T - T_v*c) / (c*T). Sums of
    these integer numerators are exact, so a distance equal to t is decided
    without rounding.
    """
    (sv, cs, cv, tv, diff) = fresh_names(list(rows.columns) + list(keys), ["sv", "cs", "cv", "tv", "diff"])
    # One aggregate over the rows: counts per (class, value), NULL values included.
    # Class sizes, value totals and the table size all derive from this table.
    # The table has one row per present (class, value) pair, far fewer than the
    # rows; it is written once so the four tables below do not each rescan the input.
    counts = materialize(
        rows.groupBy(*[col(q).alias(k) for q, k in zip(qi, keys)], col(s).alias(sv)).agg(
            _row_count(weight).alias(cv)
        )
    )
    total = counts.agg(F.sum(cv)).scalar().cast(_DEC)
    sizes = counts.groupBy(*[F.col(k) for k in keys]).agg(F.sum(cv).alias(cs))
    per_value = counts.where(F.col(sv).isNotNull())
    table_value = per_value.groupBy(F.col(sv)).agg(F.sum(cv).alias(tv))
    ck = fresh_names(list(keys) + [sv, cs, cv, tv, diff], [f"c{i}" for i in range(len(keys))])
    sizes_r = sizes.select(*[F.col(k).alias(c) for k, c in zip(keys, ck)], F.col(cs))
    detail = per_value.join(sizes_r, null_safe_on(keys, ck), "inner").join(table_value, sv, "inner")
    detail = detail.withColumn(
        diff, F.col(cv).cast(_DEC) * total - F.col(tv).cast(_DEC) * F.col(cs).cast(_DEC)
    )
    if distance == "variational":
        num = F.sum(F.greatest(F.col(diff), F.lit(0).cast(_DEC)))
    elif distance == "max_present":
        num = F.max(F.abs(F.col(diff)))
    else:
        raise ValueError(f"distance must be one of {DISTANCES}, got {distance!r}")
    nums = detail.groupBy(*[F.col(k) for k in keys]).agg(num.alias("num"))
    nk = fresh_names(list(keys) + ["num", cs], [f"n{i}" for i in range(len(keys))])
    nums = nums.select(*[F.col(k).alias(n) for k, n in zip(keys, nk)], F.col("num"))
    out = sizes.join(nums, null_safe_on(keys, nk), "left")
    return out.select(
        *[F.col(k) for k in keys],
        F.coalesce(F.col("num"), F.lit(0).cast(_DEC)).alias("num"),
        (F.col(cs).cast(_DEC) * total).alias("den"),
    )


def t_classes(
    rows: DataFrame, qi, keys, sensitive: Sequence[str], t: float, distance: str, measure: str, flag: str,
    weight: str | None = None,
) -> DataFrame:
    """One row per class: the largest distance over sensitive columns and whether all are within t."""
    tables = [_t_one(rows, qi, keys, s, distance, weight) for s in sensitive]
    out = None
    for i, tab in enumerate(tables):
        d, ok = f"__d{i}", f"__ok{i}"
        tab = tab.select(
            *[F.col(k) for k in keys],
            (F.col("num").cast("double") / F.col("den").cast("double")).alias(d),
            _within(F.col("num"), F.col("den"), t).alias(ok),
        )
        if out is None:
            out = tab
        else:
            rk = [f"__r{i}_{j}" for j in range(len(keys))]
            tab = tab.select(*[F.col(k).alias(r) for k, r in zip(keys, rk)], F.col(d), F.col(ok))
            out = out.join(tab, null_safe_on(keys, rk), "inner").drop(*rk)
    n = len(tables)
    dist = F.col("__d0") if n == 1 else F.greatest(*[F.col(f"__d{i}") for i in range(n)])
    okc = F.col("__ok0")
    for i in range(1, n):
        okc = okc & F.col(f"__ok{i}")
    return out.select(*[F.col(k) for k in keys], dist.alias(measure), okc.cast("int").alias(flag))


# ------------------------------------------------------------- numeric buckets


def bucket_cuts(df: DataFrame, column: str, buckets: int) -> tuple[Column, Column]:
    """Scalar subqueries: the sorted cut array and the effective bucket count.

    With n sorted distinct non-null values and m = min(buckets, n), the cuts are
    the values at 0-based positions ``i * (n div m)`` for i = 1 .. m-1. Distinct
    values are numbered with the distributed position helper; the cut array has
    at most ``buckets - 1`` entries.
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    (v, p) = fresh_names(df, ["v", "p"])
    distinct = df.select(col(column).alias(v)).where(F.col(v).isNotNull()).distinct()
    n = distinct.agg(F.count(F.lit(1))).scalar()
    m = F.least(F.lit(buckets), n)
    step = F.floor(n / F.greatest(m, F.lit(1)))
    ranked = with_position(distinct, [F.col(v).asc()], output=p)
    idx = F.col(p) - 1
    cuts = ranked.where(
        (step > 0) & (F.pmod(idx, F.greatest(step, F.lit(1))) == 0) & (idx >= step) & (idx <= (m - 1) * step)
    ).agg(F.sort_array(F.collect_list(F.col(v))).alias("cuts"))
    return cuts.scalar(), m


def bucketize_distinct(df: DataFrame, column: str, buckets: int = 10, output: str = "bucket") -> DataFrame:
    """Bucket number 0 .. m-1: how many cuts are ``<=`` the value; NULL gives NULL."""
    require_columns(df, column)
    if not is_numeric_type(df, column):
        raise ValueError(f"column {column!r} is not numeric")
    cuts, _ = bucket_cuts(df, column, buckets)
    (cc,) = fresh_names(df, ["cuts"])
    c = col(column)
    # The cut array is projected first: a subquery cannot sit inside a lambda.
    with_cuts = df.withColumn(cc, cuts)
    b = F.when(c.isNotNull(), F.size(F.filter(F.col(cc), lambda x: x <= c))).cast("int")
    if output in df.columns:
        return with_cuts.select(*[b.alias(x) if x == output else col(x) for x in df.columns])
    return with_cuts.select(*[col(x) for x in df.columns], b.alias(output))


def tn_classes(
    rows: DataFrame, qi, keys, sensitive: str, t: float, buckets: int, measure: str, flag: str,
    weight: str | None = None,
) -> DataFrame:
    """Per class: the ordered (earth mover's) distance over buckets of a numeric column.

    For class shares p_j and table shares q_j of the non-null rows per bucket,
    distance = sum_i |sum_{j<=i} (p_j - q_j)| / (m - 1), or 0 when m is 1 or the
    class has no non-null value. Computed exactly from integer counts: one
    aggregate gives each class its rows up to each bucket.
    """
    value, cut, bucket, size, upto, table = fresh_names(
        list(rows.columns) + list(keys), ["value", "cut", "bucket", "size", "upto", "table"]
    )
    cuts, m = bucket_cuts(rows, sensitive, buckets)
    own = [F.col(k) for k in keys]
    stands_for = col(weight) if weight else F.lit(1)
    # The cut array is projected first: a subquery cannot sit inside a lambda.
    with_cuts = rows.select(
        *[col(q).alias(k) for q, k in zip(qi, keys)], col(sensitive).alias(value), stands_for.alias(size), cuts.alias(cut)
    )
    below = F.size(F.filter(F.col(cut), lambda x: x <= F.col(value)))
    binned = with_cuts.select(*own, F.when(F.col(value).isNotNull(), below).alias(bucket), F.col(size))
    counts = [F.coalesce(F.sum(F.when(F.col(bucket) <= i, F.col(size))), F.lit(0)) for i in range(buckets)]
    classes = materialize(binned.groupBy(*own).agg(F.array(*counts).alias(upto)))
    # Buckets from m on are empty, so both running shares are 1 there and add nothing.
    totals = classes.agg(F.array(*[F.sum(F.col(upto)[i]) for i in range(buckets)]).alias(table)).scalar()
    classes = classes.withColumn(table, totals)
    held, total = F.col(upto)[buckets - 1].cast(_DEC), F.col(table)[buckets - 1].cast(_DEC)
    num = F.lit(0).cast(_DEC)
    for i in range(buckets - 1):
        num = num + F.abs(F.col(upto)[i].cast(_DEC) * total - F.col(table)[i].cast(_DEC) * held)
    den = held * total * (m - 1).cast(_DEC)
    zero = (m <= 1) | (held == 0)
    dist = F.when(zero, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))
    ok = F.when(zero, F.lit(True)).otherwise(_within(num, den, t))
    return classes.select(*own, dist.alias(measure), ok.cast("int").alias(flag))


def class_sizes(
    df: DataFrame, qi: Sequence[str], entity: str | Sequence[str] | None = None, k: int | None = None
) -> DataFrame:
    """One row per class: its QI values, ``row_count`` and, with ``entity``, ``entity_count``.

    When one person or visit spans several rows, k-anonymity should count
    entities, not rows: ``entity_count`` is the number of distinct non-null
    entity keys in the class (a two-level aggregation that removes repeats
    map-side). With ``k`` a ``k_anonymity`` flag on the entity count (or the
    row count) is added.
    """
    qi = require_columns(df, qi)
    aggs = [F.count(F.lit(1)).alias("row_count")]
    if entity is not None:
        ent = require_columns(df, as_list(entity))
        aggs.append(F.count_distinct(*[col(e) for e in ent]).alias("entity_count"))
    out = df.groupBy(*[col(q) for q in qi]).agg(*aggs)
    if k is not None:
        measure = "entity_count" if entity is not None else "row_count"
        out = out.withColumn("k_anonymity", (F.col(measure) >= k).cast("int"))
    return out


def class_size_profile(df: DataFrame, qi: Sequence[str], bounds: Sequence[int] = (2, 5, 10)) -> DataFrame:
    """How many classes, and how many rows, fall in each class-size band.

    ``bounds`` cut sizes into bands ``[1, b0)``, ``[b0, b1)``, ... and ``>= last``,
    labelled like ``'1'``, ``'2-4'``, ``'5-9'``, ``'10+'``. Two small aggregates:
    rows per class, then classes per band.
    """
    qi = require_columns(df, qi)
    edges = [1, *[int(b) for b in bounds]]
    if any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError("bounds must be increasing and above 1")
    sizes = class_sizes(df, qi)
    size = F.col("row_count")
    band = None
    for lo, hi in zip(edges, edges[1:]):
        label = str(lo) if hi - lo == 1 else f"{lo}-{hi - 1}"
        cond = (size >= lo) & (size < hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    band = band.otherwise(F.lit(f"{edges[-1]}+"))
    return sizes.groupBy(band.alias("size_band")).agg(
        F.count(F.lit(1)).alias("classes"), F.sum("row_count").alias("rows"), F.min("row_count").alias("smallest")
    )


def set_uniqueness(df: DataFrame, entity: str | Sequence[str], attributes: Sequence[str]) -> DataFrame:
    """For each entity, whether its set of attribute combinations is shared by no other entity.

    A person with several rows is re-identifiable when the set of their
    released combinations is unique, even if every single row sits in a large
    class. Each entity's set is fingerprinted by the exact sum and the count of
    64-bit hashes of its distinct combinations; entities are then counted per
    fingerprint. Everything is a partial aggregate, so an entity with a third
    of all rows is never gathered into one task or one row. Entities with a
    NULL key are left out. Returns one row per entity with ``combinations``,
    ``sharing`` (entities with the same set) and ``unique`` (1 or 0).
    """
    entity = require_columns(df, as_list(entity))
    attributes = require_columns(df, attributes)
    (h,) = fresh_names(df, ["h"])
    known = F.lit(True)
    for e in entity:
        known = known & col(e).isNotNull()
    present = df.where(known)
    # The hash skips NULLs, so each attribute is hashed together with whether it is NULL.
    marked = [c for a in attributes for c in (col(a).isNull(), col(a))]
    hashed = present.select(*[col(e) for e in entity], F.xxhash64(*marked).alias(h)).distinct()
    # Two independent hashes of each combination make set collisions negligible.
    hashed = hashed.withColumn("__h2", F.xxhash64(F.col(h), F.lit("second")))
    sets = hashed.groupBy(*[col(e) for e in entity]).agg(
        F.sum(F.col(h).cast("decimal(38,0)")).alias("__s1"),
        F.sum(F.col("__h2").cast("decimal(38,0)")).alias("__s2"),
        F.count(F.lit(1)).alias("combinations"),
    )
    shared = sets.groupBy("__s1", "__s2", "combinations").agg(F.count(F.lit(1)).alias("sharing"))
    out = sets.join(shared, ["__s1", "__s2", "combinations"], "inner")
    return out.select(*[col(e) for e in entity], "combinations", "sharing",
                      (F.col("sharing") == 1).cast("int").alias("unique"))


# ------------------------------------------------------------ row-level models


def k_anonymity(
    df: DataFrame,
    qi: Sequence[str],
    k: int,
    scope: str = "joint",
    size_column: str = "class_size",
    flag_column: str = "k_anonymity",
) -> DataFrame:
    """Mark rows whose class occurs at least ``k`` times (``flag_column`` 1, else 0).

    ``scope='joint'`` counts QI combinations (Sweeney, 2002) and adds the class
    size. ``scope='per_column'`` instead fails a row if any single QI value
    occurs fewer than ``k`` times in its own column; combinations are not counted.
    NULL is a value like any other, so a rare NULL fails.
    """
    qi = require_columns(df, qi)
    if k < 1:
        raise ValueError("k must be at least 1")
    if scope == "joint":
        keys = _keys(df, qi)
        classes = k_classes(df, qi, keys, size_column)
        out = _join_back(df, classes, qi, keys)
        return out.withColumn(flag_column, (F.col(size_column) >= k).cast("int"))
    if scope != "per_column":
        raise ValueError(f"scope must be one of {SCOPES}, got {scope!r}")
    out = df
    flags = []
    for i, q in enumerate(qi):
        (key, cnt) = fresh_names(list(out.columns), [f"v{i}", f"n{i}"])
        counts = df.groupBy(col(q).alias(key)).agg(F.count(F.lit(1)).alias(cnt))
        out = out.join(counts, col(q).eqNullSafe(F.col(key)), "left").drop(key)
        flags.append(cnt)
    ok = F.lit(True)
    for f in flags:
        ok = ok & (F.col(f) >= k)
    return out.withColumn(flag_column, ok.cast("int")).drop(*flags)


def l_diversity(
    df: DataFrame,
    qi: Sequence[str],
    sensitive: str | Sequence[str],
    l: int,
    measure_column: str = "l_value",
    flag_column: str = "l_diversity",
) -> DataFrame:
    """Distinct l-diversity (Machanavajjhala et al., 2007).

    ``measure_column`` is the number of distinct non-null sensitive values in the
    row's class (the fewest over several sensitive columns); the flag is 1 when
    it reaches ``l``.
    """
    qi = require_columns(df, qi)
    sensitive = require_columns(df, as_list(sensitive))
    keys = _keys(df, qi)
    classes = l_classes(df, qi, keys, sensitive, measure_column)
    out = _join_back(df, classes, qi, keys)
    return out.withColumn(flag_column, (F.col(measure_column) >= l).cast("int"))


def t_closeness(
    df: DataFrame,
    qi: Sequence[str],
    sensitive: str | Sequence[str],
    t: float,
    distance: str = "variational",
    measure_column: str = "t_distance",
    flag_column: str = "t_closeness",
) -> DataFrame:
    """t-closeness of a categorical sensitive column (Li et al., 2007).

    ``distance='variational'`` is the total variation distance between the
    class's and the table's value shares, ``sum(max(p - q, 0))`` over values in
    the class. ``distance='max_present'`` is the largest ``|p - q|`` over values
    present in the class, which can pass classes that are not t-close. NULL
    sensitive values count in the class and table sizes but are never
    compared. Equality with ``t`` passes, decided exactly.
    """
    qi = require_columns(df, qi)
    sensitive = require_columns(df, as_list(sensitive))
    keys = _keys(df, qi)
    classes = t_classes(df, qi, keys, sensitive, t, distance, measure_column, flag_column)
    return _join_back(df, classes, qi, keys)


def t_closeness_numeric(
    df: DataFrame,
    qi: Sequence[str],
    sensitive: str,
    t: float,
    buckets: int = 10,
    measure_column: str = "t_distance",
    flag_column: str = "t_closeness",
) -> DataFrame:
    """t-closeness of a continuous column, bucketed by :func:`bucketize_distinct` cuts."""
    qi = require_columns(df, qi)
    require_columns(df, sensitive)
    if not is_numeric_type(df, sensitive):
        raise ValueError(f"sensitive column {sensitive!r} must be numeric")
    keys = _keys(df, qi)
    classes = tn_classes(df, qi, keys, sensitive, t, buckets, measure_column, flag_column)
    return _join_back(df, classes, qi, keys)


# ------------------------------------------------------------- combined models


@dataclass(frozen=True)
class KAnonymity:
    """Joint k-anonymity over ``qi``."""

    qi: Sequence[str]
    k: int
    code: str = field(default="K")


@dataclass(frozen=True)
class LDiversity:
    """Distinct l-diversity of ``sensitive`` within ``qi`` classes."""

    qi: Sequence[str]
    sensitive: Sequence[str]
    l: int
    code: str = field(default="L")


@dataclass(frozen=True)
class TCloseness:
    """t-closeness of ``sensitive`` within ``qi`` classes."""

    qi: Sequence[str]
    sensitive: Sequence[str]
    t: float
    distance: str = "variational"
    code: str = field(default="T")


@dataclass(frozen=True)
class NumericTCloseness:
    """t-closeness of the numeric column ``sensitive`` within ``qi`` classes, over ``buckets`` of its values."""

    qi: Sequence[str]
    sensitive: str
    t: float
    buckets: int = 10
    code: str = field(default="T")


def _class_pass(model, rows: DataFrame, qi: list[str], sensitive: list[str], keys: list[str], flag: str, weight: str) -> DataFrame:
    """One row per class: whether it passes ``model``."""
    if isinstance(model, KAnonymity):
        tab, ok = k_classes(rows, qi, keys, "__size", weight), F.col("__size") >= model.k
    elif isinstance(model, LDiversity):
        tab, ok = l_classes(rows, qi, keys, sensitive, "__l"), F.col("__l") >= model.l
    elif isinstance(model, TCloseness):
        tab, ok = t_classes(rows, qi, keys, sensitive, model.t, model.distance, "__t", "__ok", weight), F.col("__ok") == 1
    elif isinstance(model, NumericTCloseness):
        tab, ok = tn_classes(rows, qi, keys, sensitive[0], model.t, model.buckets, "__t", "__ok", weight), F.col("__ok") == 1
    else:
        raise ValueError(f"unknown model {model!r}")
    return tab.select(*[F.col(k) for k in keys], ok.alias(flag))


def evaluate_models(df: DataFrame, models: Sequence, output: str = "failed_model") -> DataFrame:
    """Run models in order, each on the rows that passed all earlier ones.

    Every input row comes out once, with ``output`` set to the code of the first
    model it failed (``K``, ``L`` or ``T``) or NULL. A later model's classes and
    table-wide shares are those of the surviving rows. When models use
    different QI lists, rows that pass a later model may no longer satisfy an
    earlier one on the final set.

    All models are decided on one table that counts each combination of the
    columns they name; the rows are joined with the verdicts once.
    """
    if not models:
        raise ValueError("at least one model is needed")
    if output in df.columns:
        raise ValueError(f"column {output!r} already exists")
    used: dict[str, None] = {}
    for model in models:
        sensitive = as_list(getattr(model, "sensitive", ()))
        used |= dict.fromkeys(require_columns(df, [*model.qi, *sensitive]))
        if isinstance(model, NumericTCloseness) and not is_numeric_type(df, model.sensitive):
            raise ValueError(f"sensitive column {model.sensitive!r} must be numeric")
    *names, size = fresh_names([*df.columns, output], [*[f"m{i}" for i in range(len(used))], "size"])
    name = dict(zip(used, names))
    cur = materialize(df.groupBy(*[col(c).alias(n) for c, n in name.items()]).agg(F.count(F.lit(1)).alias(size)))
    cur = cur.withColumn(output, F.lit(None).cast("string"))
    for model in models:
        qi = [name[q] for q in model.qi]
        sensitive = [name[s] for s in as_list(getattr(model, "sensitive", ()))]
        keys = _keys(cur, qi)
        (flag,) = fresh_names(list(cur.columns) + keys, ["pass"])
        classes = _class_pass(model, cur.where(F.col(output).isNull()), qi, sensitive, keys, flag, size)
        cur = _join_back(cur, classes, qi, keys)
        cur = cur.withColumn(
            output, F.when(F.col(output).isNull() & ~F.col(flag), F.lit(model.code)).otherwise(F.col(output))
        ).drop(flag)
    return _join_back(df, cur.drop(size), list(name), names)


def split_verdict(df: DataFrame, flag_column: str) -> tuple[DataFrame, DataFrame]:
    """The rows that pass (flag 1, or NULL failed model) and those that fail."""
    c = F.col(flag_column)
    if df.schema[flag_column].dataType.typeName() == "string":
        return df.where(c.isNull()), df.where(c.isNotNull())
    return df.where(c == 1), df.where(~(c == 1) | c.isNull())
