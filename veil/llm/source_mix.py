"""Mix the sources of a corpus to given weights, to the word.

Every document gets a random key from a hash of its content and the seed. The
documents of a source are sorted by that key in many small ranges; the words
before each document follow from the sums of the ranges before its own and a
running sum inside it. A source's budget is then cut exactly: whole epochs of
all its documents, and of the rest the documents up to the budget, the last one
in part. Only column expressions are used, and no task holds a source whole.

A null text has no words. Documents without a source form a source of their
own. Repeated documents are mixed one by one. The result depends on the rows and
the seed alone, not on how they are stored or split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veil.functions.columns import col, fresh_names
from veil.operators.ranking import with_position
from veil.sources.checkpoints import materialize

WORD = r"[^\x20\x09-\x0D]+"
ADDED = ("size", "source_size", "target", "taken")


def _targets(sizes: DataFrame, weights: Sequence[float], most_epochs: float) -> DataFrame:
    """`target` of each source: its weight's share of all words, at most `most_epochs` times its size.

    What a source can't take is shared among the others by weight, until none
    is above its limit. One small aggregate per step; `level` is the number of
    words that a weight of 1 stands for.
    """
    ranked = with_position(sizes, [F.col("source").asc_nulls_last()], output="rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    shares = materialize(ranked.select("key", "source_size", weight.alias("weight"), (F.col("source_size") * F.lit(float(most_epochs))).alias("most")))
    level, full = 0.0, -1
    while True:
        at_limit = F.col("most") <= F.lit(level) * F.col("weight")
        total, taken, free, n = shares.agg(
            F.sum("source_size"), F.sum(F.when(at_limit, F.col("most"))), F.sum(F.when(~at_limit, F.col("weight"))), F.count_if(at_limit)
        ).first()
        if n == full or not free:
            return shares.withColumn("target", F.least("most", F.lit(level) * F.col("weight")))
        level, full = (total - (taken or 0.0)) / free, n


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most_epochs: float = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    ranges: int | None = None,
) -> DataFrame:
    """The documents with the number of words that the mix takes from each.

    Adds `size` (words of the document), `source_size` and `target` (words of its
    source, and how many the mix wants of them) and `taken` (words taken from the
    document, more than `size` if it is repeated); columns of these names are
    replaced. Sources are weighted by `weights` in the order of their names, over
    and over, the missing one last. The mix is as large as the corpus. Each source
    is sorted in `ranges` pieces, by default four per shuffle partition.
    """
    n = ranges or 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = [c for c in documents.columns if c not in ADDED]
    random, key, part, inside, size, cut = fresh_names(documents, ["random", "source", "range", "inside", "size", "cut"])
    rows = documents.withColumns(
        {
            size: F.coalesce(F.regexp_count(col(text), F.lit(WORD)), F.lit(0)).cast("long"),
            random: F.shiftrightunsigned(F.xxhash64(F.lit(seed), col(doc_id), col(text)), 1),
            # never null, so that it joins and tells a missing source from an empty name
            key: F.coalesce(F.concat(F.lit("="), col(source).cast("string")), F.lit("")),
        }
    )
    rows = rows.withColumn(part, F.shiftright(F.shiftright(random, 32) * F.lit(n), 31))
    sums = materialize(rows.groupBy(F.col(key).alias("key"), F.col(part).alias("part")).agg(F.first(col(source)).alias("source"), F.sum(size).alias("words")))
    targets = _targets(sums.groupBy("key").agg(F.first("source").alias("source"), F.sum("words").alias("source_size")), weights, most_epochs)
    before = F.coalesce(F.sum("words").over(Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ahead = sums.select("key", "part", before.alias("ahead")).join(targets, "key").withColumn("budget", F.round("target").cast("long"))
    ahead = ahead.withColumn("epochs", F.when(F.col("source_size") > 0, F.expr("budget div source_size")).otherwise(0))
    left = F.col("budget") - F.col("epochs") * F.col("source_size") - F.col("ahead")
    ahead = ahead.select(F.col("key").alias(key), F.col("part").alias(part), F.struct("source_size", "target", "epochs", left.alias("left")).alias(cut))
    in_order = Window.partitionBy(key, part).orderBy(random, size).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn(inside, F.coalesce(F.sum(size).over(in_order), F.lit(0))).join(ahead, [key, part])
    in_part = F.greatest(F.lit(0), F.least(F.col(size), F.col(cut).left - F.col(inside)))
    return placed.select(
        *[col(c) for c in kept],
        F.col(size).alias("size"),
        F.col(cut).source_size.alias("source_size"),
        F.col(cut).target.alias("target"),
        (F.col(cut).epochs * F.col(size) + in_part).alias("taken"),
    )


def in_epochs(mix: DataFrame) -> DataFrame:
    """The mix as it is read: a row for each time a document is taken, with `epoch` (from 0) and `n_words`.

    `n_words` is the document's size but where a source's budget ends inside it.
    """
    times = F.when(F.col("taken") > 0, F.ceil(F.col("taken") / F.col("size")))
    rows = mix.where("taken > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), times.cast("int") - 1)))
    return rows.withColumn("n_words", F.least("size", F.col("taken") - F.col("epoch") * F.col("size")))
