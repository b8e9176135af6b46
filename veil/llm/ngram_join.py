"""Find near-duplicate documents: all pairs whose sets of word n-grams have a high Jaccard similarity.

1. Each distinct text gets a MinHash signature in several bands of equal length.
   Two texts meet if they share a band. The length is the greatest at which a
   pair at the threshold meets in some band with the wanted probability
   (`prefix_depth`); it depends on the settings alone, not on the texts.
2. Texts that meet are gathered into candidate groups, so that each text is
   sent once, not once per tree.
3. Within a group every pair is compared exactly on its n-gram sets. Large
   groups are cut into blocks that are compared pairwise by separate tasks;
   tasks return counts and labels, never pairs.

What is counted per prefix, group or text is written before it is joined back,
so that Spark can split the join where one of them has very many rows.

Exact copies are compared once and counted by their number. A text with fewer
words than an n-gram has one n-gram, all its words. Null texts and texts
without words have no links and stand alone. The result has one row for each
row of the input, repeated rows and null ids included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.llm.components import LocalLinks, connected_components
from veil.llm.memory import releasing
from veil.llm.words import BETWEEN_SPACES, Words, texts_in_chunks, words_of
from veil.sources.checkpoints import materialize

#: Texts and words of a candidate group that one block holds; a task compares two blocks.
BLOCK_TEXTS = 2000
BLOCK_WORDS = 2_000_000


def prefix_depth(trees: int, depth: int, similarity: float, recall: float) -> int:
    """The longest prefix at which a pair of this similarity meets in some tree with probability `recall`."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def _ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every n-gram, in text order; a short text has one."""
    at, hashes = words.windows(n)
    rows = np.searchsorted(words.first, at, side="right") - 1
    sizes = np.diff(words.first)
    for size in range(1, n):
        if (sizes == size).any():
            few_at, few = words.windows(size)
            few_rows = np.searchsorted(words.first, few_at, side="right") - 1
            short = sizes[few_rows] == size
            rows, hashes = np.append(rows, few_rows[short]), np.append(hashes, few[short])
    order = np.argsort(rows, kind="stable")
    return hashes[order], rows[order]


def _prefix_hashes(hashes: np.ndarray, rows: np.ndarray, texts: int, trees: int, depth: int) -> np.ndarray:
    """For each text and tree, a hash of the first `depth` MinHash values; rows without n-grams are zero."""
    draws = np.random.default_rng(11).integers(0, 1 << 63, (trees, depth, 2), dtype=np.uint64)
    out = np.zeros((texts, trees), dtype=np.uint64)
    present, begin = np.unique(rows, return_index=True)
    if len(present):
        for tree in range(trees):
            label = np.full(len(present), tree + 1, dtype=np.uint64)
            for shift, factor in draws[tree]:
                least = np.minimum.reduceat((hashes ^ shift) * (factor | np.uint64(1)), begin)
                label = (label ^ least ^ (least >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
                label ^= label >> np.uint64(32)
            out[present, tree] = label
    return out


def _signatures(texts: DataFrame, n: int, trees: int, depth: int) -> DataFrame:
    """`doc_id`, `text_key`, `n_words` and `prefixes` of each document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prefixes = [], []
            for row, to, data, bounds in texts_in_chunks(batch.column(2)):
                words = words_of(data, bounds, BETWEEN_SPACES)
                sizes.append(np.diff(words.first))
                prefixes.append(_prefix_hashes(*_ngrams(words, n), to - row, trees, depth))
            if sizes:
                values = pa.array(np.concatenate(prefixes).view(np.int64).ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * trees), values)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(np.concatenate(sizes)), lists],
                    ["doc_id", "text_key", "n_words", "prefixes"],
                )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(releasing(sign), f"doc_id {id_type}, text_key binary, n_words long, prefixes array<long>")


def _meetings(texts: DataFrame) -> DataFrame:
    """Edges between texts that share a prefix and the least text that has it."""
    places = texts.select("text_key", F.explode("prefixes").alias("place"))
    hubs = places.groupBy("place").agg(F.min("text_key").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    return places.join(materialize(hubs), "place").where("text_key != hub").select(F.col("text_key").alias("a"), F.col("hub").alias("b"))


def _compare(n: int, similarity: float):
    """Exact comparison of the texts of one group, or of two of its blocks."""

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        _, low, high = (k.as_py() for k in key)
        if low != high:  # texts of the lower block first
            table = table.take(pa.array(np.argsort(table["block"].to_numpy(), kind="stable")))
        hashes, rows, seen = [], [], 0
        for _, _, data, bounds in texts_in_chunks(table["text"]):
            found, of = _ngrams(words_of(data, bounds, BETWEEN_SPACES), n)
            hashes.append(found)
            rows.append(of + seen)
            seen += len(bounds) - 1
        _, gram = np.unique(np.concatenate(hashes), return_inverse=True)
        pairs = np.unique(np.concatenate(rows) * (gram.max() + 1) + gram)  # each n-gram once a text
        row, gram = np.divmod(pairs, gram.max() + 1)
        sizes, first = np.bincount(row, minlength=seen), np.searchsorted(row, np.arange(seen + 1))
        order = np.argsort(gram, kind="stable")
        holders, begin = row[order], np.searchsorted(gram[order], np.arange(gram.max() + 2))
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))

        links = LocalLinks(table["copies"].to_numpy())
        # with two blocks, only texts of the first are compared, and only with those of the second
        split = int(np.count_nonzero(table["block"].to_numpy() == low)) if low != high else 0
        for k in range(seen if low == high else split):
            after = place[first[k] : first[k + 1]] + 1  # later texts with the same n-gram stand behind
            to = begin[gram[first[k] : first[k + 1]] + 1]
            some = after < to
            if some.any():
                shared = np.bincount(np.concatenate([holders[i:j] for i, j in zip(after[some], to[some], strict=True)]), minlength=seen)
                shared[:split] = 0
                links.add(k, np.flatnonzero((shared > 0) & (shared >= similarity * (sizes + sizes[k] - shared) - 1e-9)))
        return links.table(table["text_key"].combine_chunks())

    return compare


def near_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    n: int = 5,
    similarity: float = 0.8,
    recall: float = 0.999,
    trees: int = 20,
    depth: int = 8,
    block_texts: int = BLOCK_TEXTS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """`doc_id`, `class_id`, `n_links`, `text_key` and `class_key` for each document.

    `n_links` counts the other documents that are similar enough, copies
    included; `class_id` is the smallest id that can be reached by links.
    `text_key` is a digest of the text; `class_key` names the class whatever the
    ids, and is null for texts without words.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.unhex(F.md5(F.col(text).cast("string"))).alias("text_key"), F.col(text).cast("string").alias("text"))
    signed = materialize(_signatures(texts, n, trees, prefix_depth(trees, depth, similarity, recall)))
    distinct = signed.where("n_words > 0").groupBy("text_key").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("copies"), F.first("n_words").alias("n_words"), F.first("prefixes").alias("prefixes")
    )
    distinct = materialize(distinct)
    groups = connected_components(_meetings(distinct)).withColumnRenamed("node", "text_key")
    members = distinct.drop("prefixes").join(groups, "text_key")
    sizes = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / block_texts, F.sum("n_words") / block_words)).cast("int").alias("blocks")
    )
    members = members.join(materialize(sizes), "component").withColumn("block", F.pmod(F.xxhash64("text_key"), "blocks").cast("int"))
    # one document of each distinct text brings the text along
    bodies = texts.join(members, (texts.text_key == members.text_key) & texts.doc_id.eqNullSafe(members.least_id)).select(
        members.text_key, "text", "component", "copies", "block", "blocks"
    )
    paired = bodies.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "text_key", "text", "copies", "block")
    compared = materialize(
        paired.dropDuplicates(["component", "low", "high", "text_key"])
        .groupBy("component", "low", "high")
        .applyInArrow(_compare(n, similarity), "key binary, links long, hub binary")
    )
    linked = compared.groupBy(F.col("key").alias("text_key")).agg(F.sum("links").alias("links")).where("links > 0")
    classes = connected_components(compared.select(F.col("key").alias("a"), F.col("hub").alias("b")))
    classes = classes.withColumnRenamed("node", "text_key").join(distinct.select("text_key", "least_id"), "text_key")
    least = classes.groupBy("component").agg(F.min("least_id").alias("class_id"))
    classes = classes.join(materialize(least), "component").join(linked, "text_key").select("text_key", "class_id", "links", "component")
    found = materialize(distinct.select("text_key", "copies", "least_id").join(classes, "text_key", "left"))
    own = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.coalesce("class_id", "least_id"))
    return signed.select("doc_id", "text_key").join(found, "text_key", "left").select(
        F.col("doc_id").alias(doc_id),
        own.alias("class_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        "text_key",
        F.when(F.col("copies").isNotNull(), F.coalesce("component", "text_key")).alias("class_key"),
    )


def one_of_each_class(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The documents, all columns kept, with one left of each near-duplicate class: the one with the smallest id.

    Texts without words all stay. `settings` go to `near_duplicates`.
    """
    found = near_duplicates(documents, doc_id, text, **settings).where("class_key is not null")
    first = F.min(F.struct(F.col(doc_id).isNull(), F.col(doc_id).alias("id"), "text_key")).alias("first")
    first = found.groupBy("class_key").agg(first).select("first.id", "first.text_key", F.lit(True).alias("first"))
    body = F.col(f"`{text}`").cast("string")
    has_words = F.coalesce(body.rlike(r"[^ \t-\r]"), F.lit(False))
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    rows = documents.select(row, F.col(f"`{doc_id}`").alias("own_id"), F.unhex(F.md5(body)).alias("own_key"), has_words.alias("has_words"))
    kept = rows.where("has_words").join(first, (rows.own_key == first.text_key) & rows.own_id.eqNullSafe(first.id), "left_semi")
    return kept.dropDuplicates(["own_key", "own_id"]).select("row.*").union(rows.where("not has_words").select("row.*"))
