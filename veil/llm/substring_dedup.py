"""Remove passages that an earlier document already holds.

A window is `width` consecutive words of one document. Every word covered by a
window whose word sequence also starts in a document with a smaller id goes.

Hashing and comparing every window would multiply the data, so windows are
first narrowed down with anchors: shorter runs of words that start at positions
which belong, modulo a period, to a difference cover. Any two positions can be
moved on by the same number of words, less than the period, so that both fall
on the cover. Two equal windows, wherever they stand in their documents,
therefore share an anchor. Only windows around anchors that occur in several
documents are then hashed whole and matched.

Exact copies of a whole text are found by digest and skip these steps. All
groups are met by aggregates and splittable joins, whatever their size.

Null texts have no words. A document without an id removes nothing and loses
nothing; documents that share an id don't remove each other's words. Windows
are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.llm.words import BETWEEN_SPACES, texts_in_chunks, words_of
from veil.sources.checkpoints import materialize

#: Each difference modulo the period lies between two of these positions.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)

_KEYS = ["doc_id", "row_key"]


def _emit(texts: DataFrame, names: str, produce) -> DataFrame:
    """Rows of `doc_id`, `row_key` and longs that `produce(words, row numbers, batch, first row)` yields."""
    id_type = texts.schema["doc_id"].dataType.simpleString()
    columns = [*_KEYS, *names.split()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, bounds in texts_in_chunks(batch.column(2)):
                rows, *values = produce(words_of(data, bounds, BETWEEN_SPACES), batch, row)
                at = pa.array(rows + row)
                out = [batch.column(0).take(at), batch.column(1).take(at), *(pa.array(v.astype(np.int64, copy=False)) for v in values)]
                yield pa.RecordBatch.from_arrays(out, columns)

    return texts.mapInArrow(run, f"doc_id {id_type}, row_key long" + "".join(f", {c} long" for c in names.split()))


def _anchors(texts: DataFrame, width: int) -> DataFrame:
    """`anchor` hash and `place` (word number) of each anchor of each document."""
    on_cover = np.isin(np.arange(PERIOD), COVER)

    def produce(words, _batch, _row):
        at, hashes = words.windows(width - PERIOD + 1)
        rows = np.searchsorted(words.first, at, side="right") - 1
        place = at - words.first[rows]
        # documents too short for a whole window need no anchors
        use = on_cover[place % PERIOD] & (np.diff(words.first)[rows] >= width)
        return rows[use], hashes[use].view(np.int64), place[use]

    return _emit(texts, "anchor place", produce)


def _windows(texts: DataFrame, width: int, flag: int) -> DataFrame:
    """`window` hash and `place` of the windows that hold one of the document's `spots` with this flag."""

    def produce(words, batch, row):
        sizes, lists = np.diff(words.first), batch.column(3)
        reach = np.zeros(len(words.hash) + 1, dtype=np.int64)
        for k in np.flatnonzero(lists.slice(row, len(sizes)).is_valid().to_numpy(zero_copy_only=False)).tolist():
            spots = lists[row + k].values.to_numpy()
            place = spots[(spots & flag) > 0] >> 2
            np.add.at(reach, words.first[k] + np.maximum(place - PERIOD + 1, 0), 1)
            np.add.at(reach, words.first[k] + place + 1, -1)
        at, hashes = words.windows(width)
        use = (np.cumsum(reach) > 0)[at]
        at, hashes = at[use], hashes[use]
        rows = np.searchsorted(words.first, at, side="right") - 1
        return rows, hashes.view(np.int64), at - words.first[rows]

    return _emit(texts, "window place", produce)


def without_repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 50) -> DataFrame:
    """`doc_id`, `n_words`, `n_removed` and `kept` (the words left, joined by one space) of each document."""
    if width <= PERIOD:
        raise ValueError(f"width must be over {PERIOD}")
    body = F.col(text).cast("string")
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(body).alias("row_key"), body.alias("text"))
    known = texts.where("doc_id is not null and text is not null")

    digests = known.select(*_KEYS, F.md5("text").alias("digest"))
    least = digests.groupBy("digest").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("n")).where("n > 1")
    copies = materialize(digests.join(least, "digest").where("doc_id > least_id").select(*_KEYS).distinct())

    anchors = _anchors(known, width)
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    spot = F.col("place") * 4 + F.when(F.col("low") < F.col("doc_id"), 2).otherwise(0) + F.when(F.col("high") > F.col("doc_id"), 1).otherwise(0)
    spots = anchors.join(shared, "anchor").groupBy(*_KEYS).agg(F.collect_list(spot).alias("spots"))
    spots = materialize(spots.join(copies, _KEYS, "left_anti"))

    # outer joins leave the texts' side alike in all three places, so that they are shuffled once
    marked = texts.join(spots, _KEYS, "left").select(*_KEYS, "text", "spots")
    first = _windows(marked, width, flag=1).groupBy("window").agg(F.min("doc_id").alias("low"))
    later = _windows(marked, width, flag=2).join(first, "window").where("low < doc_id")
    gone = later.groupBy(*_KEYS).agg(F.collect_list("place").alias("gone"))
    decided = gone.withColumn("copy", F.lit(False)).unionByName(copies.select(*_KEYS, F.array().cast("array<long>").alias("gone"), F.lit(True).alias("copy")))
    return _cut(texts.join(decided, _KEYS, "left").select(*_KEYS, "text", "gone", "copy"), width).withColumnRenamed("doc_id", doc_id)


def _cut(texts: DataFrame, width: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, gone, copy in zip(batch.column(2), batch.column(3), batch.column(4), strict=True):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                sizes.append(len(words))
                if copy.as_py() and len(words) >= width:
                    words = []
                elif gone.is_valid and len(gone):
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    starts = np.unique(gone.values.to_numpy())
                    change[starts] += 1
                    change[starts + width] -= 1
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            out = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(out, ["doc_id", "n_words", "n_removed", "kept"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc_id {id_type}, n_words long, n_removed long, kept string")
