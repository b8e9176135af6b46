"""Find and remove documents that hold passages of an evaluation benchmark.

The benchmark's word n-grams are hashed into a set that is sent to every task;
documents are scanned once, where they lie, without a shuffle. A benchmark too
large for one set is scanned in blocks, one pass over the documents each.

A window is `width` consecutive words of a benchmark item, words being runs of
digits, letters and non-ASCII characters whatever the case of A-Z; an item with
fewer words is one window. Every hash hit is compared word by word.

Null and empty texts have no words and are never contaminated. Items without
words match nothing; an item without an id marks words but isn't listed.
Repeated items count once, repeated documents are judged one by one.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.llm.memory import releasing
from veil.llm.words import LETTERS_AND_DIGITS, Words, texts_in_chunks, words_of
from veil.sources.checkpoints import materialize

#: Benchmark text, in bytes, whose windows are held in memory at once.
BLOCK_BYTES = 16 << 20

_FILTER_BITS = 22


class WindowSet:
    """Windows of benchmark items by hash."""

    def __init__(self, items: list[tuple[object, str | None]], width: int):
        self.windows: dict[int, dict[int, list[tuple[bytes, set[str]]]]] = defaultdict(dict)
        if items:
            for _, _, data, bounds in texts_in_chunks(pa.array([t for _, t in items], pa.large_string())):
                self._add(words_of(data, bounds, LETTERS_AND_DIGITS, fold_case=True), items, width)
                items = items[len(bounds) - 1 :]
        self.hashes = {w: np.sort(np.fromiter(t, dtype=np.uint64, count=len(t))) for w, t in self.windows.items()}
        self.filters = {}
        for w, hashes in self.hashes.items():
            self.filters[w] = np.zeros(1 << _FILTER_BITS, dtype=bool)
            self.filters[w][hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def _add(self, words: Words, items: list, width: int) -> None:
        sizes = np.diff(words.first)
        for size in set(np.minimum(sizes, width).tolist()) - {0}:
            at, hashes = words.windows(size)
            rows = np.searchsorted(words.first, at, side="right") - 1
            for k, h, row in zip(at.tolist(), hashes.tolist(), rows.tolist(), strict=True):
                if size == min(int(sizes[row]), width):
                    same = self.windows[size].setdefault(h, [])
                    text = _joined(words, k, size)
                    ids = next((ids for known, ids in same if known == text), None)
                    if ids is None:
                        same.append((text, ids := set()))
                    if items[row][0] is not None:
                        ids.add(str(items[row][0]))

    def scan(self, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words lie in a benchmark window, and the ids of the items found in each text."""
        change = np.zeros(len(words.hash) + 1, dtype=np.int64)
        found: dict[int, set[str]] = defaultdict(set)
        for width, table in self.windows.items():
            at, hashes = words.windows(width)
            maybe = self.filters[width][hashes >> np.uint64(64 - _FILTER_BITS)]
            at, hashes = at[maybe], hashes[maybe]
            known = self.hashes[width]
            near = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            same = known[near] == hashes
            at, hashes = at[same], hashes[same]
            rows = np.searchsorted(words.first, at, side="right") - 1
            for k, h, row in zip(at.tolist(), hashes.tolist(), rows.tolist(), strict=True):
                text = _joined(words, k, width)
                for known_text, ids in table[h]:
                    if known_text == text:
                        change[k] += 1
                        change[k + width] -= 1
                        found[row] |= ids
        return np.cumsum(change[:-1]) > 0, found


def _joined(words: Words, k: int, width: int) -> bytes:
    return b" ".join(words.text(i) for i in range(k, k + width)).lower()


def _window_sets(benchmark: DataFrame, item_id: str, text: str, width: int, block_bytes: int) -> Iterator[WindowSet]:
    """The benchmark's windows, in blocks of about `block_bytes` of text."""
    rows = benchmark.select(F.col(item_id).alias("id"), F.col(text).alias("text")).where("text is not null").distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block) if blocks > 1 else rows
        yield WindowSet([tuple(r) for r in part.collect()], width)


def _scanned(texts: pa.Array, windows: WindowSet) -> Iterator[tuple[int, int, int, set[str], np.ndarray]]:
    """(row, words, words hit, items, hit mask) of each text."""
    for row, to, data, bounds in texts_in_chunks(texts):
        words = words_of(data, bounds, LETTERS_AND_DIGITS, fold_case=True)
        hit, found = windows.scan(words)
        sums = np.concatenate([[0], np.cumsum(hit)])[words.first]
        for k in range(to - row):
            lo, hi = words.first[k], words.first[k + 1]
            yield row + k, int(hi - lo), int(sums[k + 1] - sums[k]), found.get(k, set()), hit[lo:hi]


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = 13,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per document: its id, `n_words`, `hit_runs` and `items`.

    `hit_runs` lists the runs of words inside benchmark passages as alternating
    bounds (first word, word after the last); `items` lists the ids of the items
    found, sorted as strings.
    """
    schema = "id {}, text string, n_words long, hit_runs array<int>, items array<string>"
    schema = schema.format(documents.schema[doc_id].dataType.simpleString())
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")).withColumns(
        {"n_words": F.lit(0).cast("long"), "hit_runs": F.array().cast("array<int>"), "items": F.array().cast("array<string>")}
    )
    for k, windows in enumerate(_window_sets(benchmark, item_id, item_text, width, block_bytes)):
        rows = (materialize(rows) if k else rows).mapInArrow(releasing(_block_scanner(windows)), schema)
    return rows.select(F.col("id").alias(doc_id), "n_words", "hit_runs", "items")


def _block_scanner(windows: WindowSet):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, items = [], [], []
            earlier = zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)
            for (_, n, n_hit, found, hit), (old_runs, old_items) in zip(_scanned(batch.column(1), windows), earlier, strict=True):
                if n_hit and old_runs:
                    hit = hit.copy()
                    for lo, hi in zip(old_runs[::2], old_runs[1::2], strict=True):
                        hit[lo:hi] = True
                sizes.append(n)
                runs.append(np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]]))).tolist() if n_hit else old_runs)
                items.append(sorted(found.union(old_items)) if found else old_items)
            columns = [batch.column(0), batch.column(1), pa.array(sizes, pa.int64())]
            columns += [pa.array(runs, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text", "n_words", "hit_runs", "items"])

    return scan


def _hit_words() -> F.Column:
    """Number of words in the runs of `hit_runs`."""
    signed = F.transform("hit_runs", lambda bound, k: F.when(k % 2 == 1, bound).otherwise(-bound))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, bound: total + bound)


def contamination_digest(found: DataFrame, doc_id: str = "doc_id", least_share: int = 20) -> DataFrame:
    """Counts, a digest of the items and the verdict for each row of `contamination`.

    A document is contaminated if at least one in `least_share` of its words is hit.
    """
    return found.select(doc_id, "n_words", _hit_words().alias("n_hit"), "items").select(
        doc_id,
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * least_share >= F.col("n_words"))).alias("contaminated"),
    )


def without_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = 13,
    least_share: int = 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The documents, all columns kept, without the contaminated ones.

    Rows go through the scan whole, as one struct, so any column names will do.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    found = contamination(documents.select(row, F.col(text).alias("text")), benchmark, "row", "text", item_id, item_text, width, block_bytes)
    kept = found.withColumn("n_hit", _hit_words()).where((F.col("n_hit") == 0) | (F.col("n_hit") * least_share < F.col("n_words")))
    return kept.select("row.*")
