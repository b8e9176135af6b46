"""Link embeddings whose cosine similarity reaches a threshold, and keep one of each linked group.

Vectors meet in hash tables keyed by the signs of random projections; the
number of tables follows from the wanted recall at the threshold. Within a
bucket most pairs are settled by binary codes: a random rotation turns a unit
vector into the signs of its coordinates, stored with the code's inner product
with the vector. Dividing by that factor gives an unbiased estimate of the
inner product with any other vector, and a bound on its error; only pairs whose
upper bound reaches the threshold are computed exactly, in double precision.

Equal vectors are compared once and counted by their number. Large buckets are
cut into blocks that separate tasks compare; tasks return counts and labels,
never pairs.

Vectors that are null, all zero, or hold a null or non-finite component link
with nothing, and so do vectors of different lengths.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.llm.components import LocalLinks, connected_components
from veil.sources.checkpoints import materialize

#: Vectors that one block of a bucket holds; a task compares two blocks.
BLOCK_VECTORS = 4000
#: Most buckets whose vectors are read and prepared together, which costs little more than for one.
BATCH_BUCKETS = 16
#: Mean number of vectors in a bucket that the number of hash bits aims at.
BUCKET_VECTORS = 64
#: Estimates made at once, and components of vectors multiplied at once; they bound the memory that a large bucket takes.
ESTIMATES, COMPONENTS = 1 << 18, 1 << 18
#: Standard errors added to an estimate before a pair is ruled out.
CONFIDENCE = 5.0


def table_plan(vectors: int, similarity: float, recall: float) -> tuple[int, int]:
    """Hash bits of a table and number of tables for so many vectors."""
    same = 1 - math.acos(similarity) / math.pi
    bits = max(4, round(math.log2(max(vectors, 1) / BUCKET_VECTORS + 1)))
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same**bits))


def _rotation(size: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def _directions(size: int, count: int) -> np.ndarray:
    """The directions, one to a column, whose signs make the hash bits of vectors of this size."""
    return np.concatenate([_rotation(size, 100 + k) for k in range(-(-count // size))], axis=1)[:, :count]


def _codes(units: np.ndarray, directions: np.ndarray, bits: int) -> np.ndarray:
    """The hash bits of each vector as one number for each table that the directions make."""
    signs = (units @ directions > 0).reshape(len(units), -1, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def _buckets(units: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The bucket of each vector in each table."""
    size = units.shape[1]
    codes = _codes(units, _directions(size, bits * tables), bits)
    return (codes * tables + np.arange(tables)) * 8192 + size % 8192


def _units(raw: list[bytes]) -> np.ndarray:
    matrix = np.frombuffer(b"".join(raw), dtype="<f8").reshape(len(raw), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _usable(vectors: DataFrame) -> DataFrame:
    """Adds `key` (a digest) and `raw` (the components as doubles), both null if the vector can't be linked."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, keys = [], []
            for vector in batch.column(1):
                values = vector.values if vector.is_valid else None
                numbers = values.to_numpy().astype("<f8") + 0.0 if values is not None and len(values) and not values.null_count else None
                good = numbers is not None and np.isfinite(numbers).all() and numbers.any()
                raw.append(numbers.tobytes() if good else None)
                keys.append(hashlib.md5(raw[-1]).digest() if good else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary()), pa.array(raw, pa.binary())], ["vec_id", "key", "raw"])

    return vectors.mapInArrow(read, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, key binary, raw binary")


def _compare(similarity: float, bits: int, tables: int):
    turns: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def turns_for(size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash directions and the rotation for codes; a task makes them once for all buckets of vectors of a size."""
        if size not in turns:
            turns.clear()
            turns[size] = _directions(size, bits * tables), _rotation(size, 7)
        return turns[size]

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        _, low, high = (k.as_py() for k in key)
        table = table.sort_by([("bucket", "ascending"), ("block", "ascending")])
        bucket, units = table["bucket"].to_numpy(), _units(table["raw"].to_pylist())
        n, size = units.shape
        directions, rotation = turns_for(size)
        earlier = _codes(units, directions[:, : bits * (bucket[0] // 8192 % tables)], bits)
        turned = units @ rotation
        codes = np.where(turned > 0, 1.0, -1.0).astype(np.float32) / np.float32(math.sqrt(size))
        factor = np.einsum("ij,ij->i", codes, turned)
        error = CONFIDENCE * np.sqrt(np.maximum(1 - factor**2, 0) / max(size - 1, 1)) / factor
        least = ((similarity - error) * factor - 1e-5).astype(np.float32)
        turned = turned.astype(np.float32)
        links = LocalLinks(table["copies"].to_numpy())
        # with two blocks, which are of one bucket, only vectors of the first are compared, and only with those of the second
        split = int(np.count_nonzero(table["block"].to_numpy() == low)) if low != high else 0
        ends = [*np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, n]
        for start, end in zip([0, *ends], ends):
            rows, compared = max(1, ESTIMATES // (end - start)), split or end
            for at in range(start, compared, rows):
                after = max(at, split)
                one, other = np.nonzero(turned[at : min(at + rows, compared)] @ codes[after:end].T >= least[after:end])
                one, other = one + at, other + after
                one, other = one[other > one], other[other > one]
                for k in range(0, len(one), pairs := max(1, COMPONENTS // size)):
                    a, b = one[k : k + pairs], other[k : k + pairs]
                    near = np.einsum("ij,ij->i", units[a], units[b]) >= similarity
                    a, b = a[near], b[near]
                    # a pair counts in the first table where it meets
                    first = ~(earlier[a] == earlier[b]).any(axis=1)
                    links.add_pairs(a[first], b[first])
        return links.table(table["key"].combine_chunks())

    return compare


def linked_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    similarity: float = 0.95,
    recall: float = 0.999,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` (the smallest id reached by links) and `kept` for each vector."""
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
    rows = materialize(_usable(rows))
    distinct = materialize(
        rows.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"), F.first("raw").alias("raw"))
    )
    bits, tables = table_plan(distinct.count(), similarity, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column(1).to_pylist()
            lists: list = [None] * len(raw)
            for size in {len(x) for x in raw}:
                of = [k for k, x in enumerate(raw) if len(x) == size]
                for k, found in zip(of, _buckets(_units([raw[k] for k in of]), bits, tables).tolist(), strict=True):
                    lists[k] = found
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, pa.list_(pa.int64()))], ["key", "buckets"])

    placed = distinct.select("key", "raw").mapInArrow(place, "key binary, buckets array<long>")
    placed = materialize(placed.select("key", F.explode("buckets").alias("bucket")))
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    # small buckets of a table are compared several at a time, together no more vectors than a block
    step = 8192 * tables
    together = -1 - (F.expr(f"bucket div {step * BATCH_BUCKETS}") * step + F.col("bucket") % step)
    batch = F.when(F.col("n") <= block_vectors // BATCH_BUCKETS, together).otherwise(F.col("bucket"))
    sizes = sizes.select("bucket", batch.alias("batch"), F.ceil(F.col("n") / block_vectors).cast("int").alias("blocks"))
    members = placed.join(sizes, "bucket").join(distinct.drop("least_id"), "key")
    members = members.withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    compared = materialize(
        members.select("batch", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "key", "raw", "copies", "bucket", "block")
        .groupBy("batch", "low", "high")
        .applyInArrow(_compare(similarity, bits, tables), "key binary, links long, hub binary")
        .where("links > 0")
    )
    groups = connected_components(compared.select(F.col("key").alias("a"), F.col("hub").alias("b"))).withColumnRenamed("node", "key")
    groups = groups.join(distinct.select("key", "least_id"), "key")
    groups = groups.join(groups.groupBy("component").agg(F.min("least_id").alias("group_id")), "component").select("key", "group_id")
    links = compared.groupBy("key").agg(F.sum("links").alias("links"))
    found = distinct.drop("raw").join(groups, "key", "left").join(links, "key", "left")
    component = F.when(F.col("copies").isNull(), F.col("vec_id")).otherwise(F.coalesce("group_id", "least_id"))
    return (
        rows.select("vec_id", "key")
        .join(found, "key", "left")
        .select(
            F.col("vec_id").alias(vec_id),
            F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.col("vec_id").eqNullSafe(component).alias("kept"),
        )
    )
