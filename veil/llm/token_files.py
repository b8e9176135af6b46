"""Token ids of documents as Parquet files that can be read in part.

Each row holds one document: its id, the number of tokens before it in its
file part, its own number of tokens and the ids as a list column. The ids are
dictionary-encoded (16 bits or less each before compression); the sorted
numbers are delta-encoded. Row groups and pages are small enough, and carry
page indexes, so that a reader can fetch the counts alone, or the tokens of a
range of documents, without reading the rest.

A null text counts as empty; every document ends with `end_id`. Documents with
the same id are ordered by their text's hash. An empty table gives files
without rows.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veil.llm.memory import releasing
from veil.llm.tokens import encoder
from veil.sources.checkpoints import checkpoint_dir

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
#: Tokens sent to the writer at once.
BATCH_TOKENS = 1 << 20


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Encode every document and write the token files in ascending order of `doc_id`."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    id_type = rows.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = encoder(tokenizer_file).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            encoded, row = encode(text.as_py() for text in batch.column(1)), 0
            while row < len(batch):
                ids, first, size = [], row, 0
                while row < len(batch) and size < BATCH_TOKENS:
                    ids.append(next(encoded) + end)
                    size += len(ids[-1]) // 4
                    row += 1
                bounds = np.cumsum([0] + [len(x) // 4 for x in ids])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(ids), part, dtype=np.int32)),
                        batch.column(0).slice(first, len(ids)),
                        pa.array(start + bounds[:-1]),
                        pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))),
                    ],
                    ["part", "doc_id", "start_in_part", "n_tokens", "tokens"],
                )
                start += size

    schema = f"part int, doc_id {id_type}, start_in_part long, n_tokens long, tokens array<int>"
    (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(releasing(encode), schema)
        .write.option("compression", "zstd")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary#doc_id", "false")
        .option("parquet.enable.dictionary#start_in_part", "false")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Columns `doc_id`, `start` (tokens of all documents before it), `n_tokens` and `tokens`.

    Only the counts are read to place the parts; there is one total per part.
    """
    files = spark.read.parquet(path)
    totals = files.groupBy("part").agg(F.max(F.col("start_in_part") + F.col("n_tokens")).alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = F.broadcast(totals.select("part", before.alias("before")))
    return files.join(placed, "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "tokens")


def token_digests(tokens: DataFrame) -> DataFrame:
    """`ids_crc32` in place of the ids: the checksum of a document's ids as little-endian 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            bounds, ids = lists.offsets.to_numpy(), memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(releasing(digest), f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def scratch_path(spark: SparkSession) -> str:
    """A new folder name in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
