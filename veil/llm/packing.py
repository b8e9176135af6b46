"""Pack documents into token sequences of fixed length with little padding.

Each document is encoded and ended with `end_id`; one longer than a sequence
is cut into full sequences after a shorter first piece. The pieces are then
packed best-fit decreasing: from the longest on, each goes to the open sequence
with the least room that still holds it. A segment tree over the possible
amounts of room finds that sequence in a logarithmic number of steps.

Packing needs only lengths, so only lengths are shuffled. Pieces are dealt
evenly over groups of a fixed mean size, whatever their ids, and each group is
packed by one task; a group leaves one or two sequences partly filled.

A null text counts as empty and gives a piece that holds `end_id` alone.
Repeated rows are packed each for itself. An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.llm.memory import releasing
from veil.llm.tokens import encoder
from veil.sources.checkpoints import materialize

#: Mean number of pieces packed together by one task.
GROUP_PIECES = 500_000


class RoomTree:
    """Segment tree over amounts of room: which is the least, from a given one up, that an open sequence has?"""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(self.leaves)]

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        node = room + self.leaves
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def tightest(self, length: int) -> int | None:
        """The least room of at least `length` that an open sequence has."""
        node = length + self.leaves
        if not self.any[node]:
            while node > 1 and (node & 1 or not self.any[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.any[2 * node])
        return node - self.leaves

    def take(self, room: int) -> int:
        """Remove and return an open sequence with exactly this room."""
        sequence, node = self.open[room].pop(), room + self.leaves
        if not self.open[room]:
            self.any[node] = 0
            while node > 1 and not self.any[node ^ 1]:
                node >>= 1
                self.any[node] = 0
        return sequence


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths must be in descending order."""
    tree, used = RoomTree(capacity), []
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    for k, length in enumerate(lengths.tolist()):
        room = tree.tightest(length)
        if room is None:
            room, place = capacity, len(used)
            used.append(0)
        else:
            place = tree.take(room)
        sequence[k], offset[k] = place, used[place]
        used[place] += length
        if room > length:
            tree.put(room - length, place)
    return sequence, offset


def token_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece: `doc_id`, `piece`, `start`, `length` and `ids_crc32`."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    end = np.array([end_id], dtype="<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        for whole in batches:
            encoded = encode(text.as_py() for text in whole.column(1))
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                out: list[list] = [[] for _ in names]
                for row in range(len(batch)):
                    ids = next(encoded) + end
                    n = len(ids) // 4
                    first = n % capacity or capacity
                    for piece, to in enumerate(range(first, n + 1, capacity)):
                        start = max(0, to - capacity) if piece else 0
                        part = ids[4 * start : 4 * to]
                        values = [row, piece, start, to - start, zlib.crc32(part)]
                        for column, value in zip(out, values, strict=True):
                            column.append(value)
                columns = [batch.column(0).take(pa.array(out[0], pa.int64())), pa.array(out[1], pa.int32())]
                columns += [pa.array(x, pa.int64()) for x in out[2:]]
                yield pa.RecordBatch.from_arrays(columns, names)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(releasing(cut), f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = 1024, length: str = "length", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The pieces with `sequence_id` and `offset` added; every length must be from 1 to `capacity`.

    Sequence ids are unique but leave gaps; offsets in a sequence leave none.
    """
    pieces = materialize(pieces)
    groups = -(-pieces.count() // group_pieces) or 1
    taken = {c.lower() for c in pieces.columns}
    group = next(name for k in range(len(taken) + 1) if (name := f"group_{k}") not in taken)
    dealt = pieces.withColumn(group, F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    kept = pieces.columns

    def pack_group(frame: pd.DataFrame) -> pd.DataFrame:
        number = int(frame[group].iloc[0])
        frame = frame[kept].sort_values(length, ascending=False, kind="stable")
        sequence, offset = best_fit(frame[length].to_numpy(), capacity)
        return frame.assign(sequence_id=sequence + (number << 40), offset=offset)

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy(group).applyInPandas(pack_group, schema)
