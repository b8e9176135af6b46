"""Which conversations begin alike: a trie of all their turns.

Serving or training on conversations that share their first turns repeats work
that a cache could save. This finds every shared beginning and what it saves.

A turn counts as a hash of its role and text, so texts never move; a beginning
of a conversation counts as a hash of its turns' hashes. Each task puts its
conversations into a small z-fast trie (Belazzougui, Boldi, Pagh and Vigna,
2009): runs of turns without a branch are one node, found by the hash of the
beginning at the run's two-fattest depth, so that the place of a conversation
takes a number of lookups logarithmic in its length. Batches are inserted one
after the other; then the runs are expanded and the same beginnings of all tasks
added up. A beginning that very many conversations share so leaves a task once.

Null roles and texts count as empty. Rows without a conversation id are left
out. Turns are ordered by number, those without one first; turns with the same
number by role, then by hash. A conversation's turns are held in one task, as a
text would be.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.llm.memory import releasing
from veil.sources.checkpoints import materialize

#: Turns held in a task's trie before it is emptied into the shuffle.
TRIE_TURNS = 1 << 19
#: Ids listed as one piece when the conversations ending at a node are digested.
LISTED_IDS = 4096


def gather_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: `conv_id` and `turns`, for each turn its `key` and the `bytes` of its text."""
    said_by, said = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    key = F.unhex(F.left(F.sha2(F.concat(F.octet_length(said_by).cast("string"), F.lit(":"), said_by, said), 256), F.lit(32)))
    rows = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"), F.struct(F.col(turn).alias("turn"), said_by.alias("role"), key.alias("key"), F.octet_length(said).cast("long").alias("bytes")).alias("t")
    )
    ordered = F.transform(F.array_sort(F.collect_list("t")), lambda t: F.struct(t.key.alias("key"), t.bytes.alias("bytes")))
    return rows.groupBy("conv_id").agg(ordered.alias("turns"))


def two_fattest(low: int, high: int) -> int:
    """The number above `low`, up to `high`, that the largest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Run:
    """A node of the trie with the turns that lead to it alone: depths above `low`, up to `high`, of `path`."""

    __slots__ = ("low", "high", "path", "before", "parent", "least", "first", "second")

    def __init__(self, low: int, high: int, path: list, before: list, parent: Run | None):
        self.low, self.high, self.path, self.before, self.parent = low, high, path, before, parent
        self.least, self.first, self.second = None, 0, 0

    def add(self, least, first: int, second: int) -> None:
        if least is not None and (self.least is None or least < self.least):
            self.least = least
        self.first += first
        self.second += second


class FastTrie:
    """Hashed beginnings of conversations; `path[d]` is the hash of the first d turns."""

    def __init__(self, root: bytes):
        self.root = Run(-1, 0, [root], [0, 0], None)
        self.runs, self.by_handle, self.by_start, self.turns = [self.root], {root: self.root}, {root: self.root}, 0

    def exit_run(self, path: list) -> Run:
        """Where `path` ends or leaves the trie: the last run that it enters."""
        run, low, high = self.root, 0, len(path) - 1
        while low < high:
            depth = two_fattest(low, high)
            found = self.by_handle.get(path[depth])
            if found is None:
                high = depth - 1
            elif found.high < len(path) and found.path[found.high] == path[found.high]:
                run, low = found, found.high
            else:
                return found
        return run if low == len(path) - 1 else self.by_start.get(path[low + 1], run)

    def _index(self, run: Run) -> None:
        self.by_handle[run.path[two_fattest(run.low, run.high)]] = run
        self.by_start[run.path[run.low + 1]] = run

    def _grow(self, run: Run) -> Run:
        self.runs.append(run)
        self.turns += run.high - run.low
        self._index(run)
        return run

    def insert(self, path: list, before: list) -> Run:
        """The run that ends where `path` does, made if need be."""
        run, last = self.exit_run(path), len(path) - 1
        most = min(run.high, last)
        # beginnings agree up to some depth and differ from there on
        shared = bisect_left(range(run.low + 1, most + 1), True, key=lambda d: run.path[d] != path[d]) + run.low
        if shared < run.high:
            upper = Run(run.low, shared, run.path, run.before, run.parent)
            self.turns -= shared - run.low
            run.low, run.parent = shared, upper
            self._index(run)
            run = self._grow(upper)
        return run if shared == last else self._grow(Run(shared, last, path, before, run))

    def expanded(self) -> Iterator[tuple]:
        """(beginning, the one a turn shorter, depth, bytes before its last turn, bytes of that, least id, sums)."""
        for run in sorted(self.runs, key=lambda r: -r.high):
            if run.parent is not None:
                run.parent.add(run.least, run.first, run.second)
            for d in range(run.low + 1, run.high + 1):
                yield run.path[d], run.path[d - 1] if d else None, d, run.before[d], run.before[d + 1] - run.before[d], run.least, run.first, run.second


def _paths(conversations: DataFrame) -> DataFrame:
    """`path`, the hash of each beginning from the empty one on, and `before`, the bytes before each turn."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, before = [], []
            for keys, sizes in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                path, sums = [bytes(16)], [0, 0]
                for key, size in zip(keys or [], sizes or [], strict=True):
                    path.append(hashlib.blake2b(path[-1] + key, digest_size=16).digest())
                    sums.append(sums[-1] + size)
                paths.append(path)
                before.append(sums)
            columns = [batch.column(0), pa.array(paths, pa.list_(pa.binary())), pa.array(before, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "path", "before"])

    id_type = conversations.schema["conv_id"].dataType.simpleString()
    rows = conversations.select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.bytes").alias("sizes"))
    return rows.mapInArrow(chain, f"conv_id {id_type}, path array<binary>, before array<long>")


def _summed(paths: DataFrame, trie_turns: int) -> DataFrame:
    """For every beginning, the least id and the sums of `first` and `second` over the conversations that start with it."""

    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = None
        for batch in batches:
            trie = trie or FastTrie(bytes(16))
            ends: dict[bytes, list] = {}
            for conv_id, path, before, first, second in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                same = ends.setdefault(path[-1], [path, before, conv_id, 0, 0])
                same[2:] = min(same[2], conv_id), same[3] + first, same[4] + second
            for path, before, *values in ends.values():
                trie.insert(path, before).add(*values)
            if trie.turns >= trie_turns:
                yield _table(trie, schema)
                trie = None
        if trie:
            yield _table(trie, schema)

    id_type = paths.schema["conv_id"].dataType.simpleString()
    spark_schema = f"node binary, parent binary, depth long, above long, bytes long, conv_id {id_type}, first long, second long"
    schema = pa.schema(
        [("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("above", pa.int64()), ("bytes", pa.int64())]
        + [("conv_id", _arrow_type(id_type)), ("first", pa.int64()), ("second", pa.int64())]
    )
    found = paths.select("conv_id", "path", "before", "first", "second").mapInArrow(releasing(insert), spark_schema)
    return found.groupBy("node", "parent", "depth", "above").agg(F.min("conv_id").alias("conv_id"), F.sum("first").alias("first"), F.sum("second").alias("second"))


def _arrow_type(name: str) -> pa.DataType:
    return {"string": pa.string(), "int": pa.int32()}.get(name, pa.int64())


def _table(trie: FastTrie, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*trie.expanded(), strict=True), schema.types, strict=True)], schema=schema)


def conversation_trie(conversations: DataFrame, trie_turns: int = TRIE_TURNS) -> DataFrame:
    """One row per different beginning of the conversations, the empty one included.

    `conversations` has one row per id, as from `gather_turns`; null or no turns
    make an empty conversation. A beginning is told by `conv_id`, the smallest
    conversation that has it, and `depth`, its number of turns; `parent_conv_id` tells
    the beginning one turn shorter. `n_convs` conversations start with it, `n_children`
    beginnings are one turn longer, and of those below it, itself included, `n_leaves`
    are whole conversations that no other goes on from. `saved_bytes` is the text that need not be
    read again there if each different turn is read once. `ends_sha256` digests the
    ids of the conversations that end with it.
    """
    paths = materialize(_paths(conversations))
    counted = materialize(_summed(paths.withColumns({"first": F.lit(1), "second": F.lit(0)}), trie_turns).drop("second"))
    children = counted.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(counted.join(children, "node", "left").fillna(0, ["n_children"]))
    # Going down from the root, a conversation is the smallest one from some turn on; until there it shares its turns.
    own = materialize(nodes.groupBy("conv_id").agg(F.min("above").alias("shared"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf")))
    total = F.element_at("before", -1)
    shares = paths.join(own, "conv_id", "left").withColumns({"first": F.coalesce("shared", total), "second": F.coalesce("leaf", F.lit(0))})
    below = _summed(shares, trie_turns).select("node", F.col("first").alias("shared_below"), F.col("second").alias("n_leaves"))
    parents = counted.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(below, "node").join(own.select("conv_id", "shared"), "conv_id").join(parents, "parent", "left").join(_ends(paths), "node", "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        F.col("first").alias("n_convs"),
        "n_children",
        "n_leaves",
        (F.col("shared_below") - F.col("shared") - (F.col("first") - 1) * F.col("above")).alias("saved_bytes"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _ends(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids, ascending and joined by commas, of the conversations that end at each node.

    The ids are listed in pieces first, so that the task that digests a node
    with very many of them reads few rows, one after the other.
    """
    ends = paths.select(F.element_at("path", -1).alias("node"), "conv_id")
    piece = F.floor(F.col("conv_id") / LISTED_IDS) if dict(paths.dtypes)["conv_id"] != "string" else F.left("conv_id", F.lit(4))
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    listed = ends.groupBy("node", piece.alias("piece")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for of, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if of == node:
                    state.update(b",")
                else:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = of, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    in_order = listed.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
    return in_order.mapInArrow(digest, "node binary, ends_sha256 string")
