"""Score documents for toxicity with a small recurrent network.

Each word enters as the sum of a learned vector for the word and vectors for
the runs of three and five characters in it, so that unseen forms of a known
stem still count. A bidirectional gated recurrent unit reads windows of words,
attention pools its states, and a document scores as its worst window. Windows
overlap by half and cover the whole text, whatever its length.

The network learns from every labelled document. They are dealt over shares of
a fixed mean size; a task trains a copy of the network on each share, and the
copies are averaged. Labels mark documents, not passages: after a first course
on windows that cover every word, a second one goes on with the windows that look
most toxic in each document. The verdict's threshold is then the one that makes
the fewest errors on all labelled documents, read whole.

Null texts and texts without words score 0. Without labelled documents of both
kinds every document scores 0. Repeated rows are scored each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.llm.memory import releasing
from veil.llm.words import LETTERS_AND_DIGITS, Words, mix, texts_in_chunks, words_of
from veil.operators.marks import with_mark
from veil.sources.checkpoints import materialize, removing_checkpoints

WINDOW = 32
STRIDE = 16
#: Mean number of labelled documents in a share.
SHARE_DOCUMENTS = 8000
#: Words of texts that training mixes at once.
BLOCK_WORDS = 1 << 20

#: The least number of windows that a first and a second course train on, in all and for each document; few are repeated.
FIRST_COURSE, SECOND_COURSE = 50_000, 70_000
DOCUMENT_WINDOWS = 4
#: How fast parameters shrink in training, against learning texts by heart.
DECAY = 1.0
#: Labelled documents in which a word must occur to get a vector of its own, and the most words that get one.
WORD_DOCUMENTS, OWN_WORDS = 3, 1 << 16
#: Steps to one unit of a logit, in which thresholds are told apart.
LOGIT_STEPS = 1000
#: Parameter rows averaged together.
_PIECE = 1 << 10
#: Words whose character runs are summed at once; the vectors of the runs take far more memory than those of the words.
_SUMMED = 1 << 12

_SIZE, _STATE, _SLOTS = 12, 8, 1 << 16
_LETTER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LETTER[0x41:0x5B] += np.uint64(32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (np.tanh(x * np.float32(0.5)) + 1) * np.float32(0.5)


def _sum_rows(at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers (16 bits each), in ascending order, and the sum of the rows that have each."""
    order = np.argsort(at.astype(np.uint16), kind="stable")
    at = at[order]
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    return at[first], np.add.reduceat(rows[order], first, axis=0)


@dataclass
class Vocabulary:
    """Distinct words by hash, and the table slots of their character runs."""

    word: np.ndarray
    runs: np.ndarray
    first: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, words: Words) -> tuple[Vocabulary, np.ndarray]:
        """The distinct words, and which of them stands at each place."""
        hashes, at, places = np.unique(words.hash, return_index=True, return_inverse=True)
        start, size = words.start[at], (words.end - words.start)[at]
        first = np.concatenate([[0], np.cumsum(size)])[:-1]
        inner = np.arange(size.sum()) - np.repeat(first, size)
        left, place = np.repeat(size, size) - inner, np.repeat(start, size) + inner
        letters = np.concatenate([_LETTER[words.data], np.zeros(2, dtype=np.uint64)])
        middle = letters[place]
        before, after = np.where(inner > 0, letters[place - 1], 0), np.where(left > 1, letters[place + 1], 0)
        three = (middle * np.uint64(512) + before) * np.uint64(512) + after
        before, after = np.where(inner > 1, letters[place - 2], 0), np.where(left > 2, letters[place + 2], 0)
        five = (three * np.uint64(512) + before) * np.uint64(512) + after + np.uint64(1 << 60)
        mask = np.uint64(_SLOTS - 1)
        return cls(hashes, (mix(np.stack([three, five])) & mask).astype(np.int64), first, size), places

    @classmethod
    def joined(cls, parts: list[tuple[Vocabulary, np.ndarray]]) -> tuple[Vocabulary, np.ndarray]:
        """One vocabulary for several, with the places of all their words."""
        word, size = np.concatenate([v.word for v, _ in parts]), np.concatenate([v.size for v, _ in parts])
        both = cls(word, np.concatenate([v.runs for v, _ in parts], axis=1), np.cumsum(size) - size, size)
        _, at, number = np.unique(word, return_index=True, return_inverse=True)
        before = np.cumsum([0] + [len(v.word) for v, _ in parts])
        places = [number[k + places].astype(np.int32) for k, (_, places) in zip(before, parts)]
        return both.some(at), np.concatenate(places)

    def some(self, which: np.ndarray) -> Vocabulary:
        size = self.size[which]
        first = np.concatenate([[0], np.cumsum(size)])[:-1]
        take = np.repeat(self.first[which] - first, size) + np.arange(size.sum())
        return Vocabulary(self.word[which], self.runs[:, take], first, size)


def windows_of(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start word and text number of the overlapping windows that cover each text."""
    sizes = np.diff(first)
    counts = np.where(sizes > 0, np.maximum(0, -(-(sizes - WINDOW) // STRIDE)) + 1, 0)
    rows = np.repeat(np.arange(len(sizes)), counts)
    inner = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[rows] + inner * STRIDE, rows


@dataclass
class Network:
    """The parameters; `threshold` is taken off every logit so that 0.5 separates the labels."""

    threshold: float = 0.0
    known: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.uint64))
    values: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, known: np.ndarray, seed: int = 5) -> Network:
        draw = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (draw.standard_normal(shape) * scale).astype(np.float32)

        return cls(
            0.0,
            np.sort(known),
            {
                "words": np.zeros((len(known) + 1, _SIZE), dtype=np.float32),
                "runs": np.zeros((_SLOTS, _SIZE), dtype=np.float32),
                "input": normal(2, _SIZE, 3 * _STATE, scale=0.4),
                "shift": np.zeros((2, 1, 3 * _STATE), dtype=np.float32),
                "state": normal(2, _STATE, 3 * _STATE, scale=0.3),
                "attend": normal(2 * _STATE, scale=0.3),
                "out": normal(2 * _STATE, scale=0.5),
                "bias": np.zeros(1, dtype=np.float32),
            },
        )

    def slots(self, words: Vocabulary) -> np.ndarray:
        """The place of each word's own vector; the last one, all zero, serves the words that have none."""
        near = np.searchsorted(self.known, words.word)
        return np.where(np.append(self.known, 0)[near] == words.word, near, len(self.known))

    def inputs(self, words: Vocabulary) -> np.ndarray:
        """A vector for each distinct word."""
        table, bounds = self.values["runs"], np.append(words.first, words.runs.shape[1])
        out = np.empty((len(words.word), _SIZE), dtype=np.float32)
        for at in range(0, len(out), _SUMMED):
            first = bounds[at : at + _SUMMED + 1]
            three, five = words.runs[:, first[0] : first[-1]]
            out[at : at + _SUMMED] = np.add.reduceat(table[three] + table[five], first[:-1] - first[0], axis=0)
        return self.values["words"][self.slots(words)] + out / np.sqrt(words.size)[:, None].astype(np.float32)

    def gates(self, vectors: np.ndarray) -> np.ndarray:
        """What each word adds to the gates of either direction."""
        return vectors @ self.values["input"] + self.values["shift"]

    def forward(self, gates: np.ndarray, places: np.ndarray, present: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logit of each window; `places` picks words, `present` masks the padding. Windows stand on the last axis."""
        v, (n, steps) = self.values, places.shape
        places, present = np.ascontiguousarray(places.T), np.ascontiguousarray(present.T)
        turn = np.ascontiguousarray(v["state"].transpose(0, 2, 1))
        state = np.zeros((2, _STATE, n), dtype=np.float32)
        states, x = np.empty((steps, 2, _STATE, n), dtype=np.float32), np.empty((2, 3 * _STATE, n), dtype=np.float32)
        for t in range(steps):
            x[0], x[1] = gates[0].take(places[t], axis=0).T, gates[1].take(places[-1 - t], axis=0).T
            here = np.stack([present[t], present[-1 - t]])[:, None]
            h = turn @ state
            both = _sigmoid(x[:, : 2 * _STATE] + h[:, : 2 * _STATE])
            update, reset = both[:, :_STATE], both[:, _STATE:]
            new = np.tanh(x[:, 2 * _STATE :] + reset * h[:, 2 * _STATE :])
            before, state = state, state + here * (1 - update) * (new - state)
            states[t] = state
            if keep is not None:
                keep.append((before, here, update, reset, new, h[:, 2 * _STATE :]))
        read = np.concatenate([states[:, 0], states[::-1, 1]], axis=1)
        weight = np.exp(np.clip(v["attend"] @ read, -30, 30)) * present
        weight /= weight.sum(axis=0)
        pooled = (weight[:, None] * read).sum(axis=0)
        if keep is not None:
            keep.append((read, weight, pooled))
        return v["out"] @ pooled + v["bias"][0]

    def gradients(self, words: Vocabulary, places: np.ndarray, present: np.ndarray, labels: np.ndarray) -> dict[str, tuple]:
        """Gradients of the mean log loss over a batch of windows, in which each of the words occurs.

        Each comes behind the rows of the parameters that it belongs to; others don't matter to the batch.
        """
        v, keep, (n, steps) = self.values, [], places.shape
        vectors = self.inputs(words)
        error = ((_sigmoid(self.forward(self.gates(vectors), places, present, keep)) - labels) / n).astype(np.float32)
        read, weight, pooled = keep.pop()
        out = {"state": np.zeros_like(v["state"])}
        out["out"], out["bias"] = pooled @ error, error.sum(keepdims=True)
        d_pooled = v["out"][:, None] * error
        d_weight = (d_pooled * read).sum(axis=1)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        out["attend"] = (d_score[:, None] * read).sum(axis=(0, 2))
        d_read = weight[:, None] * d_pooled + d_score[:, None] * v["attend"][:, None]
        d_state = np.zeros_like(keep[0][0])
        d_places = np.empty((steps, 2, 3 * _STATE, n), dtype=np.float32)
        for t in range(steps - 1, -1, -1):
            before, here, update, reset, new, h_new = keep[t]
            d_state = d_state + np.stack([d_read[t][:_STATE], d_read[steps - 1 - t][_STATE:]])
            d_new = d_state * here * (1 - update) * (1 - new**2)
            d_update = -d_state * here * (new - before) * update * (1 - update)
            d_reset = d_new * h_new * reset * (1 - reset)
            d_places[t, 0], d_places[steps - 1 - t, 1] = np.concatenate([d_update, d_reset, d_new], axis=1)
            d_h = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            out["state"] += before @ d_h.transpose(0, 2, 1)
            d_state = d_state * (1 - here * (1 - update)) + v["state"] @ d_h
        _, d_gates = _sum_rows(places.T.ravel(), d_places.transpose(0, 3, 1, 2).reshape(steps * n, -1))
        d_gates = d_gates.reshape(-1, 2, 3 * _STATE).transpose(1, 0, 2)
        out["input"] = vectors.T @ d_gates
        out["shift"] = d_gates.sum(axis=1, keepdims=True)
        d_vectors = (d_gates @ v["input"].transpose(0, 2, 1)).sum(axis=0)
        out = {k: (slice(None), x) for k, x in out.items()}
        slots = self.slots(words)
        own = np.flatnonzero(slots < len(self.known))
        out["words"] = slots[own], d_vectors[own]
        each = np.repeat(d_vectors / np.sqrt(words.size)[:, None].astype(np.float32), words.size, axis=0)
        out["runs"] = _sum_rows(words.runs.ravel(), np.concatenate([each, each]))
        return out

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Logit of each text's worst window; minus infinity without words."""
        out = []
        for row, to, data, bounds in texts_in_chunks(texts):
            logits = np.full(to - row, -np.inf)
            words = words_of(data, bounds, LETTERS_AND_DIGITS, fold_case=True)
            if len(words.hash):
                vocabulary, places = Vocabulary.of(words)
                gates = self.gates(self.inputs(vocabulary))
                start, rows = windows_of(words.first)
                for at in range(0, len(start), 1024):
                    some = slice(at, at + 1024)
                    picked, present = _window_words(start[some], words.first[rows[some] + 1], places)
                    np.maximum.at(logits, rows[some], self.forward(gates, picked, present))
            out.append(logits)
        return np.concatenate(out) if out else np.empty(0)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score of each text, 0 to 1."""
        logits = self.logits(texts)
        return _sigmoid(logits - self.threshold) * np.isfinite(logits)


def _window_words(start: np.ndarray, end: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = start[:, None] + np.arange(WINDOW)
    present = at < end[:, None]
    return places[np.minimum(at, len(places) - 1)], present.astype(np.float32)


@dataclass
class Block:
    """Labelled texts cut into windows; `start` and `end` bound the words of each, `document` numbers its text."""

    words: Vocabulary
    places: np.ndarray
    start: np.ndarray
    end: np.ndarray
    document: np.ndarray
    labels: np.ndarray

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        """Blocks of about BLOCK_WORDS words from batches with a text and a label."""
        parts, firsts, labels, size = [], [np.zeros(1, dtype=np.int64)], [], 0
        for batch in batches:
            for row, to, data, bounds in texts_in_chunks(batch.column(0)):
                words = words_of(data, bounds, LETTERS_AND_DIGITS, fold_case=True)
                parts.append(Vocabulary.of(words))
                firsts.append(words.first[1:] + size)
                labels.append(batch.column(1).slice(row, to - row).to_numpy(zero_copy_only=False))
                size += len(words.hash)
                if size >= BLOCK_WORDS:
                    yield cls._of(parts, np.concatenate(firsts), np.concatenate(labels))
                    parts, firsts, labels, size = [], firsts[:1], [], 0
        if size:
            yield cls._of(parts, np.concatenate(firsts), np.concatenate(labels))

    @classmethod
    def _of(cls, parts: list, first: np.ndarray, labels: np.ndarray) -> Block:
        start, document = windows_of(first)
        return cls(*Vocabulary.joined(parts), start, first[document + 1], document, labels[document].astype(np.float32))

    def covering(self, least: int) -> np.ndarray:
        """All windows, or where those are more than `least`, every second one and the last of each document: no word is left out."""
        everything = np.arange(len(self.start))
        if len(everything) <= least:
            return everything
        fresh = np.append(True, self.document[1:] != self.document[:-1])
        inner = everything - np.maximum.accumulate(np.where(fresh, everything, 0))
        return np.flatnonzero((inner % 2 == 0) | np.append(fresh[1:], True))

    def logits(self, network: Network) -> np.ndarray:
        gates, out = network.gates(network.inputs(self.words)), np.empty(len(self.start), dtype=np.float32)
        for at in range(0, len(out), 1024):
            some = slice(at, at + 1024)
            out[some] = network.forward(gates, *_window_words(self.start[some], self.end[some], self.places))
        return out

    def most_toxic(self, network: Network) -> np.ndarray:
        """The worst window of each document, those of toxic ones that look toxic, and as many others that come nearest to it."""
        found = self.logits(network)
        order = np.lexsort((-found, self.document))
        worst = order[np.flatnonzero(np.append(True, np.diff(self.document[order]) > 0))]
        toxic, other = np.flatnonzero((self.labels == 1) & (found > 0)), np.flatnonzero(self.labels == 0)
        hardest = other[np.argsort(-found[other], kind="stable")][: max(len(toxic), 1000)]
        return np.unique(np.concatenate([worst, toxic, hardest]))


class Trainer:
    """Adam on a copy of a network, with the number of batches that changed each row of its parameters."""

    def __init__(self, network: Network, rate: float, seed: int = 3):
        self.network = Network(0.0, network.known, {k: x.copy() for k, x in network.values.items()})
        self.rate, self.draw, self.step = rate, np.random.default_rng(seed), 0
        self.first, self.second = ({k: np.zeros_like(x) for k, x in network.values.items()} for _ in range(2))
        self.changes = {k: np.zeros(len(x), dtype=np.float32) for k, x in network.values.items()}

    def fit(self, block: Block, some: np.ndarray, windows: int) -> None:
        """Train on every window of `some`, in as many steps as `windows` need; few are repeated, many make larger batches."""
        size = 256 * max(1, -(-len(some) // windows))
        windows = max(windows, len(some))
        order = np.concatenate([self.draw.permutation(some) for _ in range(-(-windows // len(some)))])[:windows]
        for at in range(0, len(order), size):
            batch = order[at : at + size]
            places, present = _window_words(block.start[batch], block.end[batch], block.places)
            used, inner = np.unique(places, return_inverse=True)
            found = self.network.gradients(block.words.some(used), inner.reshape(places.shape), present, block.labels[batch])
            self.step += 1
            for k, (rows, g) in found.items():
                self.changes[k][rows] += 1
                first = self.first[k][rows] * np.float32(0.9) + np.float32(0.1) * g
                second = self.second[k][rows] * np.float32(0.99) + np.float32(0.01) * g * g
                self.first[k][rows], self.second[k][rows] = first, second
                spread = np.sqrt(second / np.float32(1 - 0.99**self.step)) + np.float32(1e-7)
                values = self.network.values[k]
                values[rows] -= np.float32(self.rate / (1 - 0.9**self.step)) * first / spread + np.float32(self.rate * DECAY) * values[rows]


def _course(network: Network, texts: DataFrame, windows: int, rate: float, second: bool) -> Network:
    """Train a copy of the network on each partition, at least `windows` for each document, and average the copies.

    Each row of the parameters counts by how often its share changed it, so that
    words known to few shares keep what those have learnt.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, rate)
        for block in Block.read(batches):
            least = windows * len(np.unique(block.document))
            trainer.fit(block, block.most_toxic(trainer.network) if second else block.covering(least), least)
        if trainer.step:
            for k, x in trainer.network.values.items():
                for at in range(0, len(x), _PIECE):
                    piece = [x[at : at + _PIECE].tobytes(), trainer.changes[k][at : at + _PIECE].tobytes()]
                    yield pa.RecordBatch.from_pylist([{"name": k, "at": at, "rows": piece[0], "changes": piece[1]}])

    def average(frame: pd.DataFrame) -> pd.DataFrame:
        total, weights = 0.0, 0.0
        for rows, changes in zip(frame["rows"], frame["changes"], strict=True):
            weight = np.frombuffer(changes, dtype=np.float32).astype(np.float64)[:, None] + 1e-6
            total, weights = total + weight * np.frombuffer(rows, dtype=np.float32).reshape(len(weight), -1), weights + weight
        return pd.DataFrame({"name": frame["name"][:1], "at": frame["at"][:1], "rows": [(total / weights).astype(np.float32).tobytes()]})

    copies = texts.select("text", "label").mapInArrow(releasing(learn), "name string, at long, rows binary, changes binary")
    out = Network(0.0, network.known, {k: x.copy() for k, x in network.values.items()})
    # the driver gets one network, whatever the number of copies
    for piece in copies.groupBy("name", "at").applyInPandas(average, "name string, at long, rows binary").collect():
        values = out.values[piece.name]
        some = values[piece.at : piece.at + _PIECE]
        some[:] = np.frombuffer(piece.rows, dtype=np.float32).reshape(some.shape)
    return out


def _frequent_words(texts: DataFrame) -> np.ndarray:
    """Hashes of the words that occur in the most texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, data, bounds in texts_in_chunks(batch.column(0)):
                words = words_of(data, bounds, LETTERS_AND_DIGITS, fold_case=True)
                found, number = np.unique(words.hash, return_inverse=True)
                of = np.repeat(np.arange(to - row), np.diff(words.first))
                counts = np.bincount(np.unique(number * (to - row) + of) // (to - row), minlength=len(found))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["word", "texts"])

    counted = texts.select("text").mapInArrow(releasing(count), "word long, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    most = counted.where(F.col("texts") >= WORD_DOCUMENTS).orderBy(F.desc("texts"), "word").limit(OWN_WORDS)
    return most.select("word").toPandas()["word"].to_numpy(dtype=np.int64).view(np.uint64)


def best_threshold(logits: np.ndarray, toxic: np.ndarray, other: np.ndarray) -> float:
    """The middle of the range of thresholds that tell the labels apart with the fewest errors.

    `toxic` and `other` count the documents of either label at each distinct logit.
    """
    order = np.argsort(logits)
    logits, toxic, other = logits[order], toxic[order], other[order]
    # errors if everything from place k on is called toxic
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(other[::-1])[::-1], [0]])
    edges = np.concatenate([[logits[0] - 1], (logits[1:] + logits[:-1]) / 2, [logits[-1] + 1]])
    return float(edges[errors == errors.min()].mean())


def _threshold(network: Network, texts: DataFrame) -> float:
    """The best threshold for all the texts, from the number of either label at each step of the logit."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.round(network.logits(batch.column(0)) * LOGIT_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), batch.column(1)], ["step", "label"])

    judged = texts.select("text", "label").mapInArrow(releasing(judge), "step long, label double")
    counts = judged.groupBy("step").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other")).toPandas()
    return best_threshold(counts["step"].to_numpy() / LOGIT_STEPS, counts["toxic"].to_numpy(), counts["other"].to_numpy())


def _maybe_labelled(texts: DataFrame, marked: DataFrame) -> DataFrame:
    """The texts whose id has a label, and few others: those with the hash of one that has.

    Only a bit for each labelled id is sent to the texts. Those left over need not be moved to meet the labels.
    """
    return with_mark(texts, "id", marked).where("marked").select("id", "text")


def _labelled(texts: DataFrame, marked: DataFrame, shares: int) -> DataFrame:
    """The texts with their labels, in this many partitions by id."""
    # equal ids have equal hashes only if their types are the same
    id_type = texts.select("id").union(marked.select("id")).schema["id"].dataType
    texts, marked = (rows.withColumn("id", F.col("id").cast(id_type)) for rows in (texts, marked))
    return _maybe_labelled(texts, marked).repartition(shares, "id").join(marked.repartition(shares, "id"), "id")


@removing_checkpoints()
def train_on(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> Network | None:
    """Train on all documents that `labels` marks 0 or 1; None unless there are words in some of either."""
    marked = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label"))
    marked = marked.where("id is not null and label in (0, 1)").distinct()
    shares = -(-marked.count() // SHARE_DOCUMENTS) or 1
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")).where(F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"))
    # an order by hash mixes the labels, and makes a second run learn the same
    texts = _labelled(texts, marked, shares).sortWithinPartitions(F.xxhash64("id", "text", "label")).select("text", "label")
    # there is a copy of the network to a share, however finely the session has split the join
    texts = materialize(texts).coalesce(shares)
    sizes = {row.label: row["count"] for row in texts.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    each = [max(DOCUMENT_WINDOWS, -(-course // sum(sizes.values()))) for course in (FIRST_COURSE, SECOND_COURSE)]
    network = _course(Network.fresh(_frequent_words(texts)), texts, each[0], 0.01, second=False)
    network = _course(network, texts, each[1], 0.005, second=True)
    network.threshold = _threshold(network, texts)
    return network


def toxicity(documents: DataFrame, network: Network | None, text: str = "text", score: str = "score") -> DataFrame:
    """The documents with their score added; a column that has this name is replaced."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = network.scores(batch.column(1)) if network else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["row", "score"])

    rows = documents.select(row, F.col(f"`{text}`").cast("string").alias("text"))
    schema = rows.select("row").schema.add("score", "double")
    return rows.mapInArrow(releasing(run), schema).select(*[F.col(f"row.`{c}`") for c in documents.columns if c != score], F.col("score").alias(score))
