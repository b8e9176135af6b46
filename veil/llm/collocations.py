"""Phrases whose words stand together more often than their parts would by chance.

Every run of one to five words has a Rabin-Karp fingerprint, taken from running
sums of a polynomial over the word hashes. A first pass over the texts counts
the fingerprints of single words and pairs. Longer runs can only be frequent
where all of their pairs are, so a second pass counts no others. Both passes
send fingerprints and counts through the shuffle, added up per task before. A
third pass looks up the frequent fingerprints: the occurrences that a task meets
are compared with the first of them, word by word, and only then is the phrase
written out and counted by its text, so that a collision never joins two phrases.

Which fingerprints are frequent is sent to the tasks as a bit set of limited
size. A set that is too small lets rare phrases pass for a while, but never
leaves out a frequent one.

A null or empty text has no words, a missing language counts as `und`, and
repeated documents count each time.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veil.llm.memory import releasing
from veil.llm.words import Words, byte_table, mix, texts_in_chunks, words_of
from veil.sources.checkpoints import materialize

NO_LANGUAGE = "und"
#: A phrase doesn't reach over these.
BREAKS = byte_table(lambda b: b in b".,;:!?\n\x0b\x0c\r")
WORD_BYTES = byte_table(lambda b: b not in b" \t.,;:!?\n\x0b\x0c\r")
#: Fingerprints counted at once in a task, and phrases written out before they leave it.
HELD_FINGERPRINTS, HELD_PHRASES = 4 << 20, 1 << 18
#: Parts in which the phrases of a language are ordered before their best are put together.
PARTS = 64
#: Bits of the largest set of frequent fingerprints (16 MB).
MOST_FILTER_BITS = 27


class BitSet:
    """Fingerprints that may be in a set: all that are, and some that aren't."""

    def __init__(self, fingerprints: DataFrame, most_bits: int):
        size = fingerprints.count()
        self.bits = min(most_bits, max(12, (64 * size).bit_length()))
        place = F.shiftrightunsigned("fingerprint", 64 - self.bits)
        bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
        # one row for every 64 places at most
        found = fingerprints.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("set")).toArrow()
        self.words = np.zeros(1 << (self.bits - 6), dtype=np.uint64)
        self.words[found["at"].to_numpy()] = found["set"].to_numpy().view(np.uint64)

    def has(self, fingerprints: np.ndarray) -> np.ndarray:
        place = fingerprints >> np.uint64(64 - self.bits)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0


class Phrases:
    """The runs of words of some texts, each within one piece between breaks."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, languages: list[str]):
        self.words = words_of(data, bounds, WORD_BYTES, fold_case=True)
        self.folded = data.tobytes().lower()
        breaks = np.concatenate([[0], np.cumsum(BREAKS[data])])
        broken = np.flatnonzero(breaks[self.words.start[1:]] != breaks[self.words.end[:-1]]) + 1
        pieces = np.union1d(broken, self.words.first)
        self.pieces = Words(data, self.words.start, self.words.end, self.words.hash, pieces)
        self.languages, which = np.unique(np.array(languages, dtype=object), return_inverse=True)
        self.language = np.repeat(which, np.diff(self.words.first))
        self.salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.languages], dtype=np.uint64)

    def fingerprints(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every run of `width` words."""
        at, hashes = self.pieces.windows(width)
        return at, mix(hashes ^ self.salts[self.language[at]])

    def word_ids(self) -> np.ndarray:
        """A number for each word, equal for words with the same text and for no others."""
        words = self.words
        _, first, ids = np.unique(words.hash, return_index=True, return_inverse=True)
        size, like = words.end - words.start, first[ids]
        if (size == size[like]).all():
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            folded = np.frombuffer(self.folded, dtype=np.uint8)
            if (folded[np.repeat(words.start, size) + within] == folded[np.repeat(words.start[like], size) + within]).all():
                return ids
        known: dict[bytes, int] = {}
        return np.array([known.setdefault(words.text(k).lower(), len(known)) for k in range(len(size))])

    def text(self, at: int, width: int) -> bytes:
        # inside a piece, only spaces and tabs stand between words
        return b" ".join(self.folded[self.words.start[at] : self.words.end[at + width - 1]].split())


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Phrases]:
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for row, to, data, bounds in texts_in_chunks(batch.column(1)):
            yield Phrases(data, bounds, languages[row:to])


def _count(texts: DataFrame, fingerprints: Callable[[Phrases], Iterator[np.ndarray]], least: int) -> DataFrame:
    """Fingerprints that occur `least` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["fingerprint", "n"])

        for phrases in _chunks(batches):
            for found in fingerprints(phrases):
                held.append(found)
                size += len(found)
            if size >= HELD_FINGERPRINTS:
                yield counted()
                held, size = [], 0
        if size:
            yield counted()

    counts = texts.mapInArrow(releasing(count), "fingerprint long, n long").groupBy("fingerprint").agg(F.sum("n").alias("n"))
    return materialize(counts.where(F.col("n") >= least).select("fingerprint"))


def _longer_runs(pairs: BitSet, longest: int) -> Callable[[Phrases], Iterator[np.ndarray]]:
    """Fingerprints of runs of three words and more, all of whose pairs may be frequent."""

    def runs(phrases: Phrases) -> Iterator[np.ndarray]:
        at, found = phrases.fingerprints(2)
        frequent = np.zeros(len(phrases.words.hash) + 1, dtype=np.int64)
        frequent[at[pairs.has(found)] + 1] = 1
        before = np.cumsum(frequent)
        for width in range(3, longest + 1):
            at, found = phrases.fingerprints(width)
            yield found[before[at + width - 1] - before[at] == width - 1]

    return runs


def _written_out(texts: DataFrame, frequent: BitSet, longest: int) -> DataFrame:
    """`lang`, `phrase` and `n` of the phrases in the set, and the number of all words as that of the empty phrase."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def emptied() -> pa.RecordBatch:
            languages, phrases = zip(*counts, strict=True)
            columns = [pa.array(languages), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

        for phrases in _chunks(batches):
            for language, n in enumerate(np.bincount(phrases.language).tolist()):
                counts[phrases.languages[language], b""] += n
            ids = phrases.word_ids() if len(phrases.language) else None
            for width in range(1, longest + 1):
                at, found = phrases.fingerprints(width)
                kept = frequent.has(found)
                _add_verified(counts, phrases, at[kept], found[kept], width, ids)
            if len(counts) >= HELD_PHRASES:
                yield emptied()
        if counts:
            yield emptied()

    return texts.mapInArrow(releasing(write), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _add_verified(counts: Counter, phrases: Phrases, at: np.ndarray, found: np.ndarray, width: int, ids: np.ndarray) -> None:
    """Count runs by their text: those like the first with their fingerprint together, any others one by one."""
    _, first, group = np.unique(found, return_index=True, return_inverse=True)
    like = at[first][group]
    same = phrases.language[at] == phrases.language[like]
    for k in range(width):
        same &= ids[at + k] == ids[like + k]
    for k, n in zip(at[first].tolist(), np.bincount(group[same], minlength=len(first)).tolist(), strict=True):
        counts[phrases.languages[phrases.language[k]], phrases.text(k, width)] += n
    for k in at[~same].tolist():
        counts[phrases.languages[phrases.language[k]], phrases.text(k, width)] += 1


def frequent_phrases(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5, most_filter_bits: int = MOST_FILTER_BITS) -> DataFrame:
    """`lang`, `phrase` (words joined by a space) and `n` of all phrases that occur `least` times or more.

    The empty phrase has the number of all words of its language.
    """
    texts = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).cast("string").alias("text"))
    short = _count(texts, lambda phrases: (phrases.fingerprints(width)[1] for width in (1, 2)), least)
    long = _count(texts, _longer_runs(BitSet(short, most_filter_bits), longest), least)
    counts = _written_out(texts, BitSet(short.union(long), most_filter_bits), longest)
    return counts.where((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(
    documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5, inside: int = 100, top: int = 2000, most_filter_bits: int = MOST_FILTER_BITS
) -> DataFrame:
    """The `top` phrases of each language by how much more often they occur than their parts suggest.

    A phrase of `a` occurrences can be cut in two after any word, into parts with `l`
    and `r` occurrences; its score is 1000 * a * n / (l * r), rounded down, at the
    cut where that is least, `n` being all words of the language. Phrases of which
    at least `inside` percent of the occurrences lie in one longer phrase are left out.
    """
    counts = materialize(frequent_phrases(documents, text, lang, least, longest, most_filter_bits))
    words = F.split("phrase", " ")
    phrases = counts.where(F.instr("phrase", " ") > 0).select("lang", "phrase", words.alias("words"), F.size(words).alias("size"), F.col("n").alias("a"))

    def joined(start, length) -> F.Column:
        return F.array_join(F.slice("words", start, length), " ")

    # A longer phrase's occurrences are also those of each phrase between it and its part, so looking one word further is enough.
    ends = F.explode(F.array(joined(F.lit(1), F.col("size") - 1), joined(F.lit(2), F.col("size") - 1)))
    longer = phrases.where("size > 2").select("lang", ends.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))

    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", joined(F.lit(1), F.col("cut")).alias("left"), joined(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cuts = cuts.join(counts.where("phrase = ''").select("lang", "n"), "lang")
    a, n, l, r = (F.col(c).cast("decimal(20,0)") for c in ("a", "n", "l", "r"))
    cuts = cuts.withColumns({"over": 1000 * a * n, "under": l * r}).withColumn("score", F.expr("over div under"))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    scored = best.select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")
    # The best of each of many parts come first, so that no task has to order all phrases of a language.
    ranked, order = scored.withColumn("part", F.pmod(F.hash("phrase"), F.lit(PARTS))), [F.desc("score"), F.desc("a"), F.col("phrase")]
    for within in (["lang", "part"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*within).orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
