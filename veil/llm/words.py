"""Words of many texts at once, as arrays.

The text operators need the hash of every word, and of every run of words, of
every document. A Python loop over words would dominate their run time, so this
module works on the UTF-8 bytes of a whole Arrow column: word bounds come from a
256-entry byte table and hashes from running sums of a polynomial modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone, whole.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_table(predicate) -> np.ndarray:
    """A 256-entry table: True for bytes that belong to words."""
    return np.array([bool(predicate(b)) for b in range(256)])


#: Words between white space (space, tab, line feed, vertical tab, form feed, carriage return).
BETWEEN_SPACES = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Digits, letters and every non-ASCII character; meant for texts with A-Z in lower case.
LETTERS_AND_DIGITS = byte_table(
    lambda b: 0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80
)


class _Powers:
    """Powers of an odd number modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.base, self.values = np.uint64(base), np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            size = max(n, CHUNK_BYTES + 1)
            steps = np.full(size, self.base, dtype=np.uint64)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair of bounds, the same wherever the run stands."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _UP.upto(len(values)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _DOWN.upto(len(values) + 1)[start])


@dataclass
class Words:
    """Words of consecutive texts; word k of text t has index first[t] + k."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of `width` words that lies in one text."""
        n = len(self.hash) - width + 1
        if n <= 0:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        inside = np.zeros(len(self.hash) + 1, dtype=np.int32)
        last = np.maximum(self.first[1:] - width + 1, self.first[:-1])
        np.add.at(inside, self.first[:-1], 1)
        np.add.at(inside, last, -1)
        at = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
        return at, _run_hashes(self.hash, at, at + width)

    def text(self, k: int) -> bytes:
        return self.data[self.start[k] : self.end[k]].tobytes()


def texts_in_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row bounds in them) of pieces of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    n = len(column)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    row = 0
    while row < n:
        to = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, side="right")) - 1)
        to = min(to, n)
        yield row, to, raw[bounds[row] : bounds[to]], bounds[row : to + 1] - bounds[row]
        row = to


def words_of(data: np.ndarray, bounds: np.ndarray, table: np.ndarray, fold_case: bool = False) -> Words:
    """The words of texts that lie one after the other in `data`; `fold_case` ignores the case of A-Z."""
    n = len(data)
    inside = table[data]
    fresh = np.zeros(n + 1, dtype=bool)
    fresh[bounds] = True
    before = np.empty(n + 1, dtype=bool)
    before[0], before[1:] = False, inside
    after = np.empty(n + 1, dtype=bool)
    after[:n], after[n] = inside, False
    start = np.flatnonzero(after & (~before | fresh))
    end = np.flatnonzero(before & (~after | fresh))
    values = _BYTE_VALUES.copy()
    if fold_case:
        values[0x41:0x5B] = values[0x61:0x7B]
    return Words(data, start, end, _run_hashes(values[data], start, end), np.searchsorted(start, bounds))
