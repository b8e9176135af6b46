"""Byte-pair token ids of whole texts; each distinct piece of many texts is encoded once."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from veil.llm.words import texts_in_chunks

#: Characters of text encoded together. More of them share more pieces, and take more memory for a while.
ENCODED_CHARS = 16 << 20
#: Texts handed to the tokenizer at once.
TOGETHER = 16

#: Kinds of bytes. Foreign characters aren't white space; unclear ones may be anything.
_SPACE, _BREAK, _LETTER, _DIGIT, _SIGN, _QUOTE, _FOREIGN, _UNCLEAR = range(8)


def _kinds() -> np.ndarray:
    kinds = np.full(256, _SIGN, dtype=np.uint8)
    kinds[:0x20], kinds[0x80:] = _UNCLEAR, _FOREIGN
    kinds[0x09:0x0E], kinds[0x20], kinds[0x27], kinds[0x30:0x3A] = _BREAK, _SPACE, _QUOTE, _DIGIT
    kinds[0x41:0x5B] = kinds[0x61:0x7B] = _LETTER
    return kinds


def _borders() -> np.ndarray:
    """Whether a text can be cut between a byte of one kind and one of another, at 8 times the first kind plus the second."""
    cut, seen = np.zeros((8, 8), dtype=bool), [_LETTER, _DIGIT, _SIGN, _QUOTE, _FOREIGN]
    cut[seen, _SPACE] = cut[seen, _BREAK] = cut[_BREAK, seen] = True
    cut[_LETTER, [_DIGIT, _SIGN, _QUOTE]] = cut[_DIGIT, [_LETTER, _SIGN, _QUOTE]] = cut[_SIGN, [_LETTER, _DIGIT]] = True
    return cut.ravel()


_KINDS, _BORDERS = _kinds(), _borders()
#: Pieces that the pattern of byte-level tokenizers takes as one: letters, digits or signs of one sort, behind a space or not.
_ONE = "^ ?(?:[A-Za-zÀ-ÖØ-öø-ȿА-яぁ-ゖァ-ヺ一-龥가-힣]+|[0-9]+|[!-&(-/:-@\\[-`{-~]+)$"


def _byte_letters() -> str:
    """The letter that stands for each byte in byte-level vocabularies: itself if it can be seen, else one from U+0100 on."""
    seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(byte if byte in seen else next(others)) for byte in range(256))


_LETTERS = _byte_letters()


def _cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether UTF-8 texts within these bounds can be cut before each byte, so that their parts have the same ids alone."""
    kinds = _KINDS[data]
    lead = np.flatnonzero(data >= 0xC2)
    first = data[lead]
    # U+00C0 to U+023F are letters but for two signs
    latin = lead[(first >= 0xC3) & (first <= 0xC8)]
    latin = latin[(data[latin] != 0xC3) | (data[latin + 1] & 0xDF != 0x97)]
    kinds[latin] = kinds[latin + 1] = _LETTER
    # white space beyond ASCII begins with one of these bytes
    two, three = lead[first == 0xC2], lead[(first >= 0xE1) & (first <= 0xE3)]
    kinds[two] = kinds[two + 1] = kinds[three] = kinds[three + 1] = kinds[three + 2] = _UNCLEAR
    out = np.zeros(len(data), dtype=bool)
    out[1:] = _BORDERS[kinds[:-1] * np.uint8(8) + kinds[1:]]
    # the last of several blanks doesn't belong to those before it if the text goes on
    blank = kinds <= _BREAK
    last = np.zeros(len(data), dtype=bool)
    last[:-1] = blank[:-1] & ~blank[1:] & (kinds[1:] != _UNCLEAR)
    last[bounds[bounds > 0] - 1] = False
    out[1:] |= blank[:-1] & last[1:]
    return out


class TextEncoder:
    """Encodes texts with a byte-level BPE file of the `tokenizers` library.

    The usual pattern of such tokenizers never joins a word with a sign or a
    space behind it. Texts are therefore cut there, and each distinct piece is
    encoded once, with the same ids as in the whole. A piece that the pattern
    wouldn't cut further goes to the tokenizer's model at once. Texts that hold an
    added token stay whole, and so do all texts if the tokenizer has another
    pattern. Nothing is remembered from one call to the next.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        # Spark runs a task on every core already; more threads only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        pattern = str(self._tokenizer.pre_tokenizer)
        usual = pattern.startswith("ByteLevel(add_prefix_space=False") and "use_regex=True" in pattern
        self._cuts_texts = usual and self._tokenizer.normalizer is None

    def _model_ids(self, pieces: pa.Array) -> Iterator[list[int]]:
        tokenize = self._model.tokenize
        for piece in pieces.cast(pa.binary()).to_numpy(zero_copy_only=False):
            yield [token.id for token in tokenize(piece.decode("latin-1").translate(_LETTERS))]

    def _text_ids(self, texts: pa.Array) -> Iterator[list[int]]:
        for at in range(0, len(texts), TOGETHER):
            for found in self._tokenizer.encode_batch_fast(texts.slice(at, TOGETHER).to_pylist(), add_special_tokens=False):
                yield found.ids

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        whole = np.array([not self._cuts_texts or any(token in text for token in self._added) for text in texts])
        pieces, firsts, size = [], [np.zeros(1, dtype=np.int64)], 0
        for row, to, data, bounds in texts_in_chunks(pa.array(texts, pa.string())):
            cut = np.append(_cuts(data, bounds) if self._cuts_texts else np.zeros(len(data), dtype=bool), False)
            for k in np.flatnonzero(whole[row:to]):
                cut[bounds[k] : bounds[k + 1]] = False
            cut[bounds] = True
            start = np.flatnonzero(cut).astype(np.int32)
            pieces.append(pa.Array.from_buffers(pa.string(), len(start) - 1, [None, pa.py_buffer(start), pa.py_buffer(data)]))
            firsts.append(np.searchsorted(start, bounds[1:]) + size)
            size += len(start) - 1
        found = pa.chunked_array(pieces, pa.string()).dictionary_encode().combine_chunks()
        found = found.chunk(0) if isinstance(found, pa.ChunkedArray) else found
        one = pc.match_substring_regex(found.dictionary, _ONE).to_numpy(zero_copy_only=False) & self._cuts_texts
        for token in self._added if whole.any() else []:
            one &= ~pc.match_substring(found.dictionary, token).to_numpy(zero_copy_only=False)
        ids, sizes = array("i"), array("i", [0])
        for encode, some in ((self._model_ids, one), (self._text_ids, ~one)):
            for piece in encode(found.dictionary.filter(pa.array(some))):
                ids.extend(piece)
                sizes.append(len(piece))
        place = np.empty(len(one), dtype=np.int32)
        place[np.argsort(~one, kind="stable")] = np.arange(len(one))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(np.array(ids)))
        lists = lists.take(pa.array(place[found.indices.to_numpy()]))
        data, bounds = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()[np.concatenate(firsts)].tolist()
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield data[a:b].tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; none for null or empty text."""
        held, size = [], 0
        for text in texts:
            text = text or ""
            # a very long text is encoded alone
            if held and size + len(text) > ENCODED_CHARS:
                yield from self._encode(held)
                held, size = [], 0
            held.append(text)
            size += len(text)
        if held:
            yield from self._encode(held)


_encoders: dict[str, TextEncoder] = {}


def encoder(tokenizer_file: str) -> TextEncoder:
    """The process's encoder for a file, made once and kept between tasks."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TextEncoder(tokenizer_file)
    return _encoders[tokenizer_file]
