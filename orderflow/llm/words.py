"""Words and word n-grams of many texts at once, as numpy arrays.

Tasks receive Arrow batches of documents. The helpers here cut a batch into pieces of
bounded size and find all words of a piece with array operations, so the cost per word
stays far below that of a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; one longer text is a piece of its own.
PIECE_BYTES = 4 << 20
#: Words are runs of bytes outside ASCII white space.
SPACE_SEPARATED = bytes(b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D)

_LANE_MASK = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """All words of some texts in order: byte range in `data`, number of the text, 64-bit hash."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all of their bits look random."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [value or b"" for value in texts.cast(pa.binary()).to_pylist()]


def pieces(texts: list[bytes], limit: int = PIECE_BYTES) -> Iterator[slice]:
    """Cut a list of texts into slices of about `limit` bytes."""
    return cut(map(len, texts), limit)


def cut(sizes: Iterable[int], limit: int) -> Iterator[slice]:
    """Cut texts of these sizes into slices of about `limit` bytes."""
    first, end, total = 0, 0, 0
    for size in sizes:
        if total and total + size > limit:
            yield slice(first, end)
            first, total = end, 0
        end, total = end + 1, total + size
    if first < end:
        yield slice(first, end)


def find_words(texts: list[bytes], word_bytes: bytes = SPACE_SEPARATED, fold_case: bool = False) -> Words:
    """Find the words of all texts: maximal runs of `word_bytes`, with A-Z lower-cased on request."""
    data = b"\n".join(texts)
    if fold_case:
        data = data.lower()
    codes = np.frombuffer(data + bytes(8), dtype=np.uint8)
    in_word = np.zeros(256, dtype=np.int8)
    in_word[np.frombuffer(word_bytes, dtype=np.uint8)] = 1
    flags = in_word[codes]
    flags[len(data):] = 0
    edges = np.flatnonzero(np.diff(flags, prepend=np.int8(0)))
    start, end = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    return Words(data, start, end, np.searchsorted(text_ends, start, side="right"), _hash_ranges(codes, start, end))


def _hash_ranges(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash byte ranges eight bytes at a time."""
    lanes = np.ndarray((len(codes) - 7,), dtype="<u8", buffer=codes, strides=(1,))
    hashes = (end - start).astype(np.uint64) * _STEP
    live, offset = np.arange(len(start)), 0
    while live.size:
        left = end[live] - start[live] - offset
        lane = lanes[start[live] + offset] & _LANE_MASK[np.minimum(left, 8)]
        hashes[live] = mix(hashes[live] ^ lane) + _STEP
        live, offset = live[left > 8], offset + 8
    return hashes


def stem_hashes(words: Words, size: int) -> np.ndarray:
    """Hash the first `size` bytes of each word, so that inflected forms of long words agree."""
    codes = np.frombuffer(words.data + bytes(8), dtype=np.uint8)
    return _hash_ranges(codes, words.start, np.minimum(words.end, words.start + size))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every run of n consecutive values; the result is n - 1 shorter."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        total = total * _MIX_1 + hashes[i:i + count]
    return mix(total)


def text_bounds(text: np.ndarray, count: int) -> np.ndarray:
    """Where the words of each text begin in the list of all words, with the end as last entry."""
    return np.searchsorted(text, np.arange(count + 1))
