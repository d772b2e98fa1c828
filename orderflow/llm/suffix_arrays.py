"""Remove byte strings that an earlier document has too, with suffix arrays.

The arrays are built by induced sorting. Suffixes are classified as smaller or larger than
the next one. The substrings between leftmost smaller suffixes are sorted, ranked and, where
ranks repeat, sorted again by the ranks that follow. All other suffixes are then induced from
them in one pass in each direction. Common prefixes are computed in text order, against each
suffix's neighbour in the array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.passages import Scheme, remove_repeats

#: Shortest string that is removed, in bytes.
STRING_BYTES = 50
#: Bytes of one suffix array.
INDEX_BYTES = 1 << 18


def _smaller_suffixes(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the next one; the last suffix counts as such (its end comes first)."""
    change = np.append(text[1:] != text[:-1], True)
    at = np.where(change, np.arange(len(text)), len(text))
    decided = np.minimum.accumulate(at[::-1])[::-1]  # the next place where neighbours differ
    after = np.append(text[1:], text[-1])
    return np.append((text[decided] < after[decided])[:-1] & (decided[:-1] < len(text) - 1), False)


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, letters: int) -> np.ndarray:
    """Sort all suffixes, given the leftmost smaller ones in order."""
    counts = np.bincount(text, minlength=letters)
    ends = np.cumsum(counts)
    starts = ends - counts
    array = np.full(len(text), -1, dtype=np.int64)

    def place(suffixes: np.ndarray, free: np.ndarray, step: int) -> None:
        """Put suffixes into their letters' buckets, in order, from the free end on."""
        letter = text[suffixes]
        order = np.argsort(letter, kind="stable")
        times = np.bincount(letter, minlength=letters)
        rank = np.arange(len(order)) - np.repeat(np.cumsum(times) - times, times)
        array[free[letter[order]] + step * rank] = suffixes[order]
        free += step * times

    seed_letter = text[seeds]
    seed_bounds = np.searchsorted(seed_letter, np.arange(letters + 1))
    head = starts.copy()
    place(np.array([len(text) - 1]), head, 1)  # the last suffix is larger than the end of the text
    for c in np.flatnonzero(counts):
        done = starts[c]
        while done < head[c]:
            found = array[done:head[c]]
            done = head[c]
            before = found[found > 0] - 1
            place(before[~smaller[before]], head, 1)
        found = seeds[seed_bounds[c]:seed_bounds[c + 1]]
        before = found[found > 0] - 1
        place(before[~smaller[before]], head, 1)
    tail = ends - 1
    for c in np.flatnonzero(counts)[::-1]:
        done = ends[c] - 1
        while done > tail[c]:
            found = array[tail[c] + 1:done + 1][::-1]
            done = tail[c]
            before = found[found > 0] - 1
            place(before[smaller[before]], tail, -1)
        found = array[starts[c]:head[c]][::-1]
        before = found[found > 0] - 1
        place(before[smaller[before]], tail, -1)
    return array


def _rank_substrings(text: np.ndarray, places: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranks of the substrings between leftmost smaller suffixes (in text order), equal ones alike."""
    number = np.empty(len(text), dtype=np.int64)
    number[places] = np.arange(len(places))
    size = np.append(np.diff(places) + 1, len(text) - places[-1])
    mine, last = order[1:], order[:-1]
    new = size[number[mine]] != size[number[last]]
    live, at = np.flatnonzero(~new), 0
    while len(live):
        differ = text[mine[live] + at] != text[last[live] + at]
        new[live[differ]] = True
        at += 1
        live = live[~differ]
        live = live[size[number[mine[live]]] > at]
    ranks = np.empty(len(places), dtype=np.int64)
    ranks[number[order]] = np.append(0, np.cumsum(new))
    return ranks


def _sort_ranked(ranks: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a sequence of ranks, doubling the compared length until all differ."""
    width = 1
    while True:
        after = np.append(ranks[width:] + 1, np.zeros(min(width, len(ranks)), dtype=np.int64))
        pair = ranks * (len(ranks) + 2) + after
        order = np.argsort(pair)
        ranks = np.empty_like(ranks)
        ranks[order] = np.append(0, np.cumsum(pair[order][1:] != pair[order][:-1]))
        if ranks[order[-1]] == len(ranks) - 1:
            return order
        width *= 2


def suffix_array(text: np.ndarray, letters: int = 257) -> np.ndarray:
    """Starts of all suffixes of a text in their order; its letters are numbers below `letters`."""
    if not len(text):
        return np.zeros(0, dtype=np.int64)
    text = text.astype(np.int16 if letters < 1 << 15 else np.int64)
    smaller = _smaller_suffixes(text)
    places = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(places) > 1:
        first = _induce(text, smaller, places[np.argsort(text[places], kind="stable")], letters)
        is_place = np.zeros(len(text), dtype=bool)
        is_place[places] = True
        ranks = _rank_substrings(text, places, first[is_place[first]])
        places = places[_sort_ranked(ranks)]
    return _induce(text, smaller, places, letters)


def long_common_prefixes(text: np.ndarray, array: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix, in text order, shares `length` letters with the one before it in the array."""
    before = np.full(len(text), -1, dtype=np.int64)
    before[array[1:]] = array[:-1]
    last = len(text) - length
    live = np.flatnonzero((before >= 0) & (before <= last) & (np.arange(len(text)) <= last))
    padded = np.append(text.astype(np.uint8), np.zeros(8, np.uint8))
    lanes = np.ndarray((len(text) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    for at in [*range(0, length - 7, 8), length - 8] if length >= 8 else []:
        live = live[lanes[live + at] == lanes[before[live] + at]]
    for at in range(length if length < 8 else 0):
        live = live[text[live + at] == text[before[live] + at]]
    shares = np.zeros(len(text), dtype=bool)
    shares[live] = True
    return shares


def _owners(symbols: np.ndarray, bounds: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    array = suffix_array(symbols, 256)
    shares = long_common_prefixes(symbols, array, length)[array]
    owner = np.repeat(docs, np.diff(bounds))
    # A string that runs on into the next stretch belongs to no document.
    whole = np.arange(len(symbols)) + length <= np.repeat(bounds[1:], np.diff(bounds))
    claims = np.where(whole, owner, np.iinfo(np.int64).max)[array]
    groups = np.flatnonzero(~shares)
    owners = np.empty(len(symbols), dtype=np.int64)
    owners[array] = np.repeat(np.minimum.reduceat(claims, groups), np.diff(np.append(groups, len(array))))
    return owners


def _bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), dtype=np.uint8), np.repeat(np.arange(len(texts)), [len(t) for t in texts])


def remove_repeated_strings(docs: DataFrame, *, doc: str = "doc_id", text: str = "text",
                            length: int = STRING_BYTES) -> DataFrame:
    """Remove every byte inside a string of `length` bytes that a document with a smaller id has too.

    Returns one row per row with an id: `doc`, `n_bytes`, `removed` (byte ranges, end exclusive)
    and `kept`, the other bytes, which may break a character at their seams. Null counts as
    empty. Rows with one id never remove each other's bytes.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def finish(value: bytes, covered: np.ndarray) -> dict:
        edges = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0, append=0)).reshape(-1, 2).tolist()
        kept, at = [], 0
        for start, end in edges:
            kept.append(value[at:start])
            at = end
        return {"n_bytes": len(value), "removed": [{"start": a, "end": b} for a, b in edges],
                "kept": b"".join([*kept, value[at:]])}

    return remove_repeats(docs, doc, text, Scheme(_bytes, length, max(1, length // 2), _owners, INDEX_BYTES), finish, [
        ("n_bytes", "bigint", pa.int64()), ("removed", "array<struct<start: bigint, end: bigint>>", pa.list_(span)),
        ("kept", "binary", pa.binary())])


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document an earlier document has too, and a hash of the rest."""
    found = remove_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select(F.col("doc").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
