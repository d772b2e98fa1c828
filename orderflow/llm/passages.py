"""Find runs of symbols that a document shares with documents of smaller id.

A run of `length` symbols (a window) belongs to the key of its smallest k-gram hash, so equal
windows always have the same key. Keys that only one text has are sorted out first, from small
hashes alone. Only the stretches around the other keys are then sent to the shards that hold
their keys, where an index over the shard's distinct stretches names the first owner of every window.
No text is held against the whole corpus, and texts repeated as a whole are indexed once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.frames import materialize
from orderflow.llm.words import PIECE_BYTES, cut, mix, ngram_hashes, text_bounds, utf8

#: Text bytes whose keys are compared by one task. It holds all of their shared stretches, which can be longer than the text.
SHARD_BYTES = 16 << 20
#: Windows that are hashed or looked up at once.
BLOCK_WINDOWS = 1 << 18

_ID = ["doc", "print"]


class Scheme(NamedTuple):
    """What counts as a symbol, how long a window is, and how windows of a shard find their first owner.

    `symbols` gives all symbols of some texts and the number of each symbol's text. `owners`
    takes the concatenated stretches, their bounds and their smallest owners, and returns for
    every position the smallest owner of the window that starts there. It gets about
    `index_symbols` symbols at a time.
    """

    symbols: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    length: int
    gram: int
    owners: Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]
    index_symbols: int


def _runs(symbols: np.ndarray, text: np.ndarray, scheme: Scheme) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first window and end of each run of windows with one key; runs end with their text."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for begin in range(0, len(symbols) - scheme.length + 1, BLOCK_WINDOWS):
        block = slice(begin, begin + BLOCK_WINDOWS + scheme.length - 1)
        keys, first, end = _block_runs(symbols[block], text[block], scheme)
        found.append((keys, first + begin, end + begin))
    keys, first, end = (np.concatenate(column) for column in zip(*found))
    # A run may go on in the next block.
    new = np.append(True, (keys[1:] != keys[:-1]) | (first[1:] != end[:-1]) | (text[first[1:]] != text[first[:-1]]))
    start = np.flatnonzero(new[:len(keys)])
    return keys[start], first[start], end[np.append(start[1:], len(keys))[:len(start)] - 1]


def _block_runs(symbols: np.ndarray, text: np.ndarray, scheme: Scheme) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    count = len(symbols) - scheme.length + 1
    least, width, wanted = ngram_hashes(symbols.astype(np.uint64), scheme.gram), 1, scheme.length - scheme.gram + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    inside = text[:count] == text[scheme.length - 1:]
    change = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
                                      | (text[1:count] != text[:count - 1])))
    end = np.append(change[1:], count)
    keep = inside[change]
    return least[change[keep]], change[keep], end[keep]


def _short(keys: np.ndarray, shards: int) -> np.ndarray:
    """Half of a key's bits, with the number of its shard."""
    return (keys & np.uint64(0xFFFFFFFF00000000)) | (keys & np.uint64(0xFFFFFFFF)) % np.uint64(shards)


def _blobs(shard: np.ndarray, shards: int, *columns: np.ndarray) -> Iterator[list]:
    """The rows of each shard, as one binary value per column."""
    order = np.argsort(shard, kind="stable")
    bounds = np.searchsorted(shard[order], np.arange(shards + 1))
    columns = [column[order] for column in columns]
    for i in np.flatnonzero(np.diff(bounds)):
        yield [int(i), *(column[bounds[i]:bounds[i + 1]].tobytes() for column in columns)]


def _batch(rows: list[list], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=names)


def _joined(table: pa.Table, **kinds) -> list[np.ndarray]:
    return [np.concatenate([np.frombuffer(value.as_buffer(), dtype=kind) for value in table.column(name)])
            for name, kind in kinds.items()]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches cut into parts of about `PIECE_BYTES` of text, with the texts, which are copied for one part at a time."""
    for batch in batches:
        for piece in cut(pc.binary_length(batch.column("text")).to_pylist(), PIECE_BYTES):
            part = batch.slice(piece.start, piece.stop - piece.start)
            yield part, utf8(part.column("text"))


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    new = np.zeros(max(0, len(columns[0]) - 1), dtype=bool)
    for column in columns:
        new |= column[1:] != column[:-1]
    return np.flatnonzero(np.append(True, new)[:len(columns[0])])


def _packed(docs: np.ndarray, prints: np.ndarray, parts: int, **values: np.ndarray) -> pa.Table:
    """Values with the texts they belong to, as one row for each part of the documents.

    A row for each text would be one for each pair of a text and a shard.
    """
    part = mix(docs.astype(np.uint64)) % np.uint64(parts)
    order = np.lexsort((prints, docs, part))
    docs, prints, part = docs[order], prints[order], part[order]
    text = _starts(docs, prints)
    times = np.diff(np.append(text, len(docs)))
    first = _starts(part[text])
    ends, bounds = np.append(first[1:], len(text)), np.append(text, len(docs))
    blobs = lambda column, begin, end: pa.array([column[a:b].tobytes() for a, b in zip(begin, end)], pa.binary())
    return pa.table({"part": part[text[first]].astype(np.int64), "docs": blobs(docs[text], first, ends),
                     "prints": blobs(prints[text], first, ends), "times": blobs(times, first, ends),
                     **{name: blobs(value[order], bounds[first], bounds[ends]) for name, value in values.items()}})


def _by_text(packed: DataFrame, **kinds: type) -> DataFrame:
    """One row per text with all of its values, from the rows of `_packed`."""
    def merge(table: pa.Table) -> pa.Table:
        docs, prints, times, *values = _joined(table, docs=np.int64, prints=np.int64, times=np.int64, **kinds)
        docs, prints = np.repeat(docs, times), np.repeat(prints, times)
        order = np.lexsort((prints, docs))
        docs, prints = docs[order], prints[order]
        text = _starts(docs, prints)
        cut = list(zip(text, np.append(text[1:], len(docs))))
        return pa.table({"doc": docs[text], "print": prints[text],
                         **{name: pa.array([value[order[a:b]].tobytes() for a, b in cut], pa.binary())
                            for name, value in zip(kinds, values)}})

    return packed.groupBy("part").applyInArrow(merge, ", ".join(["doc bigint, print bigint", *(f"{k} binary" for k in kinds)]))


_PACKED_DDL = "part bigint, docs binary, prints binary, times binary"


def _shared_keys(source: DataFrame, scheme: Scheme, shards: int) -> DataFrame:
    """For each text, the keys (short form) that it shares with a different text."""
    names = ["shard", "keys", "docs", "prints"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _parts(batches):
            docs, prints = (part.column(name).to_numpy() for name in _ID)
            symbols, text = scheme.symbols(texts)
            keys, first, _ = _runs(symbols, text, scheme)
            owner = text[first] if len(first) else first
            order = np.lexsort((keys, owner))
            keys, owner = keys[order], owner[order]
            one = _starts(keys, owner)
            keys, owner = keys[one], owner[one]
            shard = (keys & np.uint64(0xFFFFFFFF)) % np.uint64(shards)
            if len(keys):
                rows = []
                for i, high, of in _blobs(shard, shards, (keys >> np.uint64(32)).astype(np.uint32), owner.astype(np.int32)):
                    used, times = np.unique(np.frombuffer(of, np.int32), return_counts=True)
                    rows.append([i, high, docs[used].tobytes(), prints[used].tobytes(), times.astype(np.uint32).tobytes()])
                yield _batch(rows, [*names, "times"])

    def compare(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        keys, docs, prints, times = _joined(table, keys=np.uint32, docs=np.int64, prints=np.int64, times=np.uint32)
        text = np.repeat(np.arange(len(docs)), times)
        order = np.argsort(keys, kind="stable")
        keys, text = keys[order], text[order]
        first = _starts(keys)
        low, high = (np.repeat(f.reduceat(prints[text], first), np.diff(np.append(first, len(keys))))
                     if len(first) else keys for f in (np.minimum, np.maximum))
        shared = low != high
        keys, text = keys[shared].astype(np.uint64) << np.uint64(32) | np.uint64(shard), text[shared]
        return _packed(docs[text], prints[text], shards, keys=keys)

    dealt = source.mapInArrow(deal, "shard bigint, keys binary, docs binary, prints binary, times binary")
    return _by_text(dealt.groupBy("shard").applyInArrow(compare, f"{_PACKED_DDL}, keys binary"), keys=np.uint64)


def _copies(source: DataFrame) -> DataFrame:
    """Texts that a document with a smaller id has as a whole."""
    texts = source.select(*_ID, F.md5("text").alias("md5"))
    owners = texts.groupBy("md5").agg(F.min("doc").alias("owner"), F.max("doc").alias("last")).where("owner < last")
    return materialize(texts.join(owners, "md5").where("doc > owner").select(*_ID).distinct(), "copies")


def _covered(stretches: DataFrame, scheme: Scheme, shards: int) -> DataFrame:
    """For each text, some windows (first and end of runs of them) that an earlier document has too."""
    def resolve(table: pa.Table) -> pa.Table:
        width = np.uint8 if table.column("width")[0].as_py() == 1 else np.uint64
        keys, docs, prints, first, sizes, symbols = _joined(
            table, keys=np.uint64, docs=np.int64, prints=np.int64, first=np.int64, sizes=np.int64, symbols=width)
        starts = np.cumsum(sizes) - sizes
        # Equal stretches are indexed once, for their smallest owner.
        content = _stretch_hashes(symbols, starts, sizes)
        order = np.lexsort((docs, content, keys))
        one = _starts(keys[order], content[order])
        kind = np.empty(len(order), dtype=np.int64)
        kind[order] = np.repeat(np.arange(len(one)), np.diff(np.append(one, len(order))))
        chosen = order[one]
        out = []
        by_kind = np.argsort(kind, kind="stable")
        kind_at = np.searchsorted(kind[by_kind], np.arange(len(chosen) + 1))
        for a, b in _index_parts(keys[chosen], sizes[chosen], scheme.index_symbols):
            part = chosen[a:b]
            bounds = np.append(0, np.cumsum(sizes[part]))
            joined = np.concatenate([symbols[s:s + n] for s, n in zip(starts[part], sizes[part])])
            owners = scheme.owners(joined, bounds, docs[part], scheme.length)
            rows = by_kind[kind_at[a]:kind_at[b]]
            step = max(1, BLOCK_WINDOWS // int(sizes[part].max()))
            out += [_earlier(r, kind[r] - a, bounds, owners, docs, first, scheme.length)
                    for r in (rows[i:i + step] for i in range(0, len(rows), step))]
        row, begin, end = (np.concatenate(column) for column in zip(*out))
        return _packed(docs[row], prints[row], shards, begin=begin, end=end)

    found = stretches.groupBy("shard").applyInArrow(resolve, f"{_PACKED_DDL}, begin binary, end binary")
    return _by_text(found, begin=np.int64, end=np.int64)


def _stretch_hashes(symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch's symbols."""
    hashes = sizes.astype(np.uint64)
    live, at = np.arange(len(starts)), 0
    while len(live := live[sizes[live] > at]):
        values = hashes[live] * np.uint64(0x9E3779B97F4A7C15) + symbols[starts[live] + at]
        hashes[live] = values ^ (values >> np.uint64(29))
        at += 1
    return hashes


def _index_parts(keys: np.ndarray, sizes: np.ndarray, symbols: int) -> Iterator[tuple[int, int]]:
    """Cut sorted stretches into parts of about `symbols`; a key's stretches stay together."""
    total, first, begin = np.cumsum(sizes), _starts(keys), 0
    ends = np.append(first[1:], len(keys))
    done = 0
    for end in ends.tolist():
        if total[end - 1] - done >= symbols or end == len(keys):
            yield begin, end
            begin, done = end, total[end - 1]


def _earlier(rows, kind, bounds, owners, docs, first, length):
    """Runs of windows of the given stretches whose first owner is a smaller document."""
    windows = bounds[kind + 1] - bounds[kind] - length + 1
    row = np.repeat(rows, windows)
    ahead = np.cumsum(windows) - windows
    step = np.arange(len(row)) - np.repeat(ahead, windows)
    taken = owners[np.repeat(bounds[kind], windows) + step] < docs[row]
    row, at = row[taken], first[row[taken]] + step[taken]
    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1))[:len(row)])
    return row[new], at[new], at[np.append(new[1:], len(row)) - 1] + 1 if len(row) else at


def remove_repeats(docs: DataFrame, doc: str, text: str, scheme: Scheme,
                   finish: Callable[[bytes, np.ndarray], dict], fields: list[tuple[str, str, pa.DataType]]) -> DataFrame:
    """One row per document: its id as `doc` and what `finish` makes of text and covered symbols.

    `finish` gets the UTF-8 text and a boolean per symbol, true where a window that an earlier
    document has too covers it.
    """
    source = docs.select(F.col(doc).cast("long").alias("doc"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    source = source.where("doc is not null").withColumn("print", F.xxhash64("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, ceil(size / SHARD_BYTES))
    copies = _copies(source)
    keyed = source.join(_shared_keys(source, scheme, shards).join(copies, _ID, "left_anti"), _ID)

    def stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _parts(batches):
            docs_, prints = (part.column(name).to_numpy() for name in _ID)
            symbols, of = scheme.symbols(texts)
            keys, first, end = _runs(symbols, of, scheme)
            bounds, owner = text_bounds(of, len(texts)), of[first] if len(first) else first
            run_bounds, short = text_bounds(owner, len(texts)), _short(keys, shards)
            keep = np.zeros(len(keys), dtype=bool)
            for i, known in enumerate(part.column("keys")):
                a, b = run_bounds[i], run_bounds[i + 1]
                keep[a:b] = np.isin(short[a:b], np.frombuffer(known.as_buffer(), np.uint64))
            keys, first, owner, sizes = keys[keep], first[keep], owner[keep], end[keep] - first[keep] + scheme.length - 1
            shard = keys % np.uint64(shards)
            order = np.argsort(shard, kind="stable")
            at = np.searchsorted(shard[order], np.arange(shards + 1))
            rows = []
            for i in np.flatnonzero(np.diff(at)):
                some = order[at[i]:at[i + 1]]
                body = b"".join([symbols[s:s + n].tobytes() for s, n in zip(first[some], sizes[some])])
                rows.append([int(i), symbols.itemsize, keys[some].tobytes(), docs_[owner[some]].tobytes(),
                             prints[owner[some]].tobytes(), (first[some] - bounds[owner[some]]).tobytes(),
                             sizes[some].tobytes(), body])
            if rows:
                yield _batch(rows, ["shard", "width", "keys", "docs", "prints", "first", "sizes", "symbols"])

    stretches = keyed.select(*_ID, "text", "keys").mapInArrow(
        stretch, "shard bigint, width bigint, keys binary, docs binary, prints binary, first binary, sizes binary, symbols binary")
    found = (_covered(stretches, scheme, shards).select(*_ID, F.struct("begin", "end").alias("part"), F.lit(False).alias("copy"))
             .unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)
             .groupBy(*_ID).agg(F.collect_list("part").alias("covered"), F.max("copy").alias("copy")))
    covered = source.join(found, _ID, "left")
    kind = pa.schema([("doc", pa.int64()), *((name, arrow) for name, _, arrow in fields)])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _parts(batches):
            _, of = scheme.symbols(texts)
            bounds, rows = text_bounds(of, len(texts)), []
            columns = (part.column(name).to_pylist() for name in ("doc", "covered", "copy"))
            for i, (value, name, found, copy) in enumerate(zip(texts, *columns)):
                steps = np.zeros(bounds[i + 1] - bounds[i] + 1, dtype=np.int32)
                if copy and len(steps) > scheme.length:
                    steps[0] = 1
                for run in found or ():
                    np.add.at(steps, np.frombuffer(run["begin"], np.int64), 1)
                    np.add.at(steps, np.frombuffer(run["end"], np.int64) + scheme.length - 1, -1)
                rows.append({"doc": name, **finish(value, np.cumsum(steps[:-1]) > 0)})
            yield pa.RecordBatch.from_pylist(rows, schema=kind)

    return covered.select("doc", "text", "covered", "copy").mapInArrow(
        apply, ", ".join(["doc bigint", *(f"{name} {ddl}" for name, ddl, _ in fields)]))
