"""Find documents whose sets of word shingles are similar, by an exact Jaccard join.

Documents with equal sets are joined first and stand as one from then on. The shingles of the
others are ordered from rare to frequent, by counts over all documents. Two similar documents
must share one of their first shingles, so these deal the documents to tiles. Within a tile only
sets of similar size are paired. A bitmap per document then bounds the overlap from above, and
the sorted arrays of the pairs that pass are intersected.

Pairs are made in two rounds. The first links documents to the most typical one of their tile. The
second pairs what is still in different groups, so large groups of copies never form all pairs,
and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.components import connected_components
from orderflow.llm.frames import annotate, free_name, materialize
from orderflow.llm.words import find_words, mix, ngram_hashes, text_bounds

SHINGLE_WORDS = 5
#: Least similarity, in hundredths.
SIMILARITY = 80
#: Counters for shingle frequencies.
COUNTERS = 1 << 16
#: Tile entries that one task handles.
SHARD_ENTRIES = 500_000

_SET_FIELDS = [("size", pa.int64()), ("print", pa.int64()), ("print2", pa.int64()), ("bits", pa.binary()), ("first", pa.binary())]
_SET = pa.struct(_SET_FIELDS)
_SET_DDL = "struct<size: bigint, print: bigint, print2: bigint, bits: binary, first: binary>"


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted, distinct hashes of each text's shingles; fewer words than a shingle has count as one."""
    words = find_words(texts, fold_case=True)
    bounds = text_bounds(words.text, len(texts))
    runs = ngram_hashes(words.hash, SHINGLE_WORDS)
    sets = []
    for start, end in zip(bounds, bounds[1:]):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(runs[start:end - SHINGLE_WORDS + 1]))
        else:
            sets.append(ngram_hashes(words.hash[start:end], end - start) if end > start else runs[:0])
    return sets


def least_shared(size, other):
    """Shingles that sets of these sizes must share: 100 * shared >= SIMILARITY * union."""
    return -(-SIMILARITY * (size + other) // (100 + SIMILARITY))


def _count_shingles(docs: DataFrame, text: str) -> np.ndarray:
    """How many shingles of all documents fall on each counter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for found in batch.column(0).to_pylist():
                total += np.frombuffer(found, dtype=np.int64)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["counter", "n"])

    def tally(texts: list[bytes]) -> pa.Array:
        counts = np.bincount((np.concatenate(shingle_sets(texts)) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        return pa.array([counts.tobytes()] + [b"\0" * 0] * (len(texts) - 1), pa.binary())

    tallies = annotate(docs, text, "tally", ("binary", pa.binary()), tally, keep=[]).where(F.length("tally") > 0)
    sums = tallies.mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(COUNTERS, dtype=np.int64)
    total[sums.column("counter").to_numpy()] = sums.column("n").to_numpy()
    return total


def _describe_sets(docs: DataFrame, doc: str, text: str) -> DataFrame:
    """Size, fingerprints, bitmap and first shingles (rarest first) of every document's set."""
    # Powers of two, so that only clearly more frequent shingles come later.
    rank = docs.sparkSession.sparkContext.broadcast(
        np.ceil(np.log2(_count_shingles(docs, text) + 1)).astype(np.uint64))

    def describe(texts: list[bytes]) -> pa.Array:
        rows = []
        for found in shingle_sets(texts):
            size = len(found)
            scrambled = mix(found + np.uint64(7))
            width = int(_bitmap_bits(np.array(size)))
            bits = np.bincount((scrambled & np.uint64(width - 1)).astype(np.int64), minlength=width) % 2
            count = size - least_shared_alone(size) + 1 if size else 0
            order = np.lexsort((found, rank.value[(found % np.uint64(COUNTERS)).astype(np.int64)]))[:count]
            prints = np.array([found.sum(), scrambled.sum()], dtype=np.uint64).view(np.int64)
            rows.append({"size": size, "print": int(prints[0]), "print2": int(prints[1]),
                         "bits": np.packbits(bits.astype(np.uint8)).tobytes(), "first": found[order].tobytes()})
        return pa.array(rows, type=_SET)

    return annotate(docs.select(F.col(doc).alias("doc"), F.col(text).alias("text")), "text", "found", (_SET_DDL, _SET),
                    describe, keep=["doc"]).select("doc", "found.*")


def least_shared_alone(size: int) -> int:
    """The fewest shingles that a set of this size shares with any similar set."""
    return -(-SIMILARITY * size // 100)


def _in_tiles(sets: DataFrame, shards: int, function: Callable[..., pa.Table], ddl: str) -> DataFrame:
    """Apply `function` to shards of tiles. A tile has all documents with one key in `first`.

    It gets the keys of the shard's tile entries, the number of each entry's document, and the
    documents' `doc`, `size` and `root`, then the joined `bits` where `sets` has them.
    """
    names = [name for name in ("doc", "size", "root", "bits") if name in sets.columns]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = [np.frombuffer(value, dtype=np.uint64) for value in batch.column("first").to_pylist()]
            keys = np.concatenate(first) if first else np.zeros(0, np.uint64)
            row = np.repeat(np.arange(len(first)), [len(f) for f in first])
            shard = (keys >> np.uint64(20)) % np.uint64(shards)
            order = np.argsort(shard, kind="stable")
            bounds = np.searchsorted(shard[order], np.arange(shards + 1))
            numbers = [batch.column(name).to_numpy() for name in names[:3]]
            bits = batch.column("bits").to_pylist() if "bits" in names else None
            rows = []
            for i in np.flatnonzero(np.diff(bounds)):
                part = order[bounds[i]:bounds[i + 1]]
                used, times = np.unique(row[part], return_counts=True)
                rows.append([int(i), keys[part].tobytes(), times.astype(np.int64).tobytes(), *(c[used].tobytes() for c in numbers),
                             *([b"".join([bits[j] for j in used])] if bits else [])])
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["shard", "keys", "times", *names])

    def apply(table: pa.Table) -> pa.Table:
        keys, times, *columns = (np.frombuffer(b"".join(table.column(name).to_pylist()),
                                               np.uint64 if name in ("keys", "bits") else np.int64)
                                 for name in ("keys", "times", *names))
        return function(keys, np.repeat(np.arange(len(times)), times), *columns)

    dealt = sets.select("first", *names).mapInArrow(
        deal, ", ".join(["shard bigint", *(f"{name} binary" for name in ("keys", "times", *names))]))
    return dealt.groupBy("shard").applyInArrow(apply, ddl)


def _hub_pairs(keys: np.ndarray, row: np.ndarray, doc: np.ndarray, size: np.ndarray, root: np.ndarray) -> pa.Table:
    """Pair the most typical document of each tile with the others of similar size."""
    # An original has more entries in large tiles than its edited copies; it goes first.
    tile, times = np.unique(keys, return_inverse=True, return_counts=True)[1:]
    order = np.lexsort((doc[row], -np.bincount(row, weights=times[tile])[row], keys))
    keys, row = keys[order], row[order]
    hub = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    hub = row[np.repeat(hub, np.diff(np.append(hub, len(keys))))]
    fits = (doc[hub] != doc[row]) & (100 * np.minimum(size[hub], size[row]) >= SIMILARITY * np.maximum(size[hub], size[row]))
    return _distinct_pairs([np.stack([doc[hub[fits]], doc[row[fits]]], axis=1)])


def _mixed_tiles(keys: np.ndarray, row: np.ndarray, doc: np.ndarray, size: np.ndarray, root: np.ndarray) -> pa.Table:
    """Each document's tiles that hold documents of several groups."""
    order = np.argsort(keys, kind="stable")
    keys, row = keys[order], row[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    mixed = np.repeat(np.minimum.reduceat(root[row], first) != np.maximum.reduceat(root[row], first),
                      np.diff(np.append(first, len(keys))))
    keys, row = keys[mixed], row[mixed]
    order = np.argsort(row, kind="stable")
    keys, row = keys[order], row[order]
    used, at = np.unique(row, return_index=True)
    return pa.table({"doc": doc[used], "first": pa.array([part.tobytes() for part in np.split(keys, at[1:])][:len(used)], pa.binary())})


def _group_pairs(keys: np.ndarray, row: np.ndarray, doc: np.ndarray, size: np.ndarray, root: np.ndarray,
                 bits: np.ndarray) -> pa.Table:
    """Pair the documents of a tile that are in different groups, where sizes and bitmaps allow."""
    order = np.lexsort((doc[row], size[row], keys))
    keys, row = keys[order], row[order]
    width = _bitmap_bits(size) // 64
    at = np.cumsum(width) - width
    found, live = [np.zeros((0, 2), dtype=np.int64)], np.arange(len(keys))
    for step in range(1, len(keys)):
        live = live[live + step < len(keys)]
        left, right = row[live], row[live + step]
        fits = (keys[live] == keys[live + step]) & (100 * size[left] >= SIMILARITY * size[right])
        live = live[fits]  # sizes only grow from here
        if not len(live):
            break
        apart = fits & (root[left] != root[right])
        left, right = left[apart], right[apart]
        close = _may_be_similar(bits, at, width, size, left, right)
        found.append(np.stack([doc[left[close]], doc[right[close]]], axis=1))
    return _distinct_pairs(found)


def _distinct_pairs(found: list[np.ndarray]) -> pa.Table:
    pairs = np.sort(np.concatenate(found), axis=1)
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    pairs = pairs[order]
    pairs = pairs[np.append(True, np.any(pairs[1:] != pairs[:-1], axis=1))[:len(pairs)]]
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _bitmap_bits(size: np.ndarray) -> np.ndarray:
    """Length of the bitmap of a set: the next power of two, 64 at least."""
    return np.maximum(64, 1 << np.frexp(size)[1].astype(np.int64))


def _may_be_similar(bits: np.ndarray, at: np.ndarray, width: np.ndarray, size: np.ndarray,
                    left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether the bitmaps of each pair of sets leave room for enough shared shingles.

    A bit tells whether an odd number of shingles falls on it. So the different bits are at most
    as many as the shingles that only one set has, and a bitmap of twice the length can be folded.
    `at` and `width` say where each set's 64-bit words lie in `bits`.
    """
    narrow = np.minimum(width[left], width[right])
    apart, live, word = np.zeros(len(left), dtype=np.int64), np.arange(len(left)), 0
    while len(live := live[narrow[live] > word]):
        differ = np.zeros(len(live), dtype=np.uint64)
        for side in (left[live], right[live]):
            differ ^= bits[at[side] + word]
            long = np.flatnonzero(width[side] > narrow[live])
            differ[long] ^= bits[at[side[long]] + narrow[live[long]] + word]
        apart[live] += np.bitwise_count(differ)
        word += 1
    total = size[left] + size[right]
    return (total - apart) // 2 >= least_shared(total, 0)


def _bounded(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose bitmaps don't rule out enough shared shingles."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.concatenate([batch.column(name).to_numpy() for name in ("size_a", "size_b")])
            bits = np.frombuffer(b"".join(batch.column("bits_a").to_pylist() + batch.column("bits_b").to_pylist()), np.uint64)
            width, row = _bitmap_bits(size) // 64, np.arange(batch.num_rows)
            close = _may_be_similar(bits, np.cumsum(width) - width, width, size, row, row + batch.num_rows)
            yield batch.select(["a", "b"]).filter(pa.array(close))

    side = lambda x: sets.select(F.col("doc").alias(x), F.col("size").alias(f"size_{x}"), F.col("bits").alias(f"bits_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "size_a", "size_b", "bits_a", "bits_b") \
        .mapInArrow(check, "a bigint, b bigint")


def _shards(sets: DataFrame) -> int:
    return max(1, ceil((sets.agg(F.sum(F.length("first") / 8)).first()[0] or 0) / SHARD_ENTRIES))


def _pairs_between_groups(sets: DataFrame, shards: int) -> DataFrame:
    """Pairs of documents with different `root` that may be similar.

    Most tiles hold one group only, so bitmaps are sent to the others alone.
    """
    mixed = _in_tiles(sets.select("doc", "size", "root", "first"), shards, _mixed_tiles, "doc bigint, first binary")
    joined = F.aggregate(F.collect_list("first"), F.lit(b""), lambda all_, part: F.concat(all_, part))
    mixed = materialize(mixed.groupBy("doc").agg(joined.alias("first")), "mixed-tiles")
    described = mixed.join(sets.select("doc", "size", "root", "bits"), "doc")
    return _in_tiles(described, _shards(mixed), _group_pairs, "a bigint, b bigint").distinct()


def _linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs that are similar, found by intersecting their whole sets."""
    # Stored first, so that Spark knows its size and shuffles no texts while it is small.
    named = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "candidates")
    wanted = docs.join(named, "doc", "left_semi").groupBy("doc").agg(F.max("text").alias("text"))
    store = materialize(annotate(wanted, "text", "shingles", ("binary", pa.binary()),
                                 lambda texts: pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary()), ["doc"]), "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                both = np.sort(np.concatenate([np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)]))
                keep.append(np.count_nonzero(both[1:] == both[:-1]) >= least_shared(len(both), 0))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = pairs.join(store.select(F.col("doc").alias("a"), F.col("shingles").alias("left")), "a")
    both = left.join(store.select(F.col("doc").alias("b"), F.col("shingles").alias("right")), "b")
    return both.select("a", "b", "left", "right").mapInArrow(compare, "a bigint, b bigint")


def group_near_duplicates(docs: DataFrame, *, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Size of each document's shingle set (`n_shingles`) and the smallest id linked with it (`component_id`).

    One row per input row with an id. Texts without words have no shingles and are linked with
    nothing; null counts as empty. Rows that repeat an id with another text are joined under
    that id. Ids must be whole numbers. Shingles are compared by 64-bit hashes.
    """
    source = docs.select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text")).where("doc is not null")
    every = materialize(_describe_sets(source, "doc", "text"), "sets")
    classes = every.where("size > 0").groupBy("print", "print2", "size").agg(
        F.min("doc").alias("doc"), F.min_by(F.struct("bits", "first"), "doc").alias("of")) \
        .select("doc", "print", "print2", "size", "of.*")
    classes = materialize(classes, "set-classes")
    shards = _shards(classes)
    rooted = lambda links: classes.join(connected_components(links).withColumnRenamed("node", "doc"), "doc", "left") \
        .withColumn("root", F.coalesce("root", "doc"))
    hubs = _in_tiles(classes.select("doc", "size", F.col("doc").alias("root"), "first"), shards, _hub_pairs, "a bigint, b bigint")
    links = materialize(_linked(materialize(_bounded(hubs.distinct(), classes), "pairs"), source), "links")
    between = materialize(_pairs_between_groups(materialize(rooted(links), "groups"), shards), "pairs")
    sets = rooted(links.unionAll(materialize(_linked(between, source), "links")))
    return (every.select("doc", "size", "print", "print2")
            .join(sets.select("print", "print2", "size", "root"), ["print", "print2", "size"], "left")
            .select(F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.coalesce("root", "doc").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, *, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; rows without an id stay."""
    member = free_name(docs, "member")
    groups = group_near_duplicates(docs, doc=doc, text=text).where("doc_id != component_id")
    return docs.join(groups.select(F.col("doc_id").alias(member)).distinct(), F.col(f"`{doc}`") == F.col(member), "left_anti")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
