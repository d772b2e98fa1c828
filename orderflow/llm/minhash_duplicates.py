"""Group near duplicates by sketches: equal bands of a MinHash sketch make candidates, whole sets confirm them.

One hash function deals a document's shingles to bins, and each bin keeps its smallest value. Empty
bins copy the value of another bin, found by a fixed sequence of tries, so that small sets have full
sketches too. Documents with equal sets stand as one from the start.

Documents that agree on a band of bins share a bucket. Each bucket is first a star: its smallest
document is compared with the others, so a bucket of n documents makes n - 1 pairs. After that most
buckets hold one group only. In the others, the documents outside the largest group are compared
with the rest, first by sketch, so no link between groups is lost to the star shape.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.components import connected_components
from orderflow.llm.frames import annotate, materialize
from orderflow.llm.near_duplicates import shingle_sets
from orderflow.llm.words import mix

#: Least similarity, in hundredths.
SIMILARITY = 85
#: Bands and bins per band. A pair of similarity 0.85 agrees on no band once in 240,000 cases.
BANDS, BAND_BINS = 32, 7
BINS = BANDS * BAND_BINS
#: Bins in which two sketches must agree before whole sets are compared: 0.75 of all, four deviations below 0.85.
LEAST_AGREEING = BINS * 3 // 4
#: Documents of a bucket compared by one task, and rows that a task gets.
PART_DOCUMENTS, SHARD_ROWS = 20_000, 200_000

_SKETCH = pa.struct([("size", pa.int64()), ("print", pa.int64()), ("print2", pa.int64()), ("sketch", pa.binary()),
                     ("bands", pa.list_(pa.int64()))])
_SKETCH_DDL = "struct<size: bigint, print: bigint, print2: bigint, sketch: binary, bands: array<bigint>>"
_EMPTY = np.iinfo(np.uint64).max


def alike(shared, size, other):
    """Whether sets of these sizes with so many shared shingles are similar enough."""
    return 100 * shared >= SIMILARITY * (size + other - shared)


def sketch_sets(sets: list[np.ndarray]) -> np.ndarray:
    """The sketch of each set of 64-bit hashes, one row of `BINS` values each. Empty sets have no values."""
    sizes = np.array([len(found) for found in sets], dtype=np.int64)
    values = mix(np.concatenate([*sets, np.zeros(0, np.uint64)]) + np.uint64(12))
    cell = np.repeat(np.arange(len(sets)) * BINS, sizes) + (values % np.uint64(BINS)).astype(np.int64)
    sketches = np.full(len(sets) * BINS, _EMPTY)
    np.minimum.at(sketches, cell, values >> np.uint64(8))
    filled = sketches != _EMPTY
    wanting, attempt = np.flatnonzero(~filled & np.repeat(sizes > 0, BINS)), 0
    while len(wanting):
        attempt += 1
        place = wanting % BINS
        other = wanting - place + (mix((place + attempt * BINS).astype(np.uint64)) % np.uint64(BINS)).astype(np.int64)
        found = filled[other]
        sketches[wanting[found]] = sketches[other[found]]
        wanting = wanting[~found]
    return sketches.reshape(len(sets), BINS)


def _describe(texts: list[bytes]) -> pa.Array:
    """Size, fingerprints, sketch (a byte per bin) and band keys of each text's set."""
    rows = []
    for first in range(0, len(texts), 2000):
        sets = shingle_sets(texts[first:first + 2000])
        sketches = sketch_sets(sets)
        keys = np.zeros((len(sets), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for at in range(BAND_BINS):
            keys = mix(keys + sketches[:, at::BAND_BINS])
        short = (mix(sketches) & np.uint64(255)).astype(np.uint8)
        for found, sketch, bands in zip(sets, short, keys.view(np.int64)):
            size = len(found)
            prints = np.array([found.sum(), mix(found + np.uint64(7)).sum()], dtype=np.uint64).view(np.int64)
            # Smaller sets are similar to none but themselves.
            has_partners = alike(size, size, size + 1)
            rows.append({"size": size, "print": int(prints[0]), "print2": int(prints[1]),
                         "sketch": sketch.tobytes() if has_partners else b"", "bands": bands if has_partners else []})
    return pa.array(rows, type=_SKETCH)


def _similar_sizes(size, other):
    return 100 * F.least(size, other) >= SIMILARITY * F.greatest(size, other)


def _star_pairs(buckets: DataFrame) -> DataFrame:
    """The smallest document of each bucket with the others, where their sizes allow a link."""
    hubs = buckets.groupBy("bucket").agg(F.min(F.struct("doc", "size")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    return (buckets.join(hubs.select("bucket", "hub"), "bucket")
            .where((F.col("doc") != F.col("hub.doc")) & _similar_sizes(F.col("size"), F.col("hub.size")))
            .select(F.col("hub.doc").alias("a"), F.col("doc").alias("b")).distinct())


def _pairs_between_groups(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of documents that share a bucket, are in different groups (`root`) and have similar sketches."""
    groups = buckets.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    mixed = groups.groupBy("bucket").agg(F.max_by("root", "n").alias("main"), F.sum("n").alias("n"), F.count("*").alias("roots")) \
        .where("roots > 1").withColumn("parts", F.ceil(F.col("n") / PART_DOCUMENTS))
    mixed = materialize(mixed.select("bucket", "main", "parts"), "mixed-buckets")
    # Documents outside the largest group go to all parts of their bucket, the others to one.
    parts = F.when(F.col("root") == F.col("main"), F.array(F.pmod(F.xxhash64("doc"), "parts"))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = buckets.join(mixed, "bucket").select("bucket", F.explode(parts).alias("part"), "doc", (F.col("root") != F.col("main")).alias("apart"))
    dealt = materialize(dealt, "mixed-documents")
    shards = max(1, ceil(dealt.count() / SHARD_ROWS))
    full = dealt.join(sets.select("doc", "size", "root", "sketch"), "doc")

    def compare(table: pa.Table) -> pa.Table:
        part, doc, size, root = (table.column(name).to_numpy() for name in ("cell", "doc", "size", "root"))
        apart = table.column("apart").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
        order = np.lexsort((doc, ~apart, part))
        found = [np.zeros((0, 2), dtype=np.int64)]
        for rows in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            for i in range(np.count_nonzero(apart[rows])):
                one, rest = rows[i], rows[i + 1:]
                rest = rest[(root[rest] != root[one]) & (100 * np.minimum(size[rest], size[one]) >= SIMILARITY * np.maximum(size[rest], size[one]))]
                rest = rest[np.count_nonzero(sketches[rest] == sketches[one], axis=1) >= LEAST_AGREEING]
                found.append(np.stack([np.minimum(doc[rest], doc[one]), np.maximum(doc[rest], doc[one])], axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    cell = F.xxhash64("bucket", "part")
    return full.select(cell.alias("cell"), "doc", "size", "root", "apart", "sketch", F.pmod(cell, F.lit(shards)).alias("shard")) \
        .groupBy("shard").applyInArrow(compare, "a bigint, b bigint").distinct()


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs whose whole sets are similar enough."""
    named = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "candidates")
    sets = materialize(annotate(docs.join(named, "doc", "left_semi"), "text", "shingles", ("binary", pa.binary()),
                                lambda texts: pa.array([found.tobytes() for found in shingle_sets(texts)], pa.binary()), ["doc"]), "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                left, right = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([left, right]), kind="stable")
                keep.append(alike(np.count_nonzero(both[1:] == both[:-1]), len(left), len(right)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("left")), "a")
    both = left.join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("right")), "b")
    return materialize(both.select("a", "b", "left", "right").mapInArrow(compare, "a bigint, b bigint"), "links")


def group_by_sketch(docs: DataFrame, *, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row with an id: size of its shingle set (`n_shingles`), the smallest id linked with it (`component_id`), `kept`.

    A group's document with the smallest id is kept. Texts without words have no shingles, are
    linked with nothing and kept; null counts as empty. Ids must be whole numbers and each must
    have one text only; rows repeated whole are returned each time. Confirmed links are exact;
    see `BANDS` for how rarely one is missed.
    """
    source = docs.select(F.col(f"`{doc}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text")).where("doc is not null")
    every = materialize(annotate(source, "text", "found", (_SKETCH_DDL, _SKETCH), _describe, ["doc"]).select("doc", "found.*"), "sketches")
    sets = every.where("size > 0").groupBy("print", "print2", "size").agg(
        F.min("doc").alias("doc"), F.min_by(F.struct("sketch", "bands"), "doc").alias("of")).select("doc", "print", "print2", "size", "of.*")
    sets = materialize(sets, "distinct-sets")

    def rooted(links: DataFrame) -> DataFrame:
        return sets.join(connected_components(links).withColumnRenamed("node", "doc"), "doc", "left").withColumn("root", F.coalesce("root", "doc"))

    links = _confirmed(materialize(_star_pairs(sets.select("doc", "size", F.explode("bands").alias("bucket"))), "pairs"), source)
    grouped = materialize(rooted(links), "groups")
    between = _pairs_between_groups(grouped.select("doc", "root", F.explode("bands").alias("bucket")), grouped)
    grouped = rooted(links.unionAll(_confirmed(materialize(between, "pairs"), source)))
    component = F.coalesce("root", "doc")
    return (every.select("doc", "size", "print", "print2")
            .join(grouped.select("print", "print2", "size", "root"), ["print", "print2", "size"], "left")
            .select(F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"), component.alias("component_id"),
                    (F.col("doc") == component).alias("kept")))


def sketched_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and whether the document is kept."""
    return group_by_sketch(spark.read.parquet(f"{data_dir}/documents.parquet"))
