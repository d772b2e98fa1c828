"""Rank documents for text queries by the words they share, weighted by rarity and length.

The documents are indexed once, in segments: each holds some documents and, per term, which of them
have it how often. Every segment answers all queries of a block. A query's short lists are summed
into one list of accumulators. It takes part, like any long list and with a bound on its scores, in
a search that goes through the documents in order: documents that only occur in lists whose bounds
together can't reach the best results so far are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.frames import materialize
from orderflow.llm.words import find_words, pieces, utf8

#: Terms are runs of letters, digits and characters outside ASCII.
TERM_BYTES = bytes(b for b in range(256) if b >= 0x80 or chr(b).isalnum())
#: Text bytes of a segment, and of a block of queries.
SEGMENT_BYTES, QUERY_BYTES = 8 << 20, 4 << 20
#: Lists of at most one in so many documents of a segment are short.
SHORT_SHARE = 32
#: Documents scored together.
SCORED = 1024

_SEGMENT_DDL = "documents long, terms_total long, doc binary, size binary, term binary, holders binary, holder binary, times binary"
_ARRAYS = {"doc": np.int64, "size": np.int64, "term": np.uint64, "holders": np.int32, "holder": np.int32, "times": np.int32}


def _segment(docs: list[int], texts: list[bytes]) -> pa.RecordBatch:
    """One index row. Terms are sorted by hash, and each term's documents (`holder`) by place in `doc`."""
    words = find_words(texts, TERM_BYTES, fold_case=True)
    size = np.bincount(words.text, minlength=len(texts))
    term, number = np.unique(words.hash, return_inverse=True)
    pairs, times = np.unique(number * len(texts) + words.text, return_counts=True)
    holders = np.bincount(pairs // len(texts), minlength=len(term))
    arrays = {"doc": np.array(docs), "size": size, "term": term, "holders": holders, "holder": pairs % len(texts), "times": times}
    return pa.RecordBatch.from_pydict({"documents": [np.count_nonzero(size)], "terms_total": [int(size.sum())]} |
                                      {name: [array.astype(_ARRAYS[name]).tobytes()] for name, array in arrays.items()})


def build_index(docs: DataFrame, *, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Index every row that has an id, and return the stored index. Ids must be whole numbers.

    Null and empty texts have no terms and are never found. Repeated rows are indexed one by one.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            numbers, found = batch.column(0).to_pylist(), utf8(batch.column(1))
            for piece in pieces(found, SEGMENT_BYTES // 4):
                ids, texts = ids + numbers[piece], texts + found[piece]
                held += sum(map(len, found[piece]))
                if held >= SEGMENT_BYTES:
                    yield _segment(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield _segment(ids, texts)

    rows = docs.select(F.col(f"`{doc}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text")).where("doc is not null")
    return materialize(rows.mapInArrow(index, _SEGMENT_DDL), "search-index")


class _Block(NamedTuple):
    """Queries searched together: their numbers, all terms in order, and each query's places in `terms` with repeats."""

    numbers: list[int]
    terms: np.ndarray
    wanted: list[tuple[np.ndarray, np.ndarray]]


def _blocks(queries: DataFrame) -> Iterator[_Block]:
    """Read queries (`number`, `text`) in blocks of bounded size."""
    numbers, texts, held = [], [], 0
    for row in queries.select("number", "text").toLocalIterator():
        numbers.append(row.number)
        texts.append(row.text.encode())
        held += len(texts[-1])
        if held >= QUERY_BYTES:
            yield _block(numbers, texts)
            numbers, texts, held = [], [], 0
    if texts:
        yield _block(numbers, texts)


def _block(numbers: list[int], texts: list[bytes]) -> _Block:
    words = find_words(texts, TERM_BYTES, fold_case=True)
    terms, place = np.unique(words.hash, return_inverse=True)
    bounds = np.searchsorted(words.text, np.arange(len(texts) + 1))
    return _Block(numbers, terms, [np.unique(place[a:b], return_counts=True) for a, b in zip(bounds, bounds[1:])])


def _arrays(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
    for row in range(batch.num_rows):
        yield {name: np.frombuffer(batch.column(name)[row].as_buffer(), _ARRAYS[name]) for name in batch.schema.names}


def _places(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted terms a segment has, and where."""
    at = np.searchsorted(terms, wanted)
    there = np.flatnonzero(np.append(terms, np.uint64(0))[at] == wanted) if len(terms) else at[:0]
    there = there[at[there] < len(terms)]
    return there, at[there]


def _holders(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents of the index hold each term."""
    shared = index.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), dtype=np.int64)
        for batch in batches:
            for segment in _arrays(batch):
                there, at = _places(segment["term"], shared.value)
                total[there] += segment["holders"][at]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": found, "holders": total[found]})

    sums = index.select("term", "holders").mapInArrow(count, "place long, holders long").groupBy("place").agg(F.sum("holders").alias("n"))
    found, total = sums.toArrow(), np.zeros(len(terms), dtype=np.int64)
    total[found.column("place").to_numpy()] = found.column("n").to_numpy()
    return total


class _Best:
    """The best documents of one query so far."""

    def __init__(self, top: int):
        self.top, self.doc, self.score = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A score below this one can't get in."""
        return int(self.score[-1]) if len(self.score) == self.top else 1

    def add(self, doc: np.ndarray, score: np.ndarray) -> None:
        doc, score = np.append(self.doc, doc), np.append(self.score, score)
        order = np.lexsort((doc, -score))[:self.top]
        self.doc, self.score = doc[order], score[order]


class _Postings(NamedTuple):
    """Documents in order, what each gains, and the largest gain."""

    holder: np.ndarray
    gain: np.ndarray
    bound: int


def _search_lists(lists: list[_Postings], docs: np.ndarray, best: _Best) -> None:
    """Go through the documents in order and score those that may still get in."""
    lists = sorted(lists, key=lambda x: x.bound)
    reach = np.cumsum([x.bound for x in lists])
    needed = int(np.searchsorted(reach, best.least))  # documents in none of lists[needed:] can't get in
    if needed == len(lists):
        return
    waiting = lists[needed].holder if needed == len(lists) - 1 else np.unique(np.concatenate([x.holder for x in lists[needed:]]))
    for first in range(0, len(waiting), SCORED):
        found = waiting[first:first + SCORED]
        score = np.zeros(len(found), dtype=np.int64)
        for left, part in zip(reach[::-1], reversed(lists)):
            open_ = score + left >= best.least
            if not open_.all():
                found, score = found[open_], score[open_]
                if not len(found):
                    break
            at = np.minimum(np.searchsorted(part.holder, found), len(part.holder) - 1)
            score = score + np.where(part.holder[at] == found, part.gain[at], 0)
        good = score >= best.least
        best.add(docs[found[good]], score[good])


def _search_segment(segment: dict[str, np.ndarray], block: _Block, weight: np.ndarray, documents: int, total: int, best: list[_Best]) -> None:
    """Search one segment for all queries of a block."""
    there, at = _places(segment["term"], block.terms)
    there, at = there[weight[there] > 0], at[weight[there] > 0]
    if not len(there):
        return
    ends = np.cumsum(segment["holders"], dtype=np.int64)
    count = segment["holders"][at].astype(np.int64)
    starts = np.cumsum(count) - count
    take = np.arange(count.sum()) + np.repeat(ends[at] - count - starts, count)
    holder, times = segment["holder"][take], segment["times"][take].astype(np.int64)
    norm = np.array([25 + 75 * n * documents // total for n in segment["size"].tolist()])  # may pass 64 bits on the way
    gain = np.repeat(weight[there], count) * (10**9 * times // (1000 * times + 8 * norm[holder]))
    bound = np.maximum.reduceat(gain, starts)
    row = np.full(len(block.terms), -1)
    row[there] = np.arange(len(there))
    for (terms, repeats), kept in zip(block.wanted, best):
        rows = row[terms]
        rows, repeats = rows[rows >= 0], repeats[rows >= 0]
        if (bound[rows] * repeats).sum() < kept.least:
            continue
        short = count[rows] * SHORT_SHARE <= len(segment["doc"])
        lists = [_Postings(holder[s:s + n], gain[s:s + n] * r, int(b * r)) for s, n, r, b in
                 zip(*(x[~short].tolist() for x in (starts[rows], count[rows], repeats, bound[rows])))]
        if short.any():
            parts = [(slice(s, s + n), r) for s, n, r in zip(*(x[short].tolist() for x in (starts[rows], count[rows], repeats)))]
            found, place = np.unique(np.concatenate([holder[part] for part, _ in parts]), return_inverse=True)
            summed = np.zeros(len(found), dtype=np.int64)
            np.add.at(summed, place, np.concatenate([gain[part] * r for part, r in parts]))
            lists.append(_Postings(found, summed, int(summed.max())))
        _search_lists(lists, segment["doc"], kept)


def search(index: DataFrame, queries: DataFrame, *, query: str = "item_id", text: str = "text", top: int = 10) -> DataFrame:
    """The `top` documents of each query: the query's id, `rank` from 1, `doc_id` and `score`.

    Of equal scores the smaller doc_id comes first; documents that share no weighted term aren't
    returned. Texts that share one id are searched as one text; null has no terms. A term weighs
    1000 * ln((2N + 2) / (2 * holders + 1)) for N documents with terms, rounded down. Queries are read
    in blocks of bounded size, and each block is searched in the whole index.
    """
    spark = index.sparkSession
    one = queries.groupBy(F.col(f"`{query}`").alias("query")).agg(
        F.array_join(F.array_sort(F.collect_set(f"`{text}`")), "\n").alias("text"))
    numbered = materialize(one.withColumn("number", F.monotonically_increasing_id()), "queries")
    documents, total = index.agg(F.sum("documents"), F.sum("terms_total")).first()
    found = spark.createDataFrame([], "number long, doc_id long, score long")
    for block in _blocks(numbered) if documents else ():
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
                           for n in _holders(index, block.terms).tolist()], dtype=np.int64)
        shared = spark.sparkContext.broadcast((block, weight))

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block, weight = shared.value
            best = [_Best(top) for _ in block.numbers]
            for batch in batches:
                for segment in _arrays(batch):
                    _search_segment(segment, block, weight, documents, total, best)
            yield pa.RecordBatch.from_pydict({
                "number": np.repeat(np.array(block.numbers, np.int64), [len(b.doc) for b in best]),
                "doc_id": np.concatenate([b.doc for b in best]), "score": np.concatenate([b.score for b in best])})

        found = found.unionAll(materialize(index.select(*_ARRAYS).mapInArrow(find, found.schema), "search-results"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")))
    return (ranked.where(F.col("rank") <= top).join(numbered.select("number", "query"), "number")
            .select(F.col("query").alias(query), "rank", "doc_id", "score"))


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = build_index(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return search(index, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
