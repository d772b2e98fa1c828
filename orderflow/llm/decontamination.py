"""Find benchmark passages in documents by multi-pattern search over words.

Every window of consecutive benchmark words is a pattern. The search is that of Wu and
Manber, with words in place of characters: a shift table over blocks of two words tells how
far the search may jump, blocks that end a pattern select a bucket by the pattern's first
word, and the patterns of that bucket are compared with the text directly.
"""

from __future__ import annotations

from collections import defaultdict
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.frames import annotate, free_name

#: Benchmark text that is searched for in one pass, and sent to every executor. More is searched for in further passes.
BLOCK_BYTES = 8 << 20

_LETTERS = bytes(range(ord("a"), ord("z") + 1))
_WORD_BYTES = frozenset(b"0123456789" + _LETTERS + bytes(range(0x80, 0x100)))
_TO_WORDS = bytes(b if b in _WORD_BYTES else 0x20 for b in range(256))

_DDL = "struct<n_words: bigint, ranges: array<struct<start: bigint, end: bigint>>, items: array<string>>"
_RANGE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_ARROW = pa.struct([("n_words", pa.int64()), ("ranges", pa.list_(_RANGE)), ("items", pa.list_(pa.string()))])


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII digits and letters and of all characters beyond ASCII, with A-Z lower-cased."""
    return text.lower().translate(_TO_WORDS).split()


class WindowSearch:
    """Finds patterns of one length, given as tuples of words with the items that hold them."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.longest_shift = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[bytes, list[tuple[list[bytes], set[str]]]]] = {}
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block:end]
                self.shifts[block] = min(length - end, self.shifts.get(block, self.longest_shift))
            bucket = self.buckets.setdefault(pattern[-self.block:], defaultdict(list))
            bucket[pattern[0]].append((list(pattern), items))

    def find(self, words: list[bytes]):
        """Yield the first word and the items of every occurrence, in order."""
        length, block, shifts, farthest = self.length, self.block, self.shifts, self.longest_shift
        end, count = length, len(words)
        while end <= count:
            seen = tuple(words[end - block:end])
            shift = shifts.get(seen, farthest)
            if shift:
                end += shift
                continue
            start = end - length
            for pattern, items in self.buckets[seen].get(words[start], ()):
                if words[start:end] == pattern:
                    yield start, items
            end += 1


def build_searches(items: list[tuple[str, bytes]], window: int) -> list[WindowSearch]:
    """One search per pattern length: `window`, and the whole length of each shorter item."""
    patterns: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            patterns[length][tuple(words[start:start + length])].add(item)
    return [WindowSearch(length, found) for length, found in patterns.items()]


def search_text(text: bytes, searches: list[WindowSearch]) -> dict:
    """Number of words, merged word ranges inside occurrences, and the items found."""
    words = words_of(text)
    found, items = [], set()
    for search in searches:
        for start, owners in search.find(words):
            found.append((start, start + search.length))
            items |= owners
    ranges: list[dict] = []
    for start, end in sorted(found):
        if ranges and start <= ranges[-1]["end"]:
            ranges[-1]["end"] = max(end, ranges[-1]["end"])
        else:
            ranges.append({"start": start, "end": end})
    return {"n_words": len(words), "ranges": ranges, "items": sorted(items)}


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id",
                       item_text: str = "text", window: int = 10, into: str = "contamination",
                       keep: list[str] | None = None) -> DataFrame:
    """Add a struct column with the benchmark passages that each document holds.

    Fields: `n_words`; `ranges`, the word ranges (end exclusive) inside occurrences of any
    window of `window` benchmark words; `items`, the ids of the items with such windows, as
    sorted strings. An item shorter than the window counts as one window. Null or empty
    texts have no words and no occurrences, and items without id or words are never found.
    Repeated documents are judged alike. An empty benchmark finds nothing.

    The benchmark is a query set that every document is held against. It is searched for in
    blocks of at most about `BLOCK_BYTES`, one after the other within the same tasks, so
    documents are never shuffled.
    """
    rows = benchmark.select(F.col(item).cast("string").alias("item"),
                            F.col(item_text).cast("binary").alias("text")).dropna()
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / BLOCK_BYTES))
    names = [f"{free_name(docs, 'block')}{i}" for i in range(blocks)]
    kept = list(docs.columns if keep is None else keep)
    for i, name in enumerate(names):
        block = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i).collect()
        shared = docs.sparkSession.sparkContext.broadcast([(r["item"], bytes(r["text"])) for r in block])
        more = [] if i == blocks - 1 else [text]
        docs = annotate(docs, text, name, (_DDL, _ARROW), _searcher(shared, window),
                        list(dict.fromkeys([*kept, *names[:i], *more])))
    if blocks == 1:
        merged = F.col(names[0])
    else:
        ranges = F.array_sort(F.flatten(F.array(*(F.col(f"{n}.ranges") for n in names))))
        items = F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(f"{n}.items") for n in names)))))
        merged = F.struct(F.col(f"{names[0]}.n_words").alias("n_words"), _merge_ranges(ranges).alias("ranges"),
                          items.alias("items"))
    return docs.select(*(F.col(f"`{c}`") for c in kept if c.lower() != into.lower()), merged.alias(into))


def _searcher(shared, window: int):
    """Search function for `annotate`; each Python worker builds the tables once per task."""
    searches: list[WindowSearch] = []

    def search(texts: list[bytes]) -> pa.Array:
        if not searches:
            searches.extend(build_searches(shared.value, window))
        return pa.array([search_text(text, searches) for text in texts], type=_ARROW)

    return search


def _merge_ranges(ranges):
    """Join ranges that touch or overlap, given in order."""
    empty = F.array().cast("array<struct<start: bigint, end: bigint>>")

    def add(done, new):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], new["end"]).alias("end"))
        touches = (F.size(done) > 0) & (new["start"] <= F.try_element_at(done, F.lit(-1))["end"])
        return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))) \
            .otherwise(F.concat(done, F.array(new)))

    return F.aggregate(ranges, empty, add)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages of ten words, and of which items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = F.col("contamination")
    hit = F.aggregate(found["ranges"], F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return (find_contamination(docs, benchmark, keep=["doc_id"])
            .select("doc_id", found["n_words"].alias("n_words"), hit.alias("n_hit"),
                    F.size(found["items"]).cast("long").alias("n_items"),
                    F.sha2(F.array_join(found["items"], ",").cast("binary"), 256).alias("items_sha256"),
                    (F.size(found["ranges"]) > 0).alias("contaminated")))
