"""Tokenize documents and pack their pieces into as few fixed-length sequences as possible.

Pieces are dealt to groups of bounded size. Each group is packed by best-fit decreasing and
certified with a lower bound from dual-feasible functions: if the bins reach the bound, no
packing of that group can be better. Groups with a gap keep their full bins and exchange
the pieces of the others, which are packed again in new groups for as long as that saves sequences.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.frames import annotate, materialize
from orderflow.llm.words import pieces as slices

SEQUENCE_LENGTH = 2048
#: Pieces packed by one task.
GROUP_PIECES = 50_000
#: Distinct words whose ids a worker remembers.
CACHED_WORDS = 650_000
#: Text bytes split into words at once. A split text takes about ten times its size.
SPLIT_BYTES = 256 << 10
#: New words of letters only that are looked up as one text.
LINE_WORDS = 100
#: A round of exchange must save at least this share of its sequences, or it is the last.
LEAST_SAVED = 0.001
#: Marks that are cut off a word's end before its ids are looked up.
MARKS = b".,;:!?#$%&*"

_PIECE = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
_PIECE_DDL = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
_caches: dict[str, _WordIds] = {}


class _WordIds:
    """Ids of space-separated words, as little-endian 32-bit numbers.

    The vocabulary's pattern never joins characters across white space, so a text's ids are
    those of its words in turn. It also splits letters from the marks behind them and folds
    case, so words are kept in lower case and closing marks apart.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text. New words of neighbouring texts are looked up together."""
        return [ids for part in slices(texts, SPLIT_BYTES) for ids in self._encode(texts[part])]

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        # The names of special tokens keep their case.
        words = [(text if b"<|" in text else text.lower()).split() for text in texts]
        found = set().union(*words)
        if len(self.known) + len(found) > CACHED_WORDS:
            self.known = {word: self.known[word] for word in found if word in self.known}  # seen again, so likely common
        self._learn([word for word in found if word not in self.known])
        return [b"".join(map(self.known.__getitem__, part)) for part in words]

    def _learn(self, new: list[bytes]) -> None:
        stems = {word: stem for word in new if (stem := word.rstrip(MARKS)) != word and stem[-1:].isalpha()}
        parts = {part for word, stem in stems.items() for part in (stem, word[len(stem):])}
        plain = [word.decode() for word in parts.union(new) if word not in stems and word not in self.known]
        letters = [word for word in plain if word.isalpha()]
        lines = [letters[i:i + LINE_WORDS] for i in range(0, len(letters), LINE_WORDS)]
        apart = [word for word in plain if not word.isalpha()]
        for line, encoding in zip(lines, self.tokenizer.encode_batch_fast([" ".join(line) for line in lines], add_special_tokens=False)):
            ids = np.array(encoding.ids, dtype="<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(line):
                ids = ids.tobytes()
                self.known.update((word.encode(), ids[a:b]) for word, a, b in zip(line, [0, *ends], ends))
            else:  # lower case can split a letter into several characters
                apart += line
        for word, encoding in zip(apart, self.tokenizer.encode_batch_fast(apart, add_special_tokens=False)):
            self.known[word.encode()] = np.array(encoding.ids, dtype="<u4").tobytes()
        for word, stem in stems.items():
            self.known[word] = self.known[stem] + self.known[word[len(stem):]]


def cut_pieces(ids: bytes, length: int) -> list[dict]:
    """Cut a document's ids into pieces of `length`; only the last may be shorter."""
    step = 4 * length
    return [{"piece": i, "start": i * length, "length": len(part) // 4, "ids": part}
            for i, part in enumerate(ids[at:at + step] for at in range(0, len(ids), step))]


def tokenize(docs: DataFrame, vocabulary: str, *, text: str = "text", length: int = SEQUENCE_LENGTH,
             end_id: int = 0, keep: list[str] | None = None) -> DataFrame:
    """One row per piece: the kept columns and `piece`, `start`, `length`, `ids` (32-bit little-endian).

    Each document's ids are followed by `end_id`, so null and empty texts have one id.
    `vocabulary` is the path of a tokenizers file that all executors can read. Input columns
    with the name of a result column are replaced.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces_of(texts: list[bytes]) -> pa.Array:
        if vocabulary not in _caches:
            _caches[vocabulary] = _WordIds(vocabulary)
        return pa.array([cut_pieces(ids + end, length) for ids in _caches[vocabulary].encode(texts)], type=pa.list_(_PIECE))

    names = {"piece", "start", "length", "ids", "pieces"}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    cut = annotate(docs, text, "pieces", (_PIECE_DDL, pa.list_(_PIECE)), pieces_of, kept)
    return cut.select(*(F.col(f"`{c}`") for c in kept), F.inline("pieces"))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece: longest first, each into the fullest bin that still has room."""
    order = np.argsort(-lengths, kind="stable")
    bins = np.empty(len(lengths), dtype=np.int64)
    rooms: list[int] = []  # distinct free sizes in order
    by_room: dict[int, list[int]] = {}
    count = 0
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        at = bisect_left(rooms, size)
        if at == len(rooms):
            chosen, room = count, capacity
            count += 1
        else:
            room = rooms[at]
            chosen = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
        bins[i] = chosen
        if left := room - size:
            if left not in by_room:
                insort(rooms, left)
                by_room[left] = []
            by_room[left].append(chosen)
    return bins


def bin_bound(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below.

    For each threshold t the dual-feasible function counts a piece longer than capacity - t
    as a whole bin, drops pieces shorter than t and leaves the others as they are.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    pieces = np.cumsum(counts)
    sizes = np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    whole = pieces[capacity] - pieces[capacity - t]
    middle = sizes[capacity - t] - np.where(t > 0, sizes[np.maximum(t - 1, 0)], 0)
    return int(np.max(whole + -(-middle // capacity)))


def pack(pieces: DataFrame, *, key: list[str], length: str = "length", capacity: int = SEQUENCE_LENGTH,
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a `sequence_id` and an `offset`; each sequence is filled without gaps from 0.

    `pieces` must be a stored table with lengths from 1 to `capacity`. Returns `key`, the
    length, `sequence_id` and `offset`. Repeated rows are packed one by one. Groups grow in
    number, not in size, with the table. An empty table gives an empty result. Where there are
    several groups, a few more sequences may be used than one large group would need.
    """
    columns = [*key, length]
    schema = pieces.select(*columns).schema.add("sequence_id", "long").add("offset", "long").add("open", "boolean")

    def place(groups: Iterator[pa.RecordBatch], base: int, alone: bool) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tables = [b for b in groups if b.num_rows]
        if not tables:
            return
        rows = pa.Table.from_batches(tables).combine_chunks().to_batches()[0]
        sizes = rows.column(len(key)).to_numpy(zero_copy_only=False).astype(np.int64)
        bins = best_fit_decreasing(sizes, capacity)
        order = np.lexsort((np.arange(len(bins)), bins))
        filled = np.cumsum(sizes[order]) - sizes[order]
        first = np.flatnonzero(np.diff(bins[order], prepend=-1))
        offset = np.empty(len(bins), dtype=np.int64)
        offset[order] = filled - np.repeat(filled[first], np.diff(np.append(first, len(bins))))
        full = np.bincount(bins, weights=sizes) >= capacity
        certified = len(full) == bin_bound(sizes, capacity)
        # Without a gap only the last, partly filled bins can still be shared with other groups.
        spare = np.bincount(bins, weights=sizes) <= capacity / 2
        again = np.zeros(len(full), bool) if alone else spare if certified else ~full
        ids = base + (np.int64(TaskContext.get().partitionId()) << 32) + bins
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids), pa.array(offset), pa.array(again[bins])],
                                         names=schema.names)

    done, open_pieces, count, used, round_ = [], pieces.select(*columns), pieces.count(), None, 0
    while True:
        groups = max(1, ceil(count / group_pieces))
        dealt = open_pieces.repartition(groups, F.xxhash64(*columns, F.lit(round_))) if groups > 1 else open_pieces.coalesce(1)
        packed = materialize(dealt.mapInArrow(lambda b, at=round_ << 56, alone=groups == 1: place(b, at, alone), schema), "packing")
        # Every sequence has one piece at its start.
        now, still_open, count = packed.agg(*(F.count_if(F.expr(which)) for which in ("offset = 0", "open and offset = 0", "open"))).first()
        if not count or (used is not None and now > used * (1 - LEAST_SAVED)):
            done.append(packed.drop("open"))
            break
        done.append(packed.where("not open").drop("open"))
        open_pieces, used, round_ = packed.where("open").select(*columns), still_open, round_ + 1
    result = done[0]
    for part in done[1:]:
        result = result.unionAll(part)
    return result


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Place every piece of every tokenized document in a sequence of at most 2048 tokens.

    The vocabulary defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pack_texts(docs, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def pack_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Tokenize and pack documents; ids are returned as their CRC-32, which identifies a piece."""
    pieces = materialize(tokenize(docs, vocabulary, keep=["doc_id"]).withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
                         "pieces")
    return pack(pieces, key=["doc_id", "piece", "start", "ids_crc32"])
