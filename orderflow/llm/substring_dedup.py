"""Remove passages of words that an earlier document has too, with suffix automata.

Each shard builds an automaton over its reference passages and streams them through it. The
state reached after a word stands for the longest match that ends there (the matching
statistics), and knows the smallest document that has it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.passages import Scheme, remove_repeats
from orderflow.llm.words import find_words

#: Shortest passage that is removed, in words.
PASSAGE_WORDS = 13
#: Words of one automaton, which takes about 500 bytes for each.
INDEX_WORDS = 1 << 17


class SuffixAutomaton:
    """All substrings of several sequences, with the smallest owner of each."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length, self.owner = [-1], [0], [None]

    def add(self, sequence: list, owner: int) -> None:
        """Add a sequence; states on its path learn the owner."""
        nexts, link, length, owners = self.next, self.link, self.length, self.owner
        last = 0
        for symbol in sequence:
            state = nexts[last].get(symbol)
            if state is not None:
                if length[state] != length[last] + 1:
                    state = self._split(last, symbol, state)
                last = state
                owners[last] = min(owner, owners[last])
                continue
            new = len(nexts)
            nexts.append({})
            link.append(0)
            length.append(length[last] + 1)
            owners.append(owner)
            at = last
            while at >= 0 and symbol not in nexts[at]:
                nexts[at][symbol] = new
                at = link[at]
            if at >= 0:
                state = nexts[at][symbol]
                link[new] = state if length[state] == length[at] + 1 else self._split(at, symbol, state)
            last = new

    def _split(self, at: int, symbol, state: int) -> int:
        """Give the shorter matches of a state a state of their own."""
        nexts, link = self.next, self.link
        copy = len(nexts)
        nexts.append(nexts[state].copy())
        link.append(link[state])
        self.length.append(self.length[at] + 1)
        self.owner.append(self.owner[state])
        link[state] = copy
        while at >= 0 and nexts[at].get(symbol) == state:
            nexts[at][symbol] = copy
            at = link[at]
        return copy

    def finish(self) -> None:
        """Tell every state the smallest owner of all longer matches that end alike."""
        for state in np.argsort(self.length)[:0:-1].tolist():
            parent = self.link[state]
            if parent > 0 and self.owner[state] < self.owner[parent]:
                self.owner[parent] = self.owner[state]

    def first_owners(self, sequence: list, length: int) -> list:
        """Smallest owner of the last `length` symbols at each place; None where no such match ends."""
        nexts, link, longest = self.next, self.link, self.length
        found, state, matched = [], 0, 0
        for symbol in sequence:
            while state and symbol not in nexts[state]:
                state = link[state]
                matched = longest[state]
            if symbol in nexts[state]:
                state, matched = nexts[state][symbol], matched + 1
            while state and longest[link[state]] >= length:
                state = link[state]
                matched = longest[state]
            found.append(self.owner[state] if matched >= length else None)
        return found


def _owners(symbols: np.ndarray, bounds: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    automaton, cut = SuffixAutomaton(), list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
    words = symbols.tolist()
    for (start, end), doc in zip(cut, docs.tolist()):
        automaton.add(words[start:end], doc)
    automaton.finish()
    owners = np.zeros(len(symbols), dtype=np.int64)
    for start, end in cut:
        owners[start:end - length + 1] = automaton.first_owners(words[start:end], length)[length - 1:]
    return owners


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(texts)
    return words.hash, words.text


def remove_repeated_passages(docs: DataFrame, *, doc: str = "doc_id", text: str = "text",
                             length: int = PASSAGE_WORDS) -> DataFrame:
    """Remove every word inside a passage of `length` words that a document with a smaller id has too.

    Returns one row per row with an id: `doc`, `n_words`, `removed` (ranges of word numbers,
    end exclusive) and `kept`, the other words joined by spaces. Null and empty texts have no
    words. Rows with one id never remove each other's words. Words are compared by 64-bit hashes.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def finish(value: bytes, covered: np.ndarray) -> dict:
        words = value.split()
        edges = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0, append=0)).reshape(-1, 2).tolist()
        kept = [word for word, gone in zip(words, covered.tolist()) if not gone] if edges else words
        return {"n_words": len(words), "removed": [{"start": a, "end": b} for a, b in edges], "kept": b" ".join(kept).decode()}

    return remove_repeats(docs, doc, text, Scheme(_word_hashes, length, min(5, length), _owners, INDEX_WORDS), finish, [
        ("n_words", "bigint", pa.int64()), ("removed", "array<struct<start: bigint, end: bigint>>", pa.list_(span)),
        ("kept", "string", pa.string())])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document an earlier document has in the same order, and a hash of the rest."""
    found = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select(F.col("doc").alias("doc_id"), "n_words", removed.alias("n_removed"),
                        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
