"""Periodic runs against a plain search, on texts made up for these tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from orderflow.llm import grammars, periodic_runs


def plain_runs(words):
    """Every run as (start, length, smallest period), by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_report(doc, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = plain_runs(words)
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    sha = lambda value: hashlib.sha256(value.encode()).hexdigest()
    return (doc, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)), sha(" ".join(w for i, w in enumerate(words) if i not in gone)))


def texts():
    rng = random.Random(3)
    word = lambda k: f"w{rng.randrange(k)}"
    yield from (None, "", " \n\t ", "one", "é " * 5, "é " * 6, "a b " * 4, "a b " * 3 + "a", "x " + "a b a b a b a b c " * 9, "no\x0brun\xa0here")
    yield "same words\n" * 300
    for _ in range(120):
        part = [word(rng.choice([2, 3, 50])) for _ in range(rng.randrange(1, 12))]
        loop = (part * 40)[:rng.randrange(4, 90)]
        yield " ".join([word(4) for _ in range(rng.randrange(9))] + loop + [word(4) for _ in range(rng.randrange(9))] + loop[:20])


def test_runs_match_a_plain_search(spark):
    docs = list(enumerate(texts())) + [(7, "a b " * 4), (None, "z " * 8)]
    table = spark.createDataFrame([(d, t, "clash", "clash") for d, t in docs], "doc_id long, text string, found string, runs string")
    got = sorted((tuple(row) for row in periodic_runs.repetition_report(table).collect()), key=str)
    assert got == sorted((plain_report(*doc) for doc in docs), key=str)


def test_small_blocks_of_queries(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "QUERIES", 7)
    words = np.array([1, 2] * 30 + [3] + [4] * 9 + [1, 2, 3] * 5)
    found = periodic_runs.maximal_runs(words, np.array([len(words)]))
    assert list(zip(*(part.tolist() for part in found))) == plain_runs(words.tolist())


def test_keeps_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "go " * 9 + "on", "kept")], "id int, body string, repetition string")
    row = periodic_runs.collapse_repetitions(docs, text="body").first()
    assert (row.id, row.repetition.collapsed, len(row.repetition.runs)) == (1, "go on", 1)
    assert periodic_runs.collapse_repetitions(docs.where("false"), text="body").collect() == []


@pytest.mark.parametrize("symbols", [1, 2, 30])
def test_common_extent(symbols):
    rng = np.random.default_rng(symbols)
    body = rng.integers(0, symbols, 500)
    sequence = np.concatenate([[symbols], body, [symbols + 1], body[:200], [symbols + 2]])
    levels = grammars.build_grammar(sequence)
    a, b = rng.integers(1, len(sequence) - 1, (2, 400))
    a, b = a[a != b], b[a != b]
    for forward, side in ((True, 1), (False, -1)):
        for x, y, found in zip(a, b, grammars.common_extent(levels, a, b, forward)):
            step, n = min(0, side), 0
            while sequence[x + step + side * n] == sequence[y + step + side * n]:
                n += 1
            assert found == n
