"""Near duplicates by sketch against a plain comparison of all texts, made up for these tests."""

import os
import random
import sys

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(__file__))
import plain

from orderflow.llm import minhash_duplicates


def edited(rng, words, share):
    return [f"x{rng.randrange(10**6)}" if rng.random() < share else word for word in words]


def texts(rng):
    yield from (None, "", " \n", "one", "One", "two words", "a b c d e f g h i j", "a b c d e f g h i j k", "A B C D E F G H I J")
    for _ in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([12, 60, 400]))]
        for _ in range(14):
            # About 0.7 to 1 of the shingles stay, so many pairs lie near the limit.
            yield " ".join(edited(rng, base, rng.choice([0, 0.003, 0.01, 0.016, 0.03])))


@pytest.mark.parametrize("part", [minhash_duplicates.PART_DOCUMENTS, 3])
def test_groups_match_a_plain_comparison(spark, monkeypatch, part):
    monkeypatch.setattr(minhash_duplicates, "PART_DOCUMENTS", part)
    rng = random.Random(8)
    docs = list(enumerate(texts(rng)))
    rng.shuffle(docs)
    docs = [(i * 3, text) for i, (_, text) in enumerate(docs)]
    table = spark.createDataFrame([(*doc, "clash") for doc in docs] + [(None, "no id", ""), (*docs[5], "repeated row")],
                                  "doc_id long, text string, root string")
    want = [(doc, size, group, doc == group) for doc, size, group in plain.linked_groups(docs, minhash_duplicates.SIMILARITY)]
    want.append(want[5])
    assert sorted(tuple(row) for row in minhash_duplicates.group_by_sketch(table).collect()) == sorted(want)
    assert minhash_duplicates.group_by_sketch(table.where("false")).collect() == []


@pytest.mark.parametrize("size", [6, 40, 5000])
def test_sketches_agree_as_often_as_sets_overlap(size):
    rng = np.random.default_rng(size)
    common = rng.integers(0, 2**63, size).astype(np.uint64)
    extra = rng.integers(0, 2**63, max(1, size // 10)).astype(np.uint64)
    one, other = minhash_duplicates.sketch_sets([common, np.append(common, extra)])
    assert abs(np.mean(one == other) - len(common) / (len(common) + len(extra))) < 0.12
