"""Ranked search against a plain scorer, on texts made up for these tests."""

import math
import random
import re
from collections import Counter

import pytest

from orderflow.llm import ranked_search


def terms(text):
    folded = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def plain_search(docs, queries, top=10):
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    counted = [(doc, held) for doc, held in counted if held]
    n_docs, total = len(counted), sum(sum(held.values()) for _, held in counted)
    holders = Counter(term for _, held in counted for term in held)
    for query, text in queries:
        found = []
        for doc, held in counted:
            m = 25 + 75 * sum(held.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 8 * m))
                        for t in terms(text))
            if score > 0:
                found.append((-score, doc))
        yield from ((query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:top], 1))


def prose(rng, words):
    return " ".join(f"{rng.choice('abcdeZÉ')}{int(rng.paretovariate(0.6)) % 900}" for _ in range(words))


@pytest.mark.parametrize("sizes", [{}, {"SEGMENT_BYTES": 3000, "QUERY_BYTES": 300, "SCORED": 5}])
def test_same_ranking_as_a_plain_scorer(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(11)
    docs = [(i, prose(rng, rng.choice([1, 5, 40, 200]))) for i in range(400)]
    docs += [(500 + i, docs[7][1]) for i in range(30)] + [(600, None), (601, ""), (602, "  ?! "), (603, "word " * 9000), (604, "a1_b2 ÉÈ a1")]
    queries = [(i, prose(rng, rng.choice([1, 3, 30]))) for i in range(60)] + [(70, docs[7][1]), (71, None), (72, "unknownword"), (73, "a1 a1 WORD")]
    table = spark.createDataFrame([(*doc, "clash") for doc in docs] + [(None, "a1", "no id")], "doc_id long, text string, term string")
    index = ranked_search.build_index(table.repartition(3))
    found = ranked_search.search(index, spark.createDataFrame(queries + [(70, docs[7][1])], "item_id int, text string"))
    assert sorted(tuple(row) for row in found.collect()) == sorted(plain_search(docs, queries))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    queries = docs.toDF("item_id", "text")
    assert ranked_search.search(ranked_search.build_index(docs.where("false")), queries).collect() == []
    assert ranked_search.search(ranked_search.build_index(docs), queries.where("false")).collect() == []
    assert [r.doc_id for r in ranked_search.search(ranked_search.build_index(docs), queries).collect()] == [1]
