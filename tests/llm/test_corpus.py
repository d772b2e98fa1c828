"""The corpus operators against plain versions, on small tables made up for these tests."""

import io
import os
import random
import re
import sys
import tracemalloc
import zipfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

sys.path.insert(0, os.path.dirname(__file__))
import plain

import corpus_pipeline
from orderflow.llm import (archives, decontamination, licenses, near_duplicates, packing, passages, quality_model, quality_rules,
                           secrets, substring_dedup, suffix_arrays)
from orderflow.llm.frames import annotate

random.seed(5)
VOCABULARY = ["river", "stone", "paper", "window", "garden", "yellow", "quiet", "été", "größe", "the", "of", "and"] + \
    [f"w{i}" for i in range(300)]


def prose(words):
    return " ".join(random.choice(VOCABULARY) for _ in range(words))


PASSAGE, LONG = prose(40), prose(3000)
ITEMS = [(1, prose(30)), (2, "four short words here"), (3, None), (4, ""), (5, PASSAGE)]
# Credentials below are made up for the test.
TEXTS = [None, "", "   \n\t", "word", LONG, LONG, LONG.replace("river", "lake", 3), PASSAGE, prose(60) + " " + PASSAGE,
         PASSAGE + "\n" + prose(80), ITEMS[0][1], "So: FOUR short, words here!", "same " * 200,
         'x = 1\nToken: "abc" password=token:abcdefg secret = "Zx81/kQ+1" AKIA' + "Q7" * 9 + " " + "0af3" * 8,
         "é password='ünï' api_key = abcdef123 account=maria99\n" + "aB3/" * 10,
         "Licensed under CC-BY 4.0. All  rights\nreserved. GNU General Public License, all rights reserved",
         "This work is licensed under the GNU General Public License, version 3.", "a|b $$ ## \n a|b \n a|b $$ ## "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", "clash") for i, text in enumerate(TEXTS)] + [(7, TEXTS[7], "repeated row", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, body string, quality string")


@pytest.fixture(scope="module")
def folder(docs, spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(4, 1, 0), (12, 0, None)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def expected(docs, function):
    return sorted(((r.doc_id, *function(r.text)) for r in docs.collect()), key=str)


def test_secrets(spark, docs, folder):
    found = secrets.document_secrets(spark, folder)
    assert rows(found.drop("spans")) == expected(docs, plain.secrets)
    spans = {r.doc_id: r.spans for r in found.collect()}
    assert "client:" in spans[14] and "opaque:" in spans[14]  # complete each other
    clean = {r.doc_id: r for r in secrets.redact_secrets(docs).collect()}
    assert "Zx81" not in clean[13].text and clean[4].text == LONG and clean[0].text is None and clean[13].body == "clash"


def test_weak_parts_alone_are_not_reported(spark):
    docs = spark.createDataFrame([("aB3/" * 10,), ("account=maria99 https://example.org",)], "text string")
    assert [r.secrets for r in secrets.find_secrets(docs).collect()] == [[], []]


def test_secrets_in_texts_with_many(spark):
    # Made up for the test: more finds in one text than a block holds, some of them overlapping or far from any partner.
    part = lambda: random.choice(["é" * random.randrange(900), "0af3" * 6, "token=0af3" + "9c" * 12, "account=maria99", "aB3/" * 10,
                                  "https://example.org", "AKIA" + "Q7" * 9])
    texts = [" ".join(part() for _ in range(n)) for n in (3, 20, 300, 3000)]
    for text, found in spark.createDataFrame([(t,) for t in texts], "text string").transform(secrets.find_secrets).collect():
        everything = [(m.start(), rank, m.end()) for rank, pattern in enumerate(
            (secrets.ASSIGNMENT.replace("((?i:password|passwd|secret|token|api_?key))", "(token)"), secrets.ACCESS_ID, secrets.HEX,
             secrets.CLIENT, secrets.OPAQUE, secrets.ENDPOINT)) for m in re.finditer(pattern, text)]
        near = lambda s, ranks: any(o[1] in ranks and o[0] <= s[2] + secrets.SCOPE and s[0] <= o[2] + secrets.SCOPE for o in everything)
        want = [s for s in everything if s[1] < 3 or (s[1] == 4 or near(s, (0, 2, 4))) and (s[1] == 3 or near(s, (1, 3)))]
        assert [(s.start, s.rank, s.end) for s in found] == sorted(want)
        clean, at = "", 0
        for start, _, end in sorted(want):
            clean += text[at:start] + "[secret]" if start >= at else ""
            at = max(at, end)
        assert secrets.redact_secrets(spark.createDataFrame([(text,)], "text string")).first().text == clean + text[at:]


def test_decontamination(spark, docs, folder, monkeypatch):
    want = expected(docs, lambda text: plain.contamination(text, ITEMS))
    assert rows(decontamination.benchmark_hits(spark, folder)) == want
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 150)  # several passes
    assert rows(decontamination.benchmark_hits(spark, folder)) == want


def test_text_statistics(spark, docs, folder):
    found = quality_rules.document_rules(spark, folder)
    assert rows(found.drop("kept")) == expected(docs, plain.statistics)
    assert {r.doc_id for r in found.where("kept").collect()} >= {4, 5, 6, 8, 9}
    assert not found.where("base_failed and kept").count()


def test_licenses(spark, docs, folder):
    found = licenses.document_licenses(spark, folder)
    assert rows(found.drop("labels", "score")) == expected(docs, plain.phrases)
    assert {r.doc_id: r.labels for r in found.collect()}[16] == "gpl"
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) for r in found.where("base_labels != ''").collect())


def license_labels(spark, tmp_path, texts):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    return [r.labels for r in licenses.document_licenses(spark, str(tmp_path)).orderBy("doc_id").collect()]


def test_wrapped_and_short_notices(spark, tmp_path):
    mit = ("# Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "# of this software and associated documentation files (the \"Software\"), to deal\n"
           "# in the Software without restriction, including without limitation the rights\n")
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are\nmet:\n")
    texts = [mit, prose(90) + "\n" + bsd + prose(90), "Released under the MIT License.", mit + bsd, prose(200),
             "Licensed under the terms and conditions of the Apache License, which is version 2.0"]
    assert license_labels(spark, tmp_path, texts) == ["mit", "bsd", "mit", "bsd,mit", "", "apache"]
    docs = spark.createDataFrame([("the terms of use are: " + bsd * 3,)], "text string")
    assert [n.label for n in licenses.find_licenses(docs).first().licenses.notices] == ["bsd"] * 3


def test_similar_notices_get_their_own_label(spark, tmp_path):
    texts = {"Licensed under CC BY 4.0.": "cc-by", "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc", "Licensed under CC BY-SA 4.0.": "cc-by,cc-by-sa",
             "Licensed under CC BY-NC-SA 4.0.": "cc-by,cc-by-nc-sa", "Text: CC BY 4.0, pictures: CC BY-ND 3.0": "cc-by,cc-by-nd",
             "Licensed under the Example License, Version 2.0.": "", "Released under the Example License.": "",
             "Licensed under the Apache License, Version 2.0.": "apache"}
    assert license_labels(spark, tmp_path, texts) == list(texts.values())


@pytest.mark.parametrize("shard_bytes", [passages.SHARD_BYTES, 20_000])
def test_repeated_passages(spark, docs, folder, monkeypatch, shard_bytes):
    monkeypatch.setattr(passages, "SHARD_BYTES", shard_bytes)
    pairs = [(r.doc_id, r.text) for r in docs.collect()]
    words = [(a, b, c, e) for a, b, c, _, e in plain.without_repeats(pairs, plain.spaced, 13, b" ")]
    assert rows(substring_dedup.repeated_passages(spark, folder)) == sorted(words, key=str)
    split = lambda text: [bytes([b]) for b in (text or "").encode()]
    assert rows(suffix_arrays.repeated_strings(spark, folder)) == sorted(plain.without_repeats(pairs, split, 50, b""), key=str)


def test_keys_of_a_long_text_are_found_block_by_block(monkeypatch):
    symbols, text = np.random.default_rng(3).integers(0, 3, 2 << 20, dtype=np.uint8), np.repeat([0, 1, 2, 3], 1 << 19)
    symbols[200_000:400_000] = 0  # one run that goes on in the next block
    scheme = passages.Scheme(None, 50, 25, None, 0)
    tracemalloc.start()
    found = passages._runs(symbols, text, scheme)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 * len(symbols)
    monkeypatch.setattr(passages, "BLOCK_WINDOWS", len(symbols))
    assert all(np.array_equal(a, b) for a, b in zip(found, passages._runs(symbols, text, scheme)))


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_suffix_array(letters):
    for size in range(1, 40):
        text = bytes(random.randrange(letters) for _ in range(size))
        found = suffix_arrays.suffix_array(np.frombuffer(text, np.uint8), 256)
        assert found.tolist() == sorted(range(size), key=lambda i: text[i:])


def test_near_duplicates(spark, docs, folder):
    pairs = [(r.doc_id, r.text) for r in docs.collect()]
    assert rows(near_duplicates.near_duplicates(spark, folder)) == sorted(plain.linked_groups(pairs), key=str)


def test_packing(spark, docs, folder):
    found = packing.packed_documents(spark, folder).toPandas()
    assert set(found.doc_id) == set(range(len(TEXTS))) and found.length.between(1, 2048).all()
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist() and sequence.length.sum() <= 2048
    assert found.sequence_id.nunique() == packing.bin_bound(found.length.to_numpy(), 2048)


def test_pieces_have_the_ids_of_whole_texts(spark, tmp_path, monkeypatch):
    odd = ["İstanbul İİ ǅ Å", "It's they'LL 'tis", "<|endoftext|> The END <|startoftext|>x", "a,b;c!! d?!,", "12 3,400 x9", "e\u0301 \u212b ß\xa0ß", "日本語 テスト。"]
    texts = TEXTS + odd + [prose(20) + f" n{i}'s {i}% ?{i}" for i in range(60)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, want = Tokenizer.from_file(path), []
    for doc, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        want += [(doc, i, 2048 * i, len(part), zlib.crc32(part.tobytes())) for i, part in enumerate(np.split(ids, range(2048, len(ids), 2048)))]
    found = packing.packed_documents(spark, str(tmp_path)).select("doc_id", "piece", "start", "length", "ids_crc32")
    assert rows(found) == sorted(want, key=str)
    monkeypatch.setattr(packing, "CACHED_WORDS", 50)
    words = packing._WordIds(path)
    plain_ids = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in odd]
    assert [words.encode([t.encode()])[0] for t in odd * 3] == plain_ids * 3


def test_tokenizing_many_texts_takes_little_memory():
    words = packing._WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [b"river stone paper of the " * 40] * 4000
    words.encode(texts[:1])
    tracemalloc.start()
    ids = words.encode(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 8 * sum(map(len, texts)) and len(ids) == len(texts)


def test_groups_exchange_pieces(spark):
    lengths = [random.randrange(300, 1400) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    found = packing.pack(pieces, key=["doc_id"], group_pieces=300).toPandas()
    assert sorted(found.doc_id) == list(range(3000)) and found.groupby("sequence_id").length.sum().max() <= 2048
    assert found.sequence_id.nunique() <= 1.01 * packing.pack(pieces, key=["doc_id"]).select("sequence_id").distinct().count()


def test_quality_model(spark, folder):
    texts = [prose(80 + i) for i in range(60)] + [" ".join(w + "$$$" for w in prose(80 + i).split()) for i in range(12)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string")
    accepted = {r.doc_id for r in quality_model.keep_good_documents(docs).collect()}
    assert accepted == set(range(60))


def test_rare_insults_are_rejected(spark):
    # Made up for the test: one abusive text among many others.
    common = [f"c{i}" for i in range(2500)]
    texts = [" ".join(random.sample(common, 600)) for _ in range(400)]
    texts += [" ".join(random.sample(common, 60)) + " you moron"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    accepted = {r.doc_id for r in quality_model.keep_good_documents(docs).collect()}
    assert accepted == set(range(400))


def test_abuse_is_learned_from_labels(spark):
    # Made up for the test: abusive words that no labeller knows, in several forms.
    abusive = lambda: " ".join(random.sample(VOCABULARY, 60) + [f"blorgak{random.choice('aeiou')}{i}" for i in range(4)])
    texts = [abusive() if i % 5 == 0 else prose(60 + i % 7) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    found = quality_model.keep_good_documents(docs, quality_model.labelled_texts(docs, labels)).where("doc_id >= 200")
    assert {r.doc_id for r in found.collect()} == {i for i in range(200, 400) if i % 5}


def test_equal_texts_score_alike(spark):
    text = "one two three four one two"
    scores = quality_model.score_quality(spark.createDataFrame([(text,), ("one two three",), (text,), ("three four one two",)] * 3, "text string"))
    assert scores.where(F.col("text") == text).select("quality").distinct().count() == 1


def test_archives(spark, tmp_path):
    shared = "é" * 700
    pages = spark.createDataFrame([(1, "u", shared), (2, None, shared), (3, "u", "small"), (4, "u", "small"), (5, "u", None),
                                   (None, "u", shared)], "page_id long, url string, html string")
    found = archives.read_records(archives.locate_records(archives.write_packages(pages, str(tmp_path))))
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in found.collect()}
    assert got == {1: ("revisit", 2, 1400), 2: ("response", None, 1400), 3: ("response", None, 5), 4: ("response", None, 5),
                   5: ("response", None, 0), None: ("response", None, 1400)}


def test_wide_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("first", b"a" * 50)
        package.writestr("second", b"b" * 60)
    found = archives.members(file, len(file.getvalue()))
    assert [archives.read_range(file, m.start, m.size) for m in found] == [b"a" * 50, b"b" * 60]


def test_empty_tables_and_extra_columns(spark, docs, folder):
    none = docs.where("false")
    for result in (secrets.find_secrets(none), quality_rules.judge_documents(none), licenses.find_licenses(none),
                   quality_model.score_quality(none), near_duplicates.group_near_duplicates(none),
                   substring_dedup.remove_repeated_passages(none), suffix_arrays.remove_repeated_strings(none)):
        assert result.collect() == []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name
        assert stage(spark, none, folder).collect() == []
    assert corpus_pipeline.STAGES[-1][1](spark, none, folder).collect() == []


def test_texts_are_handled_a_bounded_part_at_a_time(spark):
    docs = spark.createDataFrame([(i, "word " * 50) for i in range(12)] + [(12, None), (13, "word " * 500)],
                                 "doc_id long, text string").coalesce(1)
    bytes_at_once = lambda texts: pa.array([sum(map(len, texts))] * len(texts), pa.int64())
    found = annotate(docs, "text", "seen", ("long", pa.int64()), bytes_at_once, ["doc_id"], piece_bytes=1000).collect()
    assert [row.seen for row in found] == [1000] * 12 + [1000, 2500]
