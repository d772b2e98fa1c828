"""Reject poor documents by a cascade of rules, with Spark functions only.

A document is rejected by the first rule that it breaks, so later rules cost nothing for it.
The cascade measures on a sample how long each rule takes and how many rows it rejects, and
puts the rules with the most rejections per second first. The order never changes a verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.frames import evaluate_once, free_name, materialize

#: Rows, about, that costs and rejections are measured on.
SAMPLE_ROWS = 500

SPACE = r"[\x20\x09-\x0D]+"


def text_statistics(docs: DataFrame, *, text: str = "text", into: str = "stats") -> DataFrame:
    """Add a struct with counts over whole texts; null counts as a text without words.

    `n_words`; `word_chars`, code points in words; `n_symbols`, characters of `#*$%&|<>`;
    `n_dup_lines`, lines with a word that equal an earlier line; `n_repeat_words`, words
    inside runs of three words that the text has more than once.
    """
    body, words, runs, places = (free_name(docs, name) for name in ("body", "words", "runs", "places"))
    t, w, r, p = (F.col(name) for name in (body, words, runs, places))
    docs = evaluate_once(docs, **{body: F.coalesce(F.col(f"`{text}`"), F.lit(""))})
    docs = evaluate_once(docs, **{words: F.filter(F.split(t, SPACE), lambda word: word != "")})
    # Sorted by hash, equal runs lie side by side.
    each = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
        F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at")))
    docs = evaluate_once(docs, **{runs: F.when(F.size(w) >= 3, F.sort_array(each)).otherwise(
        F.array().cast("array<struct<hash: bigint, at: int>>"))})
    repeated = F.filter(r, lambda x, i: F.coalesce(F.get(r, i + 1)["hash"] == x["hash"], F.lit(False))
                        | F.coalesce(F.when(i > 0, F.get(r, i - 1)["hash"]) == x["hash"], F.lit(False)))
    docs = evaluate_once(docs, **{places: F.sort_array(F.transform(repeated, lambda x: x["at"]))})
    covered = F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3))))
    lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    lines = F.transform(F.array(lines), lambda all_lines: F.size(all_lines) - F.size(F.array_distinct(all_lines)))[0]
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda n, size: n + size)
    stats = F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                     (F.length(t) - F.length(F.regexp_replace(t, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
                     lines.cast("long").alias("n_dup_lines"), total.alias("n_repeat_words"))
    return evaluate_once(docs, **{into: stats}).drop(body, words, runs, places)


def default_rules(text: Column, stats: Column) -> dict[str, Column]:
    """Conditions that reject a document."""
    return {
        "short": stats["n_words"] < 50,
        "repetitive": 100 * stats["n_repeat_words"] > 50 * stats["n_words"],
        "symbols": 10 * stats["n_symbols"] > 3 * stats["n_words"],
        "repeated_lines": 2 * stats["n_dup_lines"] > F.size(F.split(text, "\n")),
        "shouting": 2 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > stats["word_chars"],
        "doubled_marks": 5 * F.size(F.regexp_extract_all(text, F.lit(r"([!?#*$%&])\1"), F.lit(0))) > stats["n_words"],
    }


def order_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Names of the rules, those first that reject the most rows of a stored sample per second."""
    gains = {}
    for name, rule in rules.items():
        started = time.perf_counter()
        rejected = sample.agg(F.sum(rule.cast("long"))).first()[0] or 0
        gains[name] = rejected / (time.perf_counter() - started)
    return sorted(rules, key=lambda name: -gains[name])


def first_broken(rules: dict[str, Column], order: list[str]) -> Column:
    """The first rule in order that rejects a row, or null; later rules are then not evaluated."""
    chain = F
    for name in order:
        chain = chain.when(rules[name], F.lit(name))
    return chain.otherwise(F.lit(None).cast("string"))


def judge_documents(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add `stats`, `broken_rule` (null: none) and `kept`; input columns with these names are replaced.

    Which of several broken rules is named depends on measured times; `kept` doesn't.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rules = default_rules(body, F.col("stats"))
    share = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    sample = docs.select(F.col(f"`{text}`")).sample(share, seed=1)
    order = order_rules(materialize(text_statistics(sample, text=text), "rule-sample"), rules)
    return (text_statistics(docs, text=text).withColumn("broken_rule", first_broken(rules, order))
            .withColumn("kept", F.col("broken_rule").isNull()))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the rules keep it."""
    docs = judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    stats = F.col("stats")
    failed = (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])
    return docs.select("doc_id", "stats.*", failed.alias("base_failed"), "kept")
