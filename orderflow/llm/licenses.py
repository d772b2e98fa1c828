"""Find licence notices in texts, with Spark functions only.

Short fixed phrases are located exactly. Longer notices are found by an exact set-similarity
join of stretches of words with templates, so line breaks don't matter: a template's words are
ordered from rare to frequent, only stretches around a word of the template's prefix are looked
at, and the shared words of those are then counted.
"""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.frames import evaluate_once, free_name


class Template(NamedTuple):
    """Opening words of a licence notice. `name` is a pattern of words that the notice must have side by side."""

    label: str
    text: str
    name: str = ""


#: Phrases that are reported wherever their words stand side by side, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Conditions that make another licence of a phrase's licence when they follow it.
CONDITIONS = {"cc by": ("nc", "nd", "sa")}
#: Common licence notices. The names tell apart notices that differ in a word or two.
TEMPLATES = (
    Template("apache", "licensed under the apache license version 2 0", "apache"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
                    "that the following conditions are met"),
    *(Template(f"cc-by-{terms.replace(' ', '-')}", f"licensed under cc by {terms} 4 0", f"by {terms} [0-9]+")
      for terms in ("nc", "nc nd", "nc sa", "nd", "sa")),
    Template("gpl", "this work is licensed under the gnu general public license version 3", "general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files to deal in the software without restriction"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla"),
)
#: Share of a template's distinct words that a stretch must have.
CONTAINMENT = 0.8
#: Length of a stretch in lengths of the template, which leaves room for words in between.
STRETCH = 2

#: What separates words: all ASCII characters but digits and letters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class IndexedTemplate(NamedTuple):
    """A template's distinct words from rare to frequent, its prefix of them, and the fewest shared words of a match."""

    template: Template
    words: list[str]
    prefix: list[str]
    least: int


def spaced_words(text: Column) -> Column:
    """The lower-case words of a text, each between single spaces; one space if there are none."""
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), GAP, " ")


def count_spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def template_index(docs: DataFrame, text: str, templates: tuple[Template, ...]) -> list[IndexedTemplate]:
    """Prepare templates for the search.

    Words are ordered by how many documents have them, counted for the templates' words only.
    """
    words = sorted({word for template in templates for word in template.text.split()})
    found = evaluate_once(docs.select(F.col(f"`{text}`").alias("text")), t=spaced_words(F.col("text")))
    counts = found.agg(*(F.sum(F.col("t").contains(f" {word} ").cast("long")).alias(f"w{i}")
                         for i, word in enumerate(words))).first()
    documents = {word: counts[i] or 0 for i, word in enumerate(words)}
    index = []
    for template in templates:
        tokens = sorted(set(template.text.split()), key=lambda word: (documents[word], word))
        least = ceil(CONTAINMENT * len(tokens) - 1e-9)
        index.append(IndexedTemplate(template, tokens, tokens[:len(tokens) - least + 1], least))
    return index


def find_licenses(docs: DataFrame, *, text: str = "text", templates: tuple[Template, ...] = TEMPLATES,
                  into: str = "licenses") -> DataFrame:
    """Add a struct column with the licence notices of each text.

    Fields: `n_words`; `phrases`, for each phrase found its `label`, number of places `n`, the
    word numbers of its `first` and `last` place and the `licenses` named there, conditions
    included; `notices`, for each place that matches a template, the `label` and the
    `containment`, the share of the template's words found there. Null counts as empty, and an
    empty text has nothing. Repeated notices are all listed.
    """
    body, words = (free_name(docs, name) for name in ("body", "words"))
    t = F.col(body)
    index = template_index(docs, text, templates)
    docs = evaluate_once(docs, **{body: spaced_words(F.coalesce(F.col(f"`{text}`"), F.lit("")))})
    docs = evaluate_once(docs, **{words: F.when(_has_any(t, {word for entry in index for word in entry.prefix}),
                                                F.split(F.trim(t), " "))})
    total = count_spaces(t) - 1
    phrases = F.filter(F.array(*(_places(t, total, phrase, label) for phrase, label in PHRASES.items())),
                       lambda found: found.isNotNull())
    none = F.array().cast("array<struct<label: string, containment: double>>")
    notices = F.when(F.col(words).isNotNull(), F.flatten(F.array(*(
        F.when(_has_any(t, entry.prefix), _notices(F.col(words), entry)).otherwise(none) for entry in index)))).otherwise(none)
    docs = evaluate_once(docs, **{into: F.struct(total.alias("n_words"), phrases.alias("phrases"), notices.alias("notices"))})
    return docs.drop(body, words)


def _has_any(text: Column, words: set[str] | list[str]) -> Column:
    found = F.lit(False)
    for word in sorted(words):
        found = found | text.contains(f" {word} ")
    return found


def _places(text: Column, total: Column, phrase: str, label: str) -> Column:
    """Where a phrase stands, from the words before its first and after its last place; null if nowhere."""
    conditions = "|".join(CONDITIONS.get(phrase, ()))
    named = F.regexp_extract_all(text, F.lit(f" {phrase}((?: (?:{conditions})(?= ))*)(?= )"), F.lit(1)) if conditions \
        else F.array(F.lit(""))
    return F.when(text.contains(f" {phrase} "), F.transform(F.array(F.split(text, f" {phrase}(?= )", -1)), lambda parts: F.struct(
        F.lit(label).alias("label"), (F.size(parts) - 1).cast("long").alias("n"),
        count_spaces(parts[0]).alias("first"),
        (total - count_spaces(F.element_at(parts, -1)) + 1 - len(phrase.split())).alias("last"),
        F.array_distinct(F.transform(named, lambda terms: F.concat(F.lit(label), F.replace(terms, F.lit(" "), F.lit("-")))))
        .alias("licenses")))[0])


def _notices(words: Column, entry: IndexedTemplate) -> Column:
    """Places where a stretch of words matches a template, found from the words of its prefix."""
    template, tokens, prefix, least = entry
    length = len(template.text.split())
    width = STRETCH * length
    literal = lambda values: F.array(*map(F.lit, values))
    shared = lambda stretch: F.size(F.array_intersect(stretch, literal(tokens)))
    first = lambda at: F.greatest(at - width + 1, F.lit(1))
    near = F.filter(F.sequence(F.lit(1), F.size(words)), lambda at: F.element_at(words, at).isin(prefix))
    near = F.filter(near, lambda at: shared(F.slice(words, first(at), at - first(at) + width)) >= least)
    starts = F.array_sort(F.array_distinct(F.flatten(F.transform(near, lambda at: F.sequence(first(at), at)))))
    # A first word that isn't in the template or soon comes again adds nothing to a stretch.
    starts = F.filter(starts, lambda at: F.element_at(words, at).isin(tokens)
                      & ~F.array_contains(F.slice(words, at + 1, length - 1), F.element_at(words, at)))
    stretches = F.transform(starts, lambda at: F.struct(at.alias("at"), F.slice(words, at, width).alias("words")))
    if template.name:
        stretches = F.filter(stretches, lambda s: F.array_join(s["words"], " ").rlike(f"(?:^| )(?:{template.name})(?: |$)"))
    matches = F.filter(F.transform(stretches, lambda s: F.struct(s["at"].alias("at"), shared(s["words"]).alias("shared"))),
                       lambda match: match["shared"] >= least)
    # Stretches that begin less than a template's length apart show the same notice.
    places = F.aggregate(matches, F.array().cast("array<struct<at: int, shared: int>>"), lambda places, match: F.when(
        (F.size(places) > 0) & (match["at"] - F.element_at(places, -1)["at"] < length),
        F.concat(F.slice(places, 1, F.size(places) - 1), F.array(F.struct(
            F.element_at(places, -1)["at"].alias("at"),
            F.greatest(F.element_at(places, -1)["shared"], match["shared"]).alias("shared")))))
        .otherwise(F.concat(places, F.array(match))))
    return F.transform(places, lambda place: F.struct(
        F.lit(template.label).alias("label"), (place["shared"] / F.lit(float(len(tokens)))).alias("containment")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, with a score of the best match. `labels` includes `base_labels`."""
    docs = find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    found = F.col("licenses")
    names = lambda lists: F.array_join(F.array_sort(F.array_distinct(lists)), ",")
    base, exact = found["phrases"]["label"], F.flatten(found["phrases"]["licenses"])
    best = F.greatest(F.coalesce(F.array_max(found["notices"]["containment"]), F.lit(0.0)),
                      F.when(F.size(base) > 0, 1.0).otherwise(0.0))
    return docs.select(
        "doc_id", found["n_words"].alias("n_words"),
        F.aggregate(found["phrases"]["n"], F.lit(0).cast("long"), lambda a, b: a + b).alias("n_base"),
        F.array_min(found["phrases"]["first"]).alias("first_word"), F.array_max(found["phrases"]["last"]).alias("last_word"),
        names(base).alias("base_labels"), names(F.concat(base, exact, found["notices"]["label"])).alias("labels"), best.alias("score"))
