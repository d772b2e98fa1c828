"""Score documents with a model that learns from overlapping heuristics instead of labels.

Simple labellers look at every document and vote good, bad or nothing. Expectation
maximisation over the counts of all vote patterns estimates how often each labeller is right,
and gives each pattern a probability. These probabilities are the targets of a linear scorer
over hashed features, which then judges all documents. Poor text and abusive text are two
targets with labellers of their own. Known cases of abuse can take the place of its labellers'
guesses in training.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.frames import annotate, free_name
from orderflow.llm.words import Words, find_words, mix, ngram_hashes, stem_hashes, text_bounds

#: Documents that the linear scorer is trained on, chosen by a hash of the text, and labelled ones that it also may use.
TRAINING_ROWS = 8192
#: Text bytes judged at once. Their words and features take many times as much memory.
JUDGED_BYTES = 1 << 20
#: The scorer hashes all features into 2^18 weights.
SLOT_BITS = 18
#: Words are features by their first bytes, which inflected forms share.
STEM_BYTES = 6
#: Insults, in groups that vote separately.
INSULTS = (("idiot", "moron", "stupid", "clown"), ("loser", "pathetic", "worthless"), ("scum", "trash", "disgusting"))

BAD, GOOD, NO_VOTE = 0, 1, 2
#: Quality labellers: the shares of words below which a text looks good, and above which it looks bad.
LIMITS = {"symbols": (0.02, 0.2), "shouting": (0.1, 0.5), "stutter": (0.05, 0.2), "loops": (0.1, 0.5),
          "doubled_marks": (0.02, 0.3), "loose_marks": (0.02, 0.2)}

_LOWER, _UPPER, _DIGIT, _SYMBOL, _MARK, _BEYOND_ASCII = 1, 2, 4, 8, 16, 32
_CLASS = np.full(256, _MARK, dtype=np.uint8)
for _chars, _kind in ((b"abcdefghijklmnopqrstuvwxyz", _LOWER), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", _UPPER),
                      (b"0123456789", _DIGIT), (b"#*$%&|<>", _SYMBOL), (bytes(range(128, 256)), _BEYOND_ASCII)):
    _CLASS[list(_chars)] = _kind
_PLAIN_WORD = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_STUTTER, _LOOP = np.uint64(1), np.uint64(2)  # features beside the hashed shapes and words


class Signals(NamedTuple):
    """What labellers and scorer see of some texts."""

    words: Words
    shape: np.ndarray
    stutter: np.ndarray
    loop: np.ndarray
    plain: Words


def signals_of(texts: list[bytes]) -> Signals:
    """Word shapes, repeats and case-folded words of whole texts."""
    words = find_words(texts)
    codes = np.frombuffer(words.data + b"\n", dtype=np.uint8)
    ranges = np.stack([words.start, words.end], axis=1).ravel()
    shape = np.bitwise_or.reduceat(_CLASS[codes], ranges)[::2] if len(ranges) else np.zeros(0, dtype=np.uint8)
    last, before = codes[words.end - 1], codes[np.maximum(words.end - 2, 0)]
    doubled = (last == before) & (words.end - words.start > 1) & ((_CLASS[last] & (_SYMBOL | _MARK)) > 0)
    shape = shape | np.where(doubled, 64, 0).astype(np.uint8)
    same = np.zeros(len(shape), dtype=bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    return Signals(words, shape, same, _repeated_runs(words, 3), find_words(texts, _PLAIN_WORD, fold_case=True))


def _repeated_runs(words: Words, n: int) -> np.ndarray:
    """Which words start a run of n words that the same text has had before."""
    runs = mix(ngram_hashes(words.hash, n) + words.text[:max(0, len(words.text) - n + 1)].astype(np.uint64))
    repeated = np.ones(len(runs), dtype=bool)
    repeated[np.unique(runs, return_index=True)[1]] = False
    repeated &= words.text[:len(runs)] == words.text[len(words.text) - len(runs):]  # runs end with their text
    return np.append(repeated, np.zeros(len(words.text) - len(runs), dtype=bool))


def votes_of(seen: Signals, size: int) -> np.ndarray:
    """One row of votes for each of `size` texts: the quality labellers, then the groups of insults."""
    count = np.bincount(seen.words.text, minlength=size)
    share = lambda flags: np.bincount(seen.words.text, weights=flags, minlength=size) / np.maximum(count, 1)
    shares = {"symbols": share(seen.shape & _SYMBOL > 0),
              "shouting": share((seen.shape & (_UPPER | _LOWER) == _UPPER) & (seen.words.end - seen.words.start > 2)),
              "stutter": share(seen.stutter), "loops": share(seen.loop), "doubled_marks": share(seen.shape & 64 > 0),
              "loose_marks": share(seen.shape & (_LOWER | _UPPER | _DIGIT | _BEYOND_ASCII) == 0)}
    votes = [np.select([count == 0, shares[name] > high, shares[name] < low], [NO_VOTE, BAD, GOOD], NO_VOTE)
             for name, (low, high) in LIMITS.items()]
    for group in INSULTS:
        known = find_words([" ".join(group).encode()], _PLAIN_WORD).hash
        found = np.bincount(seen.plain.text, weights=np.isin(seen.plain.hash, known), minlength=size)
        votes.append(np.where(found > 0, BAD, GOOD))
    return np.stack(votes, axis=1)


def first_guess(votes: np.ndarray) -> np.ndarray:
    """Probability that a text is good if a bad vote weighs as much as five good ones, since each labeller knows one fault only."""
    good, bad = (votes == GOOD).sum(axis=1), (votes == BAD).sum(axis=1)
    return (good + 0.5) / (good + 5 * bad + 1)


def estimate_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a text with each vote pattern is good, by expectation maximisation.

    Each labeller has a distribution over its votes for good texts and one for bad texts.
    """
    posterior = first_guess(votes)
    outcome = np.stack([votes == v for v in (BAD, GOOD, NO_VOTE)], axis=2).astype(float)
    prior_votes = np.array([[0.8, 0.1, 0.1], [0.1, 0.8, 0.1]])  # a bad and a good text, for one labeller
    for _ in range(rounds):
        scores = []
        for kind, weight in enumerate((counts * (1 - posterior), counts * posterior)):
            shown = np.einsum("p,plv->lv", weight, outcome) + prior_votes[kind]
            chance = shown / shown.sum(axis=1, keepdims=True)
            scores.append(np.log(weight.sum() + 1) + np.einsum("plv,lv->p", outcome, np.log(chance)))
        posterior = 1 / (1 + np.exp(np.clip(scores[0] - scores[1], -50, 50)))
    return posterior


def features_of(seen: Signals, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of `size` texts as (text, slot, value); a pair that occurs again adds to its value.

    Each word counts with its stem, its shape and whether it repeats, all in shares of the
    text's words. Stems count in percent, since a few words make a text abusive.
    """
    count = np.maximum(np.bincount(seen.words.text, minlength=size), 1)
    stems = np.maximum(np.bincount(seen.plain.text, minlength=size), 1)
    shape = mix(seen.shape.astype(np.uint64) + np.uint64(1 << 32))
    keys = [(seen.words.text, shape, 1 / count), (seen.words.text[seen.stutter], np.full(seen.stutter.sum(), _STUTTER), 1 / count),
            (seen.words.text[seen.loop], np.full(seen.loop.sum(), _LOOP), 1 / count),
            (seen.plain.text, stem_hashes(seen.plain, STEM_BYTES), 100 / stems)]
    return (np.concatenate([text for text, _, _ in keys]),
            np.concatenate([mix(feature) >> np.uint64(64 - SLOT_BITS) for _, feature, _ in keys]).astype(np.int64),
            np.concatenate([value[text] for text, _, value in keys]))


class Scorer(NamedTuple):
    """Linear model over hashed features, one column of weights per target, and what each vote pattern says.

    Faults that are too rare for the linear model to learn still count through the votes.
    """

    weights: np.ndarray
    bias: np.ndarray
    by_pattern: dict[tuple[int, ...], np.ndarray]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probabilities of being good, one column per target: the lower one of linear model and votes."""
        seen = signals_of(texts)
        text, slot, value = features_of(seen, len(texts))
        sums = [np.bincount(text, weights=value * column[slot], minlength=len(texts)) for column in self.weights.T]
        learned = _chance(np.stack(sums, axis=1) + self.bias)
        nothing = np.zeros(learned.shape[1])  # empty texts are not among the patterns
        voted = [self.by_pattern.get(tuple(votes), nothing) for votes in votes_of(seen, len(texts)).tolist()]
        return np.minimum(learned, np.reshape(voted, learned.shape))


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def train_weights(rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, steps: int = 150) -> tuple[np.ndarray, float]:
    """Fit a logistic regression to soft targets with Adam; returns a weight for each slot and the bias.

    `rows` holds slots and values of each text, at least one. Features are scaled by how much
    more common they are in one class (log ratio), so rare telling words outweigh common
    ones. Both classes count the same in total.
    """
    slots, at = np.unique(np.concatenate([slot for slot, _ in rows]), return_inverse=True)
    value = np.concatenate([v for _, v in rows]).astype(np.float64)
    sizes = np.array([len(slot) for slot, _ in rows])
    first_of, row_of = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(rows)), sizes)
    share = np.clip(target.mean(), 1e-3, 1 - 1e-3)
    total = lambda kind: np.bincount(at, weights=np.minimum(value, 1) * kind[row_of], minlength=len(slots))
    ratio = np.log((total(target) + share) / share) - np.log((total(1 - target) + 1 - share) / (1 - share))
    value *= ratio[at]
    balance = 0.5 * (target / share + (1 - target) / (1 - share))
    weights = np.append(np.full(len(slots), 0.1), 0.0)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        off = balance * (_chance(np.add.reduceat(value * weights[at], first_of) + weights[-1]) - target)
        slope = np.append(np.bincount(at, weights=value * off[row_of], minlength=len(slots)), off.sum()) / len(rows) + 1e-4 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        pace = 0.1 * (1 - (step - 1) / steps)
        weights -= pace * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    result = np.zeros(1 << SLOT_BITS)
    result[slots] = ratio * weights[:-1]
    return result, weights[-1]


def _described(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Votes and features of every distinct text, with the kept columns of one of its rows."""
    kind = pa.struct([("votes", pa.list_(pa.int64())), ("slots", pa.binary()), ("values", pa.binary())])

    def describe(texts: list[bytes]) -> pa.Array:
        seen = signals_of(texts)
        text, slot, value = features_of(seen, len(texts))
        pair, at = np.unique((text << SLOT_BITS) + slot, return_inverse=True)
        bounds = text_bounds(pair >> SLOT_BITS, len(texts))
        slots, values = (pair & ((1 << SLOT_BITS) - 1)).astype(np.int32), np.bincount(at, weights=value).astype(np.float32)
        return pa.array([{"votes": v, "slots": slots[a:b].tobytes(), "values": values[a:b].tobytes()}
                         for v, a, b in zip(votes_of(seen, len(texts)).tolist(), bounds, bounds[1:])], type=kind)

    rows = annotate(docs.withColumn("key", F.xxhash64("text")), "text", "row",
                    ("struct<votes: array<bigint>, slots: binary, values: binary>", kind), describe,
                    keep=["key", *keep], piece_bytes=JUDGED_BYTES)
    return rows.where(F.length("row.slots") > 0).dropDuplicates(["key"]).select(*keep, "row.*")


def _features(rows: list) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(np.frombuffer(r["slots"], np.int32), np.frombuffer(r["values"], np.float32)) for r in rows]


def fit_quality_model(docs: DataFrame, *, text: str = "text", training_rows: int = TRAINING_ROWS,
                      labelled: DataFrame | None = None) -> Scorer | None:
    """Learn from all documents' votes and about `training_rows` documents' features.

    `labelled` holds known cases as `text` and `toxic` (0 or 1), of which at most
    `training_rows` are used. If it has both kinds, civility is learned from it, so abuse in
    words or languages that no labeller knows is found too. Returns None for a table
    without any text.
    """
    source = docs.select(F.col(f"`{text}`").alias("text")).where(F.length("text") > 0)
    voted = annotate(source, "text", "votes", ("array<bigint>", pa.list_(pa.int64())),
                     lambda texts: pa.array(votes_of(signals_of(texts), len(texts)).tolist(), pa.list_(pa.int64())), keep=[],
                     piece_bytes=JUDGED_BYTES)
    patterns = voted.groupBy("votes").count().collect()  # at most 3^6 * 2^3 patterns
    if not patterns:
        return None
    votes = np.array([row["votes"] for row in patterns])
    counts = np.array([row["count"] for row in patterns], dtype=float)
    split = len(LIMITS)
    labels = np.stack([estimate_labels(v, counts) for v in (votes[:, :split], votes[:, split:])], axis=1)
    # Where insults are rare, the estimate may take votes against them for noise.
    insults = votes[:, split:]
    labels[:, 1] = np.where((insults == BAD).any(axis=1), np.minimum(labels[:, 1], first_guess(insults)), labels[:, 1])
    by_pattern = {tuple(v): label for v, label in zip(votes.tolist(), labels)}

    share = min(1.0, training_rows / counts.sum())
    sample = source.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.lit(round(share * (1 << 30))))
    rows = _described(sample, []).limit(2 * training_rows).collect()
    if not rows:
        return None
    features, targets = _features(rows), np.array([by_pattern[tuple(r["votes"])] for r in rows])
    models = [train_weights(features, targets[:, 0])]
    known = [] if labelled is None else _described(
        labelled.select("text", "toxic").where("length(text) > 0 and toxic in (0, 1)"), ["toxic"]).limit(training_rows).collect()
    if len({r["toxic"] for r in known}) == 2:
        models.append(train_weights(_features(known), np.array([1.0 - r["toxic"] for r in known])))
    else:
        models.append(train_weights(features, targets[:, 1]))
    return Scorer(np.stack([w for w, _ in models], axis=1), np.array([bias for _, bias in models]), by_pattern)


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """`text` and `toxic` of the documents behind up to `rows` labels, chosen by a hash of `doc_id`."""
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score_quality(docs: DataFrame, *, text: str = "text", training_rows: int = TRAINING_ROWS, into: str = "quality",
                  keep: list[str] | None = None, labelled: DataFrame | None = None) -> DataFrame:
    """Add a struct column: `score` and `civility` from 0 to 1, and `accepted` if both are 0.5 or more.

    Null texts and texts without words score 0 and are rejected. Equal texts score alike. The
    model is trained on the given documents, so a table too small to show contrasts follows
    the first assumptions about the labellers. `labelled` may add known cases of abuse, see
    `fit_quality_model`.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        fit_quality_model(docs, text=text, training_rows=training_rows, labelled=labelled))
    kind = pa.struct([("score", pa.float64()), ("civility", pa.float64()), ("accepted", pa.bool_())])

    def judge(texts: list[bytes]) -> pa.Array:
        scores = np.zeros((len(texts), 2)) if model.value is None else model.value.score(texts)
        scores[[not t.split() for t in texts]] = 0
        return pa.array([{"score": q, "civility": c, "accepted": min(q, c) >= 0.5} for q, c in scores.tolist()], type=kind)

    return annotate(docs, text, into, ("struct<score: double, civility: double, accepted: boolean>", kind), judge, keep,
                    piece_bytes=JUDGED_BYTES)


def keep_good_documents(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The documents that the quality model accepts, with their columns as they are."""
    verdict = free_name(docs, "quality")
    return score_quality(docs, into=verdict, labelled=labelled).where(F.col(verdict)["accepted"]).drop(verdict)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and civility of every document, and whether a training corpus should keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labelled = labelled_texts(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, keep=["doc_id"], labelled=labelled).select("doc_id", "quality.*")
