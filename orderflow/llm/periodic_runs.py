"""Find stretches of text that repeat with a fixed period, such as looped phrases, and collapse them.

A run is a maximal stretch of words in which words one period apart are equal. It is kept from a
least number of repetitions. The positions where a run of period q can be missed by none are a grid
of about 3q words, so all periods together need about n log n grid points. At each point where the
words one period apart are equal, two grammar queries tell exactly how far the run extends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.frames import annotate, evaluate_once
from orderflow.llm.grammars import build_grammar, common_extent
from orderflow.llm.words import find_words, text_bounds

#: A run has at least this many words and repeats its period at least this often.
LEAST_WORDS, LEAST_REPEATS = 6, 4
#: Grid points whose extent is looked up together.
QUERIES = 1 << 20

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())])
_FOUND_DDL = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _least_length(period):
    return np.maximum(LEAST_WORDS, LEAST_REPEATS * period)


def maximal_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of the runs in texts of numbered words, ordered by start, then period.

    `words` has the texts one after another, longest first, `sizes` their numbers of words.
    """
    # A symbol of its own before each text and at the end keeps runs inside texts.
    marks = np.append(0, np.cumsum(sizes))
    sequence = np.insert(words, marks, np.arange(len(marks)) + int(words.max(initial=0)) + 1)
    ends = marks + np.arange(len(marks))
    longest = int(sizes.max(initial=0))
    at, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for period in range(1, longest // LEAST_REPEATS + 1):
        least = int(_least_length(period))
        long_enough = np.searchsorted(-sizes, -least, side="right")
        end, step = int(ends[long_enough]), least - period
        hits = np.flatnonzero(sequence[:end - period:step] == sequence[period:end:step]) * step
        if len(hits):
            at.append(hits)
            periods.append(np.full(len(hits), period))
    at, periods = np.concatenate(at), np.concatenate(periods)
    found = [np.zeros((3, 0), np.int64)]
    levels = build_grammar(sequence) if len(at) else []
    for first in range(0, len(at), QUERIES):
        i, period = at[first:first + QUERIES], periods[first:first + QUERIES]
        before = common_extent(levels, i, i + period, forward=False)
        length = before + common_extent(levels, i, i + period) + period
        # A run also repeats with multiples of its smallest period.
        part = np.stack([i - before, length, period])[:, length >= _least_length(period)]
        found.append(_smallest_periods(part))
    start, length, period = _smallest_periods(np.concatenate(found, axis=1))
    order = np.lexsort((period, start))
    start = start[order]
    return start - np.searchsorted(ends, start, side="right"), length[order], period[order]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One run of each start and length, that with the smallest period."""
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    new = np.any(np.diff(runs[:2], axis=1, prepend=-1), axis=0)
    return runs[:, new]


def _collapse(texts: list[bytes]) -> pa.Array:
    """The runs of each text, and its words without repetitions."""
    words = find_words(texts)
    bounds = text_bounds(words.text, len(texts))
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    shift = np.cumsum(sizes[order]) - sizes[order]  # where each text begins, longest first
    source = np.arange(len(words.hash)) + np.repeat(bounds[order] - shift, sizes[order])
    numbers = np.unique(words.hash, return_inverse=True)[1]
    start, length, period = maximal_runs(numbers[source], sizes[order])
    gone = np.zeros(len(source) + 1, dtype=np.int64)
    np.add.at(gone, start + period, 1)
    np.add.at(gone, start + length, -1)
    gone = np.cumsum(gone) > 0
    owner = np.searchsorted(shift + sizes[order], start, side="right")
    rows = [{"runs": [], "collapsed": None} for _ in texts]
    for run, text in zip(zip((start - shift[owner]).tolist(), length.tolist(), period.tolist()), order[owner].tolist()):
        rows[text]["runs"].append(dict(zip(("start", "length", "period"), run)))
    for rank, text in enumerate(order.tolist()):
        kept = texts[text].split()
        if rows[text]["runs"]:
            kept = [word for word, drop in zip(kept, gone[shift[rank]:shift[rank] + len(kept)].tolist()) if not drop]
        rows[text]["collapsed"] = b" ".join(kept).decode()
    return pa.array(rows, type=_FOUND)


def collapse_repetitions(docs: DataFrame, *, text: str = "text", into: str = "repetition") -> DataFrame:
    """Add a struct of the text's `runs` (start, length and period in words) and its `collapsed` text.

    Words are separated by ASCII white space and compared as they are. The collapsed text has the
    words that no run repeats, joined by one space: of each run its first period stays. Null and
    empty texts have no runs and an empty collapsed text. Repeated rows are treated one by one.
    Other columns are kept; one named like `into` is replaced.
    """
    return annotate(docs, text, into, (_FOUND_DDL, _FOUND), _collapse)


def most_repetitive(runs: Column) -> Column:
    """The run with most repetitions of its period, counted exactly; the first one if several have as many."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def repetition_report(docs: DataFrame, *, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: number of runs, the most repetitive one, and hashes of all runs and of the collapsed text."""
    found = collapse_repetitions(docs.select(F.col(f"`{doc}`").alias("doc_id"), F.col(f"`{text}`").alias("text")),
                                 into="found").select("doc_id", "found.*")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    top = evaluate_once(found, top=most_repetitive(F.col("runs")))
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
