"""Run-length grammars of sequences, built by recompression, and how far two places agree.

The grammar is built in levels. One kind of level replaces each run of equal symbols by one
symbol, the other replaces pairs: every symbol is left or right, and a left one directly before a
right one becomes one symbol with it. Both rules look at neighbours only, so equal stretches are
replaced alike apart from their ends, and equal symbols of a level always stand for equal stretches.

To see how far two places agree, a query climbs while both places are borders of the next level,
steps over equal symbols, and goes down again at the first difference. It takes a few steps per
level. All queries are answered together with array operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)


class Level(NamedTuple):
    """One level: its symbols, and how its borders relate to the next level's.

    Border i lies before symbol i. `above` gives a border's number in the next level (-1: inside
    one of its symbols), `below` the number in this level of each border of the next. `ahead` and
    `behind` count the equal symbols after and before each border; pair levels have none.
    """

    symbols: np.ndarray
    above: np.ndarray
    below: np.ndarray
    ahead: np.ndarray | None
    behind: np.ndarray | None


def _named(keys: np.ndarray, first: int) -> tuple[np.ndarray, int]:
    """Number equal keys alike, from `first`; also the next free number."""
    distinct, names = np.unique(keys, return_inverse=True)
    return names + first, first + len(distinct)


def _next_level(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`above` and `below` of a level whose symbols at `starts` begin a symbol of the next."""
    below = np.append(starts, len(symbols))
    above = np.full(len(symbols) + 1, -1, dtype=np.int64)
    above[below] = np.arange(len(below))
    return above, below


def _pairs(symbols: np.ndarray, turn: int) -> np.ndarray:
    """Where a left symbol stands directly before a right one. A symbol's side depends on itself and the turn."""
    sides = (symbols.astype(np.uint64) + np.uint64(turn << 40)) * _STEP
    sides = (sides ^ (sides >> np.uint64(29))) * _STEP
    left = (sides >> np.uint64(63)).astype(bool)
    one, other = np.flatnonzero(left[:-1] & ~left[1:]), np.flatnonzero(~left[:-1] & left[1:])
    return one if len(one) >= len(other) else other


def build_grammar(symbols: np.ndarray) -> list[Level]:
    """The levels of a sequence of whole numbers from 0, up to one of few symbols."""
    symbols = symbols.astype(np.int64)
    levels, free, turn = [], int(symbols.max(initial=0)) + 1, 0
    while True:
        starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        size = np.diff(np.append(starts, len(symbols)))
        above, below = _next_level(symbols, starts)
        run = np.repeat(np.arange(len(starts)), size)
        ahead = np.append(below[run + 1] - np.arange(len(symbols)), 0)
        behind = np.append(0, np.arange(len(symbols)) - starts[run] + 1)
        levels.append(Level(symbols, above, below, ahead, behind))
        symbols, long = symbols[starts], size > 1
        if long.any():
            symbols = symbols.copy()
            symbols[long], free = _named(symbols[long] * (int(size.max()) + 1) + size[long], free)

        if len(symbols) < 64:
            levels.append(Level(symbols, *_next_level(symbols, np.arange(len(symbols))), None, None))
            return levels
        at = starts[:0]
        while len(at) * 8 < len(symbols) - 1:  # half of all neighbours are on different sides, so few turns are needed
            turn += 1
            at = _pairs(symbols, turn)
        starts = np.delete(np.arange(len(symbols)), at + 1)
        above, below = _next_level(symbols, starts)
        levels.append(Level(symbols, above, below, None, None))
        names, free = _named(symbols[at] * free + symbols[at + 1], free)
        symbols = symbols.copy()
        symbols[at] = names
        symbols = symbols[starts]


def common_extent(levels: list[Level], a: np.ndarray, b: np.ndarray, forward: bool = True) -> np.ndarray:
    """How many symbols agree after (or before) the borders `a` and `b` of the sequence.

    The last symbol, and backwards the first, must differ from all others.
    """
    step, side = (1, 0) if forward else (-1, -1)
    places = np.stack([a, b]).astype(np.int64)

    def over_equal(level: Level, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Step over one symbol, or run of symbols, where both sides have the same."""
        same = level.symbols[at[0] + side] == level.symbols[at[1] + side]
        if level.ahead is None:
            return at + step * same, same
        runs = (level.ahead if forward else level.behind)[at]
        return at + step * np.where(same, runs.min(axis=0), 0), same & (runs[0] == runs[1])

    # Up: queries that differ wait at their level until the way down gets there.
    live, at, waiting = np.arange(places.shape[1]), places, []
    for level in levels[:-1]:
        after, same = over_equal(level, at)
        inside = (level.above[at] < 0).any(axis=0)
        at = np.where(inside | ~same, after, at)
        waiting.append((live[~same], at[:, ~same]))
        live, at = live[same], level.above[at[:, same]]
    top, moving = levels[-1], np.arange(len(live))
    while len(moving):
        at[:, moving], same = over_equal(top, at[:, moving])
        moving = moving[same]
    # Down: below a difference, at most one more symbol or run agrees per level.
    for level, (stopped, where) in zip(reversed(levels[:-1]), reversed(waiting)):
        at = over_equal(level, level.below[at])[0] if len(live) else at
        live, at = np.concatenate([live, stopped]), np.concatenate([at, where], axis=1)
    extent = np.empty(len(a), dtype=np.int64)
    extent[live] = np.abs(at[0] - places[0, live])
    return extent
