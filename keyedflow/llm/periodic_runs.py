"""Find runs of words that repeat periodically, and collapse them.

A run is a stretch of words in which the words one period apart are equal, which
repeats its period at least four times, and which no neighbouring word extends.
A period q can only occur if words q apart are equal at one of the places 0, 3q,
6q, ... of the text, so few places need a closer look.  How far the equality
extends from there is read from a grammar of the text:

* Each level of the grammar replaces blocks of one repeated symbol, or pairs of
  neighbouring symbols from two random halves of the alphabet, by new symbols.
  Equal stretches get equal symbols, whatever surrounds them.
* Two places are compared by climbing the levels while their symbols agree, and
  descending to the first word that differs: a few steps per level.

All texts of a batch share one grammar, and all places of a batch are compared at
once.  Symbols are 64-bit hashes.  A null text is empty and has no run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

REPEATS = 4
SHORTEST = 6
# Words whose grammar is built at once, and places looked at together.
BATCH_WORDS, BATCH_PLACES = 1 << 18, 1 << 21
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"

# The symbol between two texts, which is never replaced.
_GAP = np.uint64(0)
_A, _B, _C = (np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _A
    return x ^ (x >> np.uint64(29))


class Level(NamedTuple):
    """One level of the grammar, and how its symbols form those of the next."""

    symbols: np.ndarray
    above: np.ndarray
    """The symbol of the next level that each symbol belongs to."""
    first: np.ndarray
    """The first symbol of each symbol of the next level, and the end."""
    blocks: bool
    """Whether this level replaces blocks, not pairs."""


def _joined(symbols: np.ndarray, starts: np.ndarray, blocks: bool) -> tuple[Level, np.ndarray]:
    """Replace the groups that begin at ``starts`` by one symbol each."""
    first = np.append(np.flatnonzero(starts), len(symbols)).astype(np.int32)
    size = np.diff(first)
    new = symbols[first[:-1]]
    many = np.flatnonzero(size > 1)
    if blocks:
        new[many] = _mixed(new[many] * _B + size[many].astype(np.uint64))
    else:
        new[many] = _mixed(_mixed(new[many]) * _C + symbols[first[many] + 1])
    return Level(symbols, np.cumsum(starts, dtype=np.int32) - np.int32(1), first, blocks), new


def grammar(symbols: np.ndarray) -> list[Level]:
    """The levels of a sequence that begins and ends with a gap."""
    levels: list[Level] = []
    turn = 0
    while True:
        real = symbols != _GAP
        follows = np.zeros(len(symbols), dtype=bool)
        follows[1:] = real[1:] & real[:-1]
        if not follows.any():
            return [*levels, Level(symbols, np.empty(0, np.int32), np.empty(0, np.int32), False)]
        same = follows.copy()
        same[1:] &= symbols[1:] == symbols[:-1]
        if same.any():
            level, symbols = _joined(symbols, ~same, True)
            levels.append(level)
            continue
        turn += 1
        right = (_mixed(symbols ^ np.uint64(turn)) & np.uint64(1)).astype(bool)
        follows[1:] &= right[1:] & ~right[:-1]
        if follows.any():
            level, symbols = _joined(symbols, ~follows, False)
            levels.append(level)


def common_length(levels: list[Level], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many symbols from places ``x`` on equal those from ``y`` on (x < y, in one text)."""
    begin = x
    x, y = x.copy(), y.copy()
    # The level at which a pair of places first differs; at the last one all do.
    stop = np.full(len(x), len(levels) - 1)
    climbing = np.arange(len(x))
    for depth, level in enumerate(levels[:-1]):
        equal = level.symbols[x[climbing]] == level.symbols[y[climbing]]
        stop[climbing[~equal]] = depth
        climbing = climbing[equal]
        a, b = x[climbing], y[climbing]
        group_a, group_b = level.above[a], level.above[b]
        # Places inside a group first match what is left of it.
        left_a, left_b = level.first[group_a + 1] - a, level.first[group_b + 1] - b
        inside = (level.first[group_a] != a) | (level.first[group_b] != b)
        step = np.where(inside, np.minimum(left_a, left_b), 0)
        ended = inside & (left_a != left_b)
        a, b = a + step, b + step
        stop[climbing[ended]] = depth
        x[climbing] = np.where(ended, a, level.above[a])
        y[climbing] = np.where(ended, b, level.above[b])
        climbing = climbing[~ended]
    for depth in reversed(range(len(levels) - 1)):
        level = levels[depth]
        down = np.flatnonzero(stop > depth)
        group_a, group_b = x[down], y[down]
        a, b = level.first[group_a], level.first[group_b]
        step = (level.symbols[a] == level.symbols[b]).astype(np.int32)
        if level.blocks:
            step *= np.minimum(level.first[group_a + 1] - a, level.first[group_b + 1] - b)
        x[down], y[down] = a + step, b + step
    return x - begin


def _places(symbols: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods, in parts of bounded size, where a run may lie."""
    most = sizes // REPEATS
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    spacing = (REPEATS - 1) * period
    count = -(-(sizes[text] - period) // spacing)
    part = np.cumsum(count) // BATCH_PLACES
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    for a, b in zip(cuts, cuts[1:], strict=False):
        n = count[a:b]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = np.repeat(begins[text[a:b]], n) + nth * np.repeat(spacing[a:b], n)
        apart = np.repeat(period[a:b], n)
        equal = symbols[at] == symbols[at + apart]
        at, apart = at[equal], apart[equal]
        # A run also holds a neighbour of the place.
        beside = (symbols[at + 1] == symbols[at + 1 + apart]) | (symbols[at - 1] == symbols[at - 1 + apart])
        yield at[beside], apart[beside]


def find_runs(symbols: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Start, length and period of all runs of all texts, in order.

    ``symbols`` holds the texts one after another with gaps before, between and
    behind them; ``begins`` and ``sizes`` tell where each text lies.
    """
    found = [(at, apart) for at, apart in _places(symbols, begins, sizes) if len(at)]
    if not found:
        return np.empty((0, 3), dtype=np.int64)
    at, period = (np.concatenate(c) for c in zip(*found, strict=True))
    ahead = common_length(grammar(symbols), at, at + period)
    # Backwards, the texts are read from their ends.  The places that follow
    # in the mirrored text are those before ``at``.
    last = len(symbols) - at
    behind = common_length(grammar(symbols[::-1]), last - period, last)
    start, length = at - behind, ahead + behind + period
    runs = np.stack([start, length, period], axis=1)[length >= np.maximum(SHORTEST, REPEATS * period)]
    # The same stretch also repeats with multiples of its period.
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _batch(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, bytes]]:
    """The runs of every text, and its words without the repeats."""
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes + 1) - sizes
    symbols = np.full(sizes.sum() + len(sizes) + 1, _GAP)
    for t, begin in zip(texts, begins, strict=True):
        symbols[begin : begin + len(t)] = np.fromiter(map(hash, t), dtype=np.int64, count=len(t)).view(np.uint64)
    runs = find_runs(symbols, begins, sizes)
    cuts = np.searchsorted(runs[:, 0], [*begins, len(symbols)]) if len(runs) else np.zeros(len(texts) + 1, dtype=np.int64)
    for t, begin, a, b in zip(texts, begins, cuts[:-1], cuts[1:], strict=True):
        mine = runs[a:b] - [begin, 0, 0]
        if len(mine):
            edges = np.zeros(len(t) + 1, dtype=np.int64)
            np.add.at(edges, mine[:, 0] + mine[:, 2], 1)
            np.add.at(edges, mine[:, 0] + mine[:, 1], -1)
            t = [t[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        yield mine, b" ".join(t)


def periodic_runs(text: Column) -> Column:
    """The runs of a text and the text without their repeats.

    A struct of ``runs`` (start, length and period in words, by start and period)
    and ``collapsed``: the words outside every run and the first period of each
    run, unless another run repeats them, joined by single spaces.  Words are
    separated by ASCII white space.
    """

    @F.arrow_udf(f"struct<runs:{RUNS},collapsed:string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found: list[tuple[np.ndarray, bytes]] = []
            waiting: list[list[bytes]] = []
            size = 0
            for text in texts:
                # Bytes are split at ASCII white space only.
                waiting.append((text.as_py() or "").encode().split())
                size += len(waiting[-1])
                if size >= BATCH_WORDS:
                    found += _batch(waiting)
                    waiting, size = [], 0
            if waiting:
                found += _batch(waiting)
            ends = np.cumsum([0, *(len(r) for r, _ in found)])
            rows = np.concatenate([np.empty((0, 3), dtype=np.int64), *(r for r, _ in found)])
            each = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], ["start", "length", "period"])
            collapsed = pa.array([t for _, t in found], pa.binary()).cast(pa.string())
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), each), collapsed], ["runs", "collapsed"])

    return find(text)


def most_repeated(runs: Column) -> Column:
    """The run with the most repeats of its period; of equal ones the first.  Null without runs."""
    return F.aggregate(
        runs,
        F.get(runs, F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
