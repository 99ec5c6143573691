"""Periodic runs: stretches of words that repeat one another, found by recompression.

The words of many texts form one sequence of symbols. Rounds of two steps shrink it to one
symbol per text: blocks of equal symbols become one symbol each, then pairs whose halves
fall into two random classes become one symbol each. Both steps depend on the symbols
alone, so equal stretches are compressed alike but for their ends, and the levels of this
grammar tell how far the text goes on equally from any two positions.

A run of period p is long enough to cover a point of a grid whose step grows with p. The
points of all grids add up to n log n. Those where a word equals the one p words on are
extended to both sides by the grammar.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import mixed, text_slices

MIN_WORDS = 24
MIN_REPEATS = 3
#: Grid points looked at together.
CANDIDATES = 1 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@dataclass
class Level:
    """One step of the grammar: which symbols of this level make up each symbol of the next."""

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    blocks: bool


def _step(symbols: np.ndarray, starts: np.ndarray, joined: np.ndarray, tails: np.ndarray, names: int,
          blocks: bool) -> tuple[Level, np.ndarray, int]:
    """Join symbols into groups that begin at ``starts``; ``joined`` are the groups that get a new name by their tail."""
    parent = np.zeros(len(symbols), np.int64)
    parent[starts[1:]] = 1
    level = Level(symbols, np.cumsum(parent), np.append(starts, len(symbols)), blocks)
    made = symbols[starts]
    distinct, name = np.unique(made[joined] << 32 | tails, return_inverse=True)
    made[joined] = names + name
    return level, made, names + len(distinct)


def grammar(symbols: np.ndarray, fixed: int) -> list[Level]:
    """The levels over ``symbols``, from the words up. Symbols below ``fixed`` separate texts and are never joined."""
    levels, names, seed = [], int(symbols.max()) + 1, 0
    between = np.flatnonzero(symbols < fixed)
    shortest = len(between) + np.count_nonzero(np.diff(between) > 1)
    while len(symbols) > shortest:
        starts = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
        if len(starts) < len(symbols):
            length = np.diff(np.append(starts, len(symbols)))
            joined = np.flatnonzero(length > 1)
            level, symbols, names = _step(symbols, starts, joined, length[joined], names, True)
            levels.append(level)
        seed += 1
        left = mixed(symbols.astype(np.uint64) + np.uint64(seed << 40)) >> np.uint64(63) == 1
        free = symbols >= fixed
        pairs = np.flatnonzero((left & free)[:-1] & (~left & free)[1:])
        if len(pairs):
            alone = np.ones(len(symbols), bool)
            alone[pairs + 1] = False
            joined = np.cumsum(alone)[pairs] - 1
            level, symbols, names = _step(symbols, np.flatnonzero(alone), joined, symbols[pairs + 1], names, False)
            levels.append(level)
    return levels


def common_extension(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each two different positions of one text, how many symbols from them on are equal.

    On the way up, symbols are compared until both positions begin a symbol of the next
    level. Equal symbols there need no look at what they stand for. Where symbols differ,
    the way down finds the first difference: each level adds one group of equal symbols at most.
    """
    a, b, begin = a.copy(), b.copy(), a
    differs = np.full(len(a), len(levels))
    open_ = np.arange(len(a))

    def equal_part(level: Level, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        same = level.symbols[x] == level.symbols[y]
        if not level.blocks:
            return same.astype(np.int64), same
        rest_x, rest_y = (level.first[level.parent[p] + 1] - p for p in (x, y))
        return np.where(same, np.minimum(rest_x, rest_y), 0), same & (rest_x == rest_y)

    for k, level in enumerate(levels):
        x, y = a[open_], b[open_]
        inside = (level.first[level.parent[x]] != x) | (level.first[level.parent[y]] != y)
        equal, whole = equal_part(level, x, y)
        equal[~inside] = 0
        a[open_] += equal
        b[open_] += equal
        on = whole | ~inside
        differs[open_[~on]] = k
        open_ = open_[on]
        a[open_], b[open_] = level.parent[a[open_]], level.parent[b[open_]]
    for k in range(len(levels) - 1, -1, -1):
        level, down = levels[k], np.flatnonzero(differs > k)
        x, y = level.first[a[down]], level.first[b[down]]
        equal, _ = equal_part(level, x, y)
        a[down], b[down] = x + equal, y + equal
    return a - begin


def _grid_points(sizes: np.ndarray, min_words: int, min_repeats: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, position in it, period) of every grid point, about CANDIDATES at a time."""
    periods = np.where(sizes >= min_words, sizes // min_repeats, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(1, len(text) + 1) - np.repeat(np.cumsum(periods) - periods, periods)
    step = np.maximum(min_words - period, (min_repeats - 1) * period)
    points = -(-(sizes[text] - period) // step)
    ends = np.cumsum(points)
    start = 0
    while start < len(text):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + CANDIDATES, "right")))
        some = np.repeat(np.arange(start, end), points[start:end])
        turn = np.arange(len(some)) - np.repeat(ends[start:end] - points[start:end] - (ends[start] - points[start]),
                                                points[start:end])
        yield text[some], turn * step[some], period[some]
        start = end


def find_runs(words: np.ndarray, sizes: np.ndarray, min_words: int = MIN_WORDS,
              min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in order.

    ``words`` numbers the words of all texts in a row, equal words alike, and ``sizes`` has
    the words per text. A run is a stretch with smallest period p and at least
    ``min_words`` and ``min_repeats`` * p words that no neighbouring word extends.
    """
    fixed = len(sizes) + 1
    begins = np.cumsum(sizes) - sizes + np.arange(1, fixed)
    symbols = np.zeros(len(words) + fixed, np.int64)
    symbols[np.append(begins - 1, len(symbols) - 1)] = np.arange(fixed)
    inner = np.ones(len(symbols), bool)
    inner[np.append(begins - 1, len(symbols) - 1)] = False
    symbols[inner] = words.astype(np.int64) + fixed
    found, forward, backward = [np.zeros((0, 4), np.int64)], None, None
    for text, at, period in _grid_points(sizes, min_words, min_repeats):
        at = at + begins[text]
        hits = np.flatnonzero(symbols[at] == symbols[at + period])
        if not len(hits):
            continue
        if forward is None:
            forward, backward = grammar(symbols, fixed), grammar(symbols[::-1], fixed)
        text, at, period = text[hits], at[hits], period[hits]
        right = common_extension(forward, at, at + period)
        last = len(symbols) - at
        left = common_extension(backward, last, last - period)
        length = left + period + right
        kept = length >= np.maximum(min_words, min_repeats * period)
        rows = np.stack([text, at - left - begins[text], length, period], axis=1)[kept]
        found.append(np.unique(rows, axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # The same stretch under a multiple of its period comes after the smallest one.
    repeated = (runs[1:, :3] == runs[:-1, :3]).all(axis=1)
    runs = runs[np.concatenate([[True], ~repeated])[:len(runs)]]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _described(batch: pa.RecordBatch, min_words: int, min_repeats: int) -> pa.RecordBatch:
    texts = [(text or b"").split() for text in batch["text"].cast(pa.large_binary()).to_pylist()]
    words = [word for text in texts for word in text]
    sizes = np.array([len(text) for text in texts], np.int64)
    numbers = pa.array(words, pa.large_binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False)
    runs = find_runs(numbers, sizes, min_words, min_repeats)
    begins = np.append(0, np.cumsum(sizes))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, begins[runs[:, 0]] + runs[:, 1] + runs[:, 3], 1)
    np.add.at(change, begins[runs[:, 0]] + runs[:, 1] + runs[:, 2], -1)
    kept, repeats = np.cumsum(change) == 0, set(runs[:, 0].tolist())
    collapsed = [b" ".join(compress(text, kept[begins[i]:begins[i + 1]].tolist()) if i in repeats else text)
                 for i, text in enumerate(texts)]
    ends = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
    own = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], fields=list(RUN))
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends), own),
         pa.array(collapsed, pa.large_binary()).view(pa.large_string()).cast(pa.string())], ["doc_id", "runs", "collapsed"])


def periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut to its first period.

    Returns doc_id, runs (start word from 0, length and period in words, by start) and
    collapsed (the words left, joined by one space), one row per input row. Null, empty and
    blank texts have no runs and an empty collapsed text; repeated rows are alike. An empty
    table gives no rows. Texts are read whole, and each is searched in one task.
    """
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield _described(part, min_words, min_repeats)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run with most repeats of its period, ties to the smallest start, then period; null without runs."""
    ranked = F.transform(runs, lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r.alias("run")))
    return F.array_max(ranked)["run"]


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its strongest run, and digests of all runs and of the collapsed text."""
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    found = periodic_runs(documents).withColumn("top", strongest_run(F.col("runs")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
