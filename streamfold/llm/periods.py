"""Stretches of a text that repeat with a period, found by internal pattern matching.

A run is a stretch of words that repeats with its smallest period ``q`` at least
four times and cannot be made longer: a line pasted over and over, a stuck
generator, a table of the same cells.

A run holds a block of ``L`` words, ``L`` a power of two between ``q`` and ``2 q``,
that starts at a multiple of ``L / 2``; its next occurrence is exactly ``q`` words
on.  So each block of each length looks for its next occurrence in the window
beside it.  All occurrences of a block are neighbours in the suffix array, and a
wavelet tree over that array tells the first one after a given place.  Blocks whose
distances agree form a progression, which is then extended word by word to both
sides, by less than half a block.

Only blocks that occur again somewhere are looked up, and only texts in which four
words in a row do; this leaves most texts out at once and changes no result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.llm.words import blocks, mixed, windows, word_hashes

#: A run has at least this many words, and this many times its period.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: The shortest blocks; they find periods of one to four words.
SHORTEST = 4

_RUNS = "array<struct<start:long,length:long,period:long>>"


def suffix_array(ids: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """Suffix array of ``ids``, by prefix doubling, and for each power of two ``L`` from
    ``SHORTEST`` on the blocks that occur more than once: ``(L, starts, low, high)``,
    where ``low`` to ``high`` is a block's part of the suffix array.

    Places whose words are already told apart from all others leave the sort.
    """
    n, length, found = len(ids), 1, []
    order = np.argsort(ids, kind="stable")
    rank, open_, old, follow = np.zeros(n, np.int64), order, np.zeros(n, np.int64), ids[order]
    while len(open_):
        at = np.arange(len(open_))
        first_old = np.ones(len(open_), dtype=bool)
        first_old[1:] = old[1:] != old[:-1]
        first = first_old.copy()
        first[1:] |= follow[1:] != follow[:-1]
        begin = np.maximum.accumulate(np.where(first_old, at, 0))
        rank[open_] = old + np.maximum.accumulate(np.where(first, at, 0)) - begin
        order[old + at - begin] = open_
        cuts = np.flatnonzero(first)
        sizes = np.diff(np.append(cuts, len(open_)))
        open_, sizes = open_[np.repeat(sizes > 1, sizes)], np.repeat(sizes, sizes * (sizes > 1))
        if length >= SHORTEST:
            block = open_ % (length // 2) == 0
            low = rank[open_[block]]
            found.append((length, open_[block], low, low + sizes[block]))
        after = open_ + length
        follow = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        old = rank[open_]
        by_both = np.argsort(old * (n + 1) + follow)
        open_, old, follow = open_[by_both], old[by_both], follow[by_both]
        length *= 2
    return order, found


class WaveletTree:
    """Order statistics of any range of an array of numbers below its length."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(len(values)).bit_length())):
            one = (values >> bit & 1).astype(bool)
            zeros = np.zeros(len(values) + 1, np.int64)
            np.cumsum(~one, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~one], values[one]])

    def _step(self, zeros: np.ndarray, one: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.where(one, zeros[-1] + low - zeros[low], zeros[low]), np.where(one, zeros[-1] + high - zeros[high], zeros[high])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Smallest number from ``least`` on between places ``low`` and ``high``; -1 if none."""
        smaller, a, b = np.zeros(len(low), np.int64), low, high
        for bit, zeros in self.levels:
            one = (least >> bit & 1).astype(bool)
            smaller += np.where(one, zeros[b] - zeros[a], 0)
            a, b = self._step(zeros, one, a, b)
        none = smaller >= high - low
        value, a, b = np.zeros(len(low), np.int64), low, high
        for bit, zeros in self.levels:
            here = zeros[b] - zeros[a]
            one = smaller >= here
            smaller = smaller - np.where(one, here, 0)
            value |= one.astype(np.int64) << bit
            a, b = self._step(zeros, one, a, b)
        return np.where(none, -1, value)


def _extension(ids: np.ndarray, at: np.ndarray, step: int, shift: np.ndarray, most: int) -> np.ndarray:
    """How many words from ``at`` on, going by ``step``, equal those ``shift`` away."""
    places = at[:, None] + step * np.arange(most)
    other = places + shift[:, None]
    inside = (np.minimum(places, other) >= 0) & (np.maximum(places, other) < len(ids))
    unlike = ~inside | (ids[places * inside] != ids[other * inside])
    return np.where(unlike.any(axis=1), unlike.argmax(axis=1), most)


def find_runs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of all runs in an array of numbers."""
    order, repeated = suffix_array(ids)
    found = [np.zeros((3, 0), np.int64)]
    tree = WaveletTree(order) if repeated else None
    for length, start, low, high in repeated:
        step = length // 2
        by_place = np.argsort(start)
        start, low, high = start[by_place], low[by_place], high[by_place]
        period = tree.successor(low, high, start + 1) - start
        # Smaller periods are those of shorter blocks.
        fits = (period > (0 if length == SHORTEST else step)) & (period <= length)
        start, period = start[fits], period[fits]
        if not len(start):
            continue
        # Neighbouring blocks with the same period lie in the same run.
        new = np.ones(len(start), dtype=bool)
        new[1:] = (np.diff(start) != step) | (np.diff(period) != 0)
        first = np.flatnonzero(new)
        end = (start + length + period)[np.append(first[1:], len(start)) - 1]
        start, period = start[first], period[first]
        least = np.maximum(LEAST_WORDS, LEAST_TIMES * period)
        able = end - start + 2 * step >= least
        start, end, period, least = start[able], end[able], period[able], least[able]
        if len(start):
            start = start - _extension(ids, start - 1, -1, period, step)
            end = end + _extension(ids, end, 1, -period, step)
            able = end - start >= least
            found.append(np.stack([start, end - start, period])[:, able])
    starts, lengths, periods = np.concatenate(found, axis=1)
    by_start = np.lexsort((periods, starts))
    return starts[by_start], lengths[by_start], periods[by_start]


def _runs_of_rows(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start within it, length and period of all runs in a block of texts."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    four, inside = windows(words, first, SHORTEST)
    keys = mixed(four[inside] + row[inside].astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    by_key = np.argsort(keys)
    again = by_key[1:][keys[by_key[1:]] == keys[by_key[:-1]]]
    rows = np.unique(row[inside][again])
    if not len(rows):
        return (np.zeros(0, np.int64),) * 4
    # The texts that may have runs, one after the other, each closed by a number of its own.
    sizes = np.diff(first)[rows]
    begin = np.cumsum(sizes + 1) - sizes - 1
    chosen = np.isin(row, rows)
    ids = np.zeros(int(sizes.sum()) + len(rows), np.int64)
    closing = begin + sizes
    text = np.ones(len(ids), dtype=bool)
    text[closing] = False
    known, ids[text] = np.unique(words[chosen], return_inverse=True)
    ids[closing] = len(known) + np.arange(len(rows))
    starts, lengths, periods = find_runs(ids)
    which = np.searchsorted(begin, starts, "right") - 1
    return rows[which], starts - begin[which], lengths, periods


def with_runs():
    """Column function: a text's number of words, its runs, and the text in which each
    run is left with its first period."""
    kind = f"struct<n_words:long,runs:{_RUNS},collapsed:string>"

    def run(text: pa.Array) -> pa.Array:
        counts, ends, runs, collapsed = [], [0], [], []
        for begin, after, data, bounds in blocks(text):
            words, first = word_hashes(data, bounds)
            row, start, length, period = _runs_of_rows(words, first)
            counts.append(np.diff(first))
            runs.append(np.stack([start, length, period]))
            each = np.bincount(row, minlength=after - begin)
            ends.extend((ends[-1] + np.cumsum(each)).tolist())
            cover = np.zeros(len(words) + 1, np.int64)
            np.add.at(cover, first[row] + start + period, 1)
            np.add.at(cover, first[row] + start + length, -1)
            stays = np.cumsum(cover)[:-1] == 0
            raw = data.tobytes()
            for k in range(after - begin):
                # bytes.split() parts at just the characters that part words.
                found = raw[bounds[k] : bounds[k + 1]].split()
                if each[k]:
                    found = [w for w, stay in zip(found, stays[first[k] : first[k + 1]].tolist()) if stay]
                collapsed.append(b" ".join(found))
        flat = np.concatenate(runs, axis=1) if runs else np.zeros((3, 0), np.int64)
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(x) for x in flat], ["start", "length", "period"]))
        sizes = pa.array(np.concatenate(counts).astype(np.int64) if counts else [], pa.int64())
        return pa.StructArray.from_arrays([sizes, lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"])

    return F.arrow_udf(run, kind)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs in the texts of ``docs(doc_id, text)``, one row per document.

    Returns ``doc_id``, ``n_words``, ``runs`` (``start``, a word number from 0,
    ``length`` and ``period``, by start and period) and ``collapsed``: the words
    joined by one space, without those that a run holds after its first period.

    Words are runs of characters other than ASCII white space.  A null text has none,
    and a text without words has no runs.  Rows are judged one by one, so ids may
    be null or repeat.  Columns other than the two are ignored.
    """
    return docs.select("doc_id", with_runs()("text").alias("found")).select("doc_id", "found.*")


def strongest_run(runs: str) -> Column:
    """Of a list of runs, the one that repeats most often: greatest exact length over
    period, the first of equal ones; null for an empty list."""
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    nothing = F.lit(None).cast("struct<start:long,length:long,period:long>")
    return F.aggregate(runs, nothing, lambda best, run: F.when(more(best, run), run).otherwise(best))
