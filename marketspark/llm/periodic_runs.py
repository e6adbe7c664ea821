"""Find the periodic runs of texts: stretches of words that repeat with some period.

A run of period q is found at the scale s, a power of two, with q / 3 <= s <= 2 * q / 3. At each scale
the windows of s words are hashed, and a position belongs to the synchronising set if the least hash
among the windows that begin up to s words after it is at either end. Equal stretches thus have
members at equal places, so a run holds two members at a distance of q whose next 2 * s words are
equal, and such pairs propose all periods. Windows of a period of at most s / 3 stay out of the set:
their runs are known from smaller scales, and the smallest periods from comparing words directly.

All texts of a batch are searched at once, as one sequence with a word of its own between them. Longer
texts come first, so that larger scales work on the beginning of the sequence only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketspark.llm.batches import slices
from marketspark.llm.words import MIX, SHIFT, mix, split_words

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Periods found by comparing each word with the one so many places on.
DIRECT = 12
#: Runs of at least this many words are kept while searching, as larger scales leave them out.
SHORTEST = 8
BATCH_BYTES = 2 << 20
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


class _Hashes:
    """Hashes of all windows of 1, 2, 4, ... words; each level ends with the texts that hold such a window."""

    def __init__(self, codes: np.ndarray, ends: np.ndarray, lengths: np.ndarray):
        self.levels = [mix(codes.astype(np.uint64) + MIX)]
        while True:
            width = 1 << len(self.levels)
            last = int(ends[np.searchsorted(-lengths, -width, "right") - 1]) if len(lengths) and lengths[0] >= width else 0
            if not last:
                return
            half = self.levels[-1][:last]
            left, right = half[: len(half) - width // 2], half[width // 2 :]
            self.levels.append(mix(((left ^ (left >> SHIFT)) * MIX) + right))

    def _equal(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        hashes = self.levels[level]
        inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(hashes))
        equal = np.zeros(len(a), bool)
        equal[inside] = hashes[a[inside]] == hashes[b[inside]]
        return equal

    def agree(self, a: np.ndarray, b: np.ndarray, backward: bool = False) -> np.ndarray:
        """How many words are equal from places a and b on, or before them."""
        total = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            width = 1 << level
            open_ = np.arange(len(a))
            while len(open_):
                step = -total[open_] - width if backward else total[open_]
                open_ = open_[self._equal(level, a[open_] + step, b[open_] + step)]
                total[open_] += width
        return total


def _direct_runs(codes: np.ndarray, period: int) -> np.ndarray:
    """Rows (start, length, period) of the runs of one small period."""
    same = np.flatnonzero(codes[period:] == codes[:-period])
    if not len(same):
        return np.zeros((0, 3), np.int64)
    begins = np.flatnonzero(np.r_[True, np.diff(same) > 1])
    lengths = np.diff(np.r_[begins, len(same)]) + period
    kept = lengths >= max(SHORTEST, LEAST_PERIODS * period)
    return np.stack([same[begins[kept]], lengths[kept], np.full(kept.sum(), period)], axis=1)


def _synchronised(hashes: np.ndarray, scale: int, known: np.ndarray) -> np.ndarray:
    """The members of the synchronising set of one scale; `known` are all runs of smaller periods."""
    periodic = known[(known[:, 2] * 3 <= scale) & (known[:, 1] >= scale)]
    marks = np.zeros(len(hashes) + 1, np.int64)
    inside = periodic[periodic[:, 0] < len(hashes)]
    np.add.at(marks, inside[:, 0], 1)
    np.add.at(marks, np.minimum(inside[:, 0] + inside[:, 1] - scale + 1, len(hashes)), -1)
    hashes = np.where(np.cumsum(marks[:-1]) > 0, NEVER, hashes)
    least, width = hashes, 1
    while width < scale:
        least = np.minimum(least[: len(least) - width], least[width:])
        width *= 2
    size = len(hashes) - scale
    least = np.minimum(least[:size], hashes[scale:])
    return np.flatnonzero((least != NEVER) & ((least == hashes[:size]) | (least == hashes[scale:])))


def _proposals(places: np.ndarray, contexts: np.ndarray, farthest: int) -> np.ndarray:
    """Rows (place, distance) of members with equal contexts at most `farthest` words apart.

    Equal contexts of one scale lie more than a third of it apart, so only the next few count.
    """
    order = np.lexsort((places, contexts))
    places, contexts = places[order], contexts[order]
    found, step = [np.zeros((0, 2), np.int64)], 1
    row = np.arange(len(places) - 1)
    while len(row):
        row = row[row + step < len(places)]
        distance = places[row + step] - places[row]
        near = (contexts[row] == contexts[row + step]) & (distance <= farthest)
        row = row[near]
        found.append(np.stack([places[row], distance[near]], axis=1))
        step += 1
    return np.concatenate(found)


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once: it also has all multiples of its smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def runs_of(codes: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    `codes` holds the words of texts by falling length, each followed by a code of its own; `ends` are
    the places after these codes and `lengths` the texts' numbers of words.
    """
    hashes = _Hashes(codes, ends, lengths)
    direct = [_direct_runs(codes, p) for p in range(1, min(DIRECT, len(codes) - 1) + 1)]
    runs = _smallest_periods(np.concatenate([np.zeros((0, 3), np.int64), *direct]))
    level = 3  # finds periods from 12 to 24
    while level + 1 < len(hashes.levels):
        scale, contexts = 1 << level, hashes.levels[level + 1]
        members = _synchronised(hashes.levels[level], scale, runs)
        members = members[members < len(contexts)]
        pairs = _proposals(members, contexts[members], 3 * scale)
        place, period = pairs[:, 0], pairs[:, 1]
        left = hashes.agree(place, place + period, backward=True)
        found = np.stack([place - left, left + hashes.agree(place, place + period) + period, period], axis=1)
        runs = _smallest_periods(np.concatenate([runs, found[found[:, 1] >= LEAST_PERIODS * period]]))
        level += 1
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text and its words without their repetitions."""
    words = split_words(texts, lower=False)
    counts = np.diff(words.starts)
    order = np.argsort(-counts, kind="stable")
    lengths = counts[order]
    ends = np.cumsum(lengths + 1)
    begins = ends - lengths - 1
    inner = np.ones(int(ends[-1]), bool)
    inner[ends - 1] = False
    codes = np.empty(len(inner), np.int64)
    codes[~inner] = len(words.vocabulary) + np.arange(len(order))
    codes[inner] = words.codes[np.flatnonzero(inner) + np.repeat(words.starts[:-1][order] - begins, lengths)]
    runs = runs_of(codes, ends, lengths)

    repeated = np.zeros(len(codes) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
    kept = inner & (np.cumsum(repeated[:-1]) == 0)
    left = np.concatenate([[0], np.cumsum(kept)])
    starts = np.append(left[begins], left[-1]).astype(np.int32)
    lists = pa.ListArray.from_arrays(starts, words.vocabulary.cast(pa.string()).take(pa.array(codes[kept])))
    place = np.argsort(order)  # where each text lies in the sequence
    collapsed = pc.binary_join(lists, " ").take(pa.array(place))

    at = np.searchsorted(ends, runs[:, 0], "right")
    runs[:, 0] -= begins[at]
    by_text = np.argsort(order[at], kind="stable")
    values = pa.StructArray.from_arrays([pa.array(c) for c in runs[by_text].T.copy()], ["start", "length", "period"])
    offsets = np.searchsorted(order[at][by_text], np.arange(len(order) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values), collapsed


def find_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for every row: the periodic runs of its whole text.

    Words are separated by ASCII white space and compared exactly. A run is a stretch of at least
    `LEAST_WORDS` words and `LEAST_PERIODS` times its smallest period that can't be made longer. `runs`
    is an array of (start, length, period) by start, then period, with words numbered from 0;
    `collapsed` holds the words of the text, joined by one space, without those that lie in a run after
    its first period. NULL, empty and blank texts have no runs and an empty `collapsed`. Repeated rows
    each give a row. Very long texts are searched whole, one at a time. Other columns are ignored; an
    empty table gives no rows. Stretches are compared by 64-bit hashes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, BATCH_BYTES):
                yield pa.RecordBatch.from_arrays([part.column(0), *_search(part.column(1))], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
