"""Find passages of a benchmark in documents, and remove the documents that hold them.

Each item gets a fingerprint (SimHash) of its weighted word shingles. In a document, the windows of
an item's own length get fingerprints too. Fingerprints lie in blocks of bits: two that differ in at
most `radius` bits differ in at most `radius / blocks` bits of some block, so looking up every value
near a block's own finds all items within the radius, and few others: about one in twelve with the
default radius. Candidates within the radius are then compared exactly.

A window that shares no shingle with an item has similarity zero, so only windows laid over at least
one shared shingle get a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.batches import slices
from marketspark.llm.words import mix, shingles, split_words

BLOCKS = 8
BLOCK_BITS = 16
#: Windows that get their fingerprints at once; each of their shingles takes half a kilobyte meanwhile.
WINDOWS = 2000
#: A benchmark goes to every executor, so its text may have at most this many bytes.
MOST_BENCHMARK_BYTES = 16 << 20


def fingerprints(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SimHash of each run of weighted hashes, one row of blocks; every run has at least one hash."""
    both = np.stack([hashes, mix(~hashes)], axis=1)
    bits = np.unpackbits(both.view(np.uint8), axis=1).astype(np.float32) * 2 - 1
    sums = np.add.reduceat(bits * weights[:, None].astype(np.float32), starts[:-1], axis=0)
    return np.packbits(sums > 0, axis=1).view(np.uint16)


class Benchmark:
    """The items' shingles, weights and fingerprints, and the block index over the fingerprints."""

    def __init__(self, ids: list[int], texts: list[str], width: int, radius: int):
        self.width, self.radius = width, radius
        hashes, starts = shingles(split_words(pa.array(texts, pa.string())), width)
        kept = np.diff(starts) > 0
        self.ids = np.array(ids, np.int64)[kept]
        self.lengths = np.diff(starts)[kept]
        starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.hashes, self.starts = hashes, starts
        self.item = np.repeat(np.arange(len(self.ids)), self.lengths)
        self.place = np.arange(len(hashes)) - starts[self.item]
        # A shingle that several items share says less about each of them.
        self.order = np.argsort(hashes, kind="stable")
        self.sorted = hashes[self.order]
        self.distinct, at, counts = np.unique(hashes, return_index=True, return_counts=True)
        self.weight = np.append(1 / np.sqrt(counts), 1.0)  # the last: any other shingle
        if len(hashes):
            self.prints = fingerprints(hashes, self.weights(hashes), starts)
            self._index_blocks()
        self.filter = np.zeros(1 << 20, bool)
        self.filter[(hashes >> np.uint64(44)).astype(np.int64)] = True

    def weights(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.distinct, hashes), len(self.distinct) - 1)
        return self.weight[np.where(self.distinct[at] == hashes, at, len(self.distinct))]

    def _index_blocks(self) -> None:
        """For each block, the items by every value near their own: `near[b][first[b][v]:first[b][v + 1]]`."""
        most = self.radius // BLOCKS
        flips = [sum(1 << b for b in c) for n in range(most + 1) for c in combinations(range(BLOCK_BITS), n)]
        self.first, self.near = [], []
        for block in range(BLOCKS):
            values = (self.prints[:, block, None] ^ np.array(flips, np.uint16)).ravel()
            self.near.append((np.argsort(values, kind="stable") // len(flips)).astype(np.int32))
            self.first.append(np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << BLOCK_BITS))]))

    def candidates(self, prints: np.ndarray) -> np.ndarray:
        """(fingerprint, item) of all items that are near a fingerprint in some block, as two rows."""
        pairs = []
        for block in range(BLOCKS):
            first, values = self.first[block], prints[:, block].astype(np.int64)
            n = first[values + 1] - first[values]
            at = np.repeat(first[values] - np.cumsum(n) + n, n) + np.arange(n.sum())
            pairs.append(np.repeat(np.arange(len(prints)), n) * len(self.ids) + self.near[block][at])
        return np.stack(np.divmod(np.unique(np.concatenate(pairs)), len(self.ids)))

    def windows(self, hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, first shingle, length) of each window laid over shared shingles."""
        hits = np.flatnonzero(self.filter[(hashes >> np.uint64(44)).astype(np.int64)])
        low = np.searchsorted(self.sorted, hashes[hits], "left")
        n = np.searchsorted(self.sorted, hashes[hits], "right") - low
        which = self.order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        hit = np.repeat(hits, n)
        document = np.searchsorted(starts, hit, "right") - 1
        length = self.lengths[self.item[which]]
        # The window begins where the item would, moved inside the document where it sticks out.
        first = np.minimum(hit - self.place[which], starts[document + 1] - length)
        first = np.maximum(first, starts[document])
        length = np.minimum(length, starts[document + 1] - first)
        return tuple(np.unique(np.stack([document, first, length]), axis=1))

    def matches(self, hashes: np.ndarray, starts: np.ndarray, least: float) -> Iterator[tuple[int, int, int, int, float]]:
        """(document, item, first shingle, length, similarity) of every window that matches an item."""
        if not len(self.ids) or not len(hashes):
            return
        windows = self.windows(hashes, starts)
        for at in range(0, len(windows[0]), WINDOWS):
            document, first, length = (x[at : at + WINDOWS] for x in windows)
            ends = np.concatenate([[0], np.cumsum(length)])
            inside = np.repeat(first - ends[:-1], length) + np.arange(ends[-1])
            prints = fingerprints(hashes[inside], self.weights(hashes[inside]), ends)
            window, item = self.candidates(prints)
            apart = np.bitwise_count(prints[window] ^ self.prints[item]).sum(axis=1)
            for w, i in zip(window[apart <= self.radius], item[apart <= self.radius]):
                similarity = self.similarity(i, hashes[first[w] : first[w] + length[w]])
                if similarity >= least - 1e-9:
                    yield int(document[w]), int(self.ids[i]), int(first[w]), int(length[w]), similarity

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weight of the shingles that an item and a window share, by the weight of all of theirs."""
        window, own = np.unique(window), np.unique(self.hashes[self.starts[item] : self.starts[item + 1]])
        shared = self.weights(np.intersect1d(own, window, assume_unique=True)).sum()
        return float(shared / (self.weights(window).sum() + self.weights(own).sum() - shared))


def find_passages(
    docs: DataFrame, benchmark: DataFrame, least: float = 0.75, width: int = 5, radius: int = 31
) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity): the best window of each item in each document.

    The similarity is that of weighted sets of `width`-word shingles; an item of fewer words is one
    shingle and matches only a document that consists of it. Of equally similar windows the first
    counts. NULL and empty texts hold and match nothing; items without an id and documents without one
    are left out. Repeated rows are searched one by one, and texts of any length as a whole.

    The benchmark goes to every executor; one of more than `MOST_BENCHMARK_BYTES` raises ValueError.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MOST_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text, more than {MOST_BENCHMARK_BYTES}; search for it in parts")
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").collect()
    shared = docs.sparkSession.sparkContext.broadcast(([r[0] for r in items], [r[1] for r in items]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Benchmark(*shared.value, width, radius)
        for batch in batches:
            for part in slices(batch):
                hashes, starts = shingles(split_words(part.column(1)), width)
                best: dict[tuple[int, int], tuple] = {}
                for document, item, first, length, similarity in index.matches(hashes, starts, least):
                    found = (similarity, -(first - int(starts[document])), length + width - 1)
                    best[document, item] = max(found, best.get((document, item), found))
                documents = part.column(0).take(pa.array([d for d, _ in best], pa.int64()))
                similarity, first, length = ([v[k] for v in best.values()] for k in range(3))
                yield pa.RecordBatch.from_arrays(
                    [
                        documents,
                        pa.array([i for _, i in best], pa.int64()),
                        pa.array([-f for f in first], pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(similarity, pa.float64()),
                    ],
                    ["doc_id", "item_id", "first_word", "n_words", "similarity"],
                )

    found = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return found.mapInArrow(run, "doc_id long, item_id long, first_word long, n_words long, similarity double")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.75) -> DataFrame:
    """The documents in which no benchmark item is found; rows without a doc_id stay."""
    held = find_passages(docs, benchmark, least).select(F.col("doc_id").alias("__held")).distinct()
    return docs.join(held, docs["doc_id"] == F.col("__held"), "left_anti")
