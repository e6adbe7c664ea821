"""Mix the sources of a corpus to target weights.

The words of each source are laid end to end and cut into blocks of fixed length. The mix is a number
of output shards of equal length in blocks. For each shard, a multinomial draw says how many of its
slots each source fills, in proportion to what the source still has to give; a source's slots then run
through pseudorandom permutations of its block numbers, one for each pass over the source. So every
block comes equally often, but for the last, partial pass, and blocks join their slots by number.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.sources.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block. A source misses its target by about one block at most.
BLOCK_WORDS = 64
#: Blocks in a full output shard, some 100 MB of text.
SHARD_SLOTS = 1 << 18
#: Sources are the named parts of a mixture; their list is planned on the driver and sent to all tasks.
MOST_SOURCES = 100_000
#: Documents that one window lays end to end.
BIN_ROWS = 50_000
ROUNDS = 4


def target_sizes(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> np.ndarray:
    """Words that each source gives, `share` times all sizes in sum, in proportion to the weights.

    No source gives more than `most` times its size; what it would give beyond is shared out again.
    """
    limits = np.asarray(sizes, np.float64) * most
    weights = np.asarray(weights, np.float64)
    if share > most:
        raise ValueError(f"sources repeated {most} times at most can't give {share} times their size")
    targets, open_ = np.zeros(len(limits)), np.ones(len(limits), bool)
    while open_.any():
        left = share * float(np.sum(sizes)) - targets[~open_].sum()
        targets[open_] = left * weights[open_] / weights[open_].sum()
        above = open_ & (targets > limits)
        if not above.any():
            break
        targets[above] = limits[above]
        open_ &= ~above
    return targets


def draw_shards(quotas: np.ndarray, slots: int, seed: int) -> np.ndarray:
    """How many slots each source (column) fills in each shard (row); columns add up to `quotas`."""
    draw = np.random.default_rng(seed)
    left = quotas.astype(np.int64)
    shards = []
    while left.sum():
        open_ = min(slots, int(left.sum()))
        counts = np.zeros_like(left)
        while open_:  # what a source can't give any more is drawn again among the others
            rest = left - counts
            counts += np.minimum(draw.multinomial(open_, rest / rest.sum()), rest)
            open_ = min(slots, int(left.sum())) - int(counts.sum())
        shards.append(counts)
        left = left - counts
    return np.array(shards, np.int64).reshape(len(shards), len(quotas))


def _scramble(values: np.ndarray, key: np.ndarray) -> np.ndarray:
    values = (values + key) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def permute(index: np.ndarray, size: int, key: np.ndarray) -> np.ndarray:
    """Pseudorandom permutations of the numbers below `size`, one for each key.

    A Feistel network permutes the numbers of some even count of bits; results beyond `size` go
    through it again until they fall below.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    result, key = index.astype(np.uint64), key.astype(np.uint64)
    open_ = np.arange(len(result))
    while len(open_):
        high, low = result[open_] >> half, result[open_] & mask
        for step in range(ROUNDS):
            high, low = low, high ^ (_scramble(low, key[open_] + np.uint64(step)) & mask)
        result[open_] = (high << half) | low
        open_ = open_[result[open_] >= size]
    return result.astype(np.int64)


def _fill_slots(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """(shard, slot, source_no, block) of each draw (shard, source_no, n, first, at, room, blocks)."""
    salt = np.uint64(seed) << np.uint64(48)
    for batch in batches:
        for row in batch.to_pylist():
            index = np.arange(row["first"], row["first"] + row["n"])
            passes = (index // row["blocks"]).astype(np.uint64) << np.uint64(8)
            block = permute(index % row["blocks"], row["blocks"], salt + passes + (np.uint64(row["source_no"]) << np.uint64(24)))
            place = np.arange(row["at"], row["at"] + row["n"])
            slot = permute(place, row["room"], np.full(row["n"], ~salt - (np.uint64(row["shard"]) << np.uint64(3))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(row["n"], row[c])) for c in ("shard", "source_no")] + [pa.array(slot), pa.array(block)],
                ["shard", "source_no", "slot", "block"],
            )


@dataclass
class Mixture:
    """A planned mix.

    `documents` (doc_id, fingerprint, source_no, source, size, source_size, target, start) has one row per
    document, `slots` (shard, slot, source_no, block) one per block of the output.
    """

    documents: DataFrame
    slots: DataFrame
    texts: DataFrame
    block_words: int

    def _spans(self) -> DataFrame:
        """The part of each block that each document fills: `words` from word `begin` of the document on."""
        end, length = F.col("start") + F.col("size"), self.block_words
        first, last = F.floor(F.col("start") / length), F.floor((end - 1) / length)
        spans = self.documents.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
        begin = F.greatest(F.col("start"), F.col("block") * length)
        until = F.least(end, (F.col("block") + 1) * length)
        return spans.withColumns({"begin": begin - F.col("start"), "words": until - begin})

    def taken(self) -> DataFrame:
        """(doc_id, size, source_size, target, taken): the words that the mix takes of each document, with repeats."""
        told = ["doc_id", "size", "source_size", "target"]
        times = self.slots.groupBy("source_no", "block").agg(F.count("*").alias("times"))
        # Slots come from a few rows of draws but grow with the corpus, so neither side may be broadcast.
        used = self._spans().join(times.hint("merge"), ["source_no", "block"], "left")
        words = F.sum(F.col("words") * F.coalesce("times", F.lit(0)))
        used = used.groupBy("source_no", "start", *told).agg(words.alias("taken")).select(*told, "taken")
        empty = self.documents.where("size = 0").select(*told, F.lit(0).cast("long").alias("taken"))
        return used.unionByName(empty)

    def blocks(self) -> DataFrame:
        """(shard, slot, source, doc_ids, text): the mixed corpus, block by block, words joined by one space."""
        pieces = self._spans().select("source_no", "source", "start", "doc_id", "fingerprint", "block", "begin", "words")
        # Equal rows share a text, so one of them serves all.
        texts = self.texts.dropDuplicates(["doc_id", "fingerprint"]).withColumnsRenamed(
            {"doc_id": "text_id", "fingerprint": "text_fingerprint"}
        )
        same = F.col("doc_id").eqNullSafe(F.col("text_id")) & (F.col("fingerprint") == F.col("text_fingerprint"))
        words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.col("begin") + 1, F.col("words"))
        pieces = pieces.join(texts, same).withColumn("piece", F.array_join(words, " "))
        filled = pieces.groupBy("source_no", "source", "block").agg(
            F.sort_array(F.collect_list(F.struct("start", "doc_id", "piece"))).alias("pieces")
        )
        return self.slots.hint("merge").join(filled, ["source_no", "block"]).select(
            "shard",
            "slot",
            "source",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.array_join("pieces.piece", " ").alias("text"),
        )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of whole texts: `share` times all words, no document more than `most` times.

    Sources by code point, NULL last, weigh `weights`, repeating; see `target_sizes`. The order of rows
    does not matter: repeated runs give the same mix. Repeated rows count as often as they occur. NULL,
    empty and blank texts have size 0 and nothing of them is taken; a source of such texts alone has the
    target 0. Very long texts spread over many blocks. Other columns of `docs` are ignored. An empty
    table gives an empty mix. More than `MOST_SOURCES` sources are an error.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "source-mix")
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", text.alias("text"))
    docs = docs.withColumn("fingerprint", F.xxhash64("text"))
    size = F.regexp_count("text", F.lit(WORD)).cast("long")
    sized = scratch.keep(docs.select("doc_id", "fingerprint", "source", size.alias("size")), "sizes")

    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    found = found.limit(MOST_SOURCES + 1).collect()
    if len(found) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources")
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = np.array([r["size"] for r in found], np.int64)
    repeated = np.resize(np.asarray(weights, np.float64), len(found))
    targets = target_sizes(sizes, repeated, share, most)
    blocks = -(-sizes // block_words)
    quotas = np.rint(targets * blocks / np.maximum(sizes, 1)).astype(np.int64)
    quotas = np.minimum(quotas, np.floor(most * blocks).astype(np.int64))

    listed = [(i, r["source"], *map(int, (sizes[i],)), float(targets[i])) for i, r in enumerate(found)]
    sources = spark.createDataFrame(listed, "source_no long, name string, source_size long, target double")
    known = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    # Documents lie in an order of bins of hashed ids, so that no window holds a whole source.
    bins = 1 + sum(r["n"] for r in found) // BIN_ROWS
    known = known.withColumn("bin", F.pmod(F.xxhash64("doc_id"), F.lit(bins)))
    sums = known.groupBy("source_no", "bin").agg(F.sum("size").alias("held"))
    earlier = Window.partitionBy("source_no").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("source_no", "bin", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"))
    before = Window.partitionBy("source_no", "bin").orderBy("doc_id", "fingerprint", "size")
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    placed = known.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    placed = placed.join(offsets, ["source_no", "bin"]).withColumn("start", F.col("start") + F.col("offset"))

    counts = draw_shards(quotas, shard_slots, seed)
    shard, source_no = np.nonzero(counts)
    first = (np.cumsum(counts, axis=0) - counts)[shard, source_no]
    at = (np.cumsum(counts, axis=1) - counts)[shard, source_no]
    columns = {
        "shard": shard,
        "source_no": source_no,
        "n": counts[shard, source_no],
        "first": first,
        "at": at,
        "room": counts.sum(axis=1)[shard],
        "blocks": blocks[source_no],
    }
    table = pa.table({name: pa.array(np.asarray(c, np.int64), pa.int64()) for name, c in columns.items()})
    draws = spark.createDataFrame(table) if len(shard) else spark.createDataFrame([], ", ".join(f"{c} long" for c in columns))
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slots = draws.repartition(width, "shard", "source_no").mapInArrow(
        lambda rows: _fill_slots(rows, seed), "shard long, source_no long, slot long, block long"
    )
    documents = placed.select("doc_id", "fingerprint", "source_no", "source", "size", "source_size", "target", "start")
    return Mixture(documents, slots, docs.select("doc_id", "fingerprint", "text"), block_words)
