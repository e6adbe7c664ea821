"""Score texts with a byte model that predicts by partial matching.

The model is a trie of byte contexts, learnt from all texts and running over whole texts, across words.
A byte is looked up in the context of the `ORDER` bytes before it; where it is new there, the model pays
for an escape (half a count for each symbol seen there) and tries the next shorter context, without the
symbols already ruled out. As every symbol of a context also follows its shorter contexts, one sum per
context is all that exclusion needs.

A byte's probability thus depends on it and the bytes before it alone, so each such sequence (gram) is
scored once for the corpus. Texts are held in blocks. A block sends its distinct grams and words, with
their counts, to buckets; grams whose last three context bytes are equal share a bucket, which so holds
whole branches of the trie. The bucket sends back one number for each. No trie is ever in one place but
for the contexts of up to two bytes, of which there are at most 256 ** 2.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.batches import release_memory, slices
from marketspark.llm.words import Words, mix, split_words
from marketspark.sources.scratch import Scratch

#: Longest context in bytes. A gram, with the byte that follows, stays below 2 ** 48.
ORDER = 5
#: Contexts of up to so many bytes are sent to all buckets.
SHARED = 2
#: Stands before the first byte of a text and is its last; no word contains it.
END = "\n"
#: Sets the keys of words, which are hashes, apart from grams.
WORD = np.uint64(1 << 63)
BLOCK_BYTES = 16 << 20
#: Bytes of a block turned into grams at once.
PART_BYTES = 2 << 20


def _symbols(keys: np.ndarray, order: int) -> np.ndarray:
    """Grams cut to a context of `order` bytes and its symbol."""
    return keys & np.uint64((1 << 8 * (order + 1)) - 1)


def _find(sorted_: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The index of each key, -1 where it is missing."""
    if not len(sorted_):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_, keys), len(sorted_) - 1)
    return np.where(sorted_[at] == keys, at, -1)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for numbers this many, faster than numpy's own way by hashing."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct))


def score_grams(grams: np.ndarray, counts: np.ndarray, shared: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The log10 probability of each gram's last byte after the others.

    `grams` are distinct, `counts` how often each was learnt, possibly never. `shared` has the grams of
    `SHARED` context bytes of the whole corpus, with their counts.
    """
    known = counts > 0
    table = grams[known], counts[known].astype(np.float64)
    result = np.zeros(len(grams))
    ruled_out = np.zeros((2, len(grams)))  # count and number of the symbols tried before
    open_ = np.arange(len(grams))
    for order in range(ORDER, -1, -1):
        shorter = None
        if order:
            source = shared if order - 1 == SHARED else table
            shorter = _summed(_symbols(source[0], order - 1), source[1])
        own, n = table
        contexts, of = np.unique(own >> np.uint64(8), return_inverse=True)
        totals, symbols = np.bincount(of, n, len(contexts)), np.bincount(of, minlength=len(contexts))
        asked = _symbols(grams[open_], order)
        context = _find(contexts, asked >> np.uint64(8))
        seen = np.flatnonzero(context >= 0)
        rows, context = open_[seen], context[seen]
        total, fresh = totals[context] - ruled_out[0, rows], symbols[context] - ruled_out[1, rows]
        place = _find(own, asked[seen])
        hit = place >= 0
        result[rows[hit]] += np.log10((n[place[hit]] - 0.5) / total[hit])
        escaped = ~hit & (fresh > 0)
        result[rows[escaped]] += np.log10(fresh[escaped] / 2 / total[escaped])
        if shorter:
            # What a context's symbols count in its shorter context.
            excluded = np.bincount(of, shorter[1][_find(shorter[0], _symbols(own, order - 1))], len(contexts))
            ruled_out[0, rows], ruled_out[1, rows] = excluded[context], symbols[context]
            table = shorter
        else:
            ruled_out[1, rows] = symbols[context]
        left = np.ones(len(open_), bool)
        left[seen[hit]] = False
        open_ = open_[left]
    result[open_] -= np.log10(np.maximum(256 - ruled_out[1, open_], 1))
    return result


def _plain(words: Words) -> pa.Array:
    """Each text as its words, joined by one space."""
    flat = words.vocabulary.cast(pa.string()).take(pa.array(words.codes))
    return pc.binary_join(pa.ListArray.from_arrays(words.starts.astype(np.int32), flat), " ")


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(lengths, grams) of runs of texts: a gram for each byte and for the end of the text."""
    framed = pc.binary_join_element_wise(END * ORDER, texts, END, "").cast(pa.large_binary())
    offsets = np.frombuffer(framed.buffers()[1], np.int64)[framed.offset : framed.offset + len(framed) + 1]
    data = np.frombuffer(framed.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PART_BYTES, "right")) - 1)
        part = data[offsets[first] : offsets[last]].astype(np.uint64)
        keys = np.zeros(len(part) - ORDER, np.uint64)
        for i in range(ORDER + 1):
            keys |= part[ORDER - i : len(part) - i] << np.uint64(8 * i)
        kept = np.ones(len(keys), bool)
        begins = offsets[first + 1 : last] - offsets[first]
        for i in range(ORDER):
            kept[begins + i - ORDER] = False
        yield np.diff(offsets[first : last + 1]) - ORDER, keys[kept]
        first = last


def _buckets(keys: np.ndarray, count: int) -> np.ndarray:
    branch = np.where(keys >= WORD, keys, (keys >> np.uint64(8)) & np.uint64(0xFFFFFF))
    return (mix(branch) % np.uint64(count)).astype(np.int64)


class Block:
    """The distinct grams and words of some texts, and where each stands."""

    def __init__(self, words: Words, texts: pa.Array, buckets: int):
        self.parts, found = [], []
        for lengths, grams in _grams(texts):
            coded = pa.array(grams).dictionary_encode()
            found.append(coded.dictionary.to_numpy())
            self.parts.append((lengths, coded.indices.to_numpy()))
        self.words, self.hashes = words, words.hashes() | WORD
        used = np.flatnonzero(np.bincount(words.codes, minlength=len(self.hashes)))  # the vocabulary may hold an empty string that is no word
        keys = _distinct(np.concatenate([*found, self.hashes[used]]))
        bucket = _buckets(keys, buckets)
        order = np.argsort(bucket, kind="stable")
        self.keys, self.bucket, self.grams = keys, bucket[order], int(np.searchsorted(keys, WORD))
        self.order = order
        self.found = [np.searchsorted(keys, f) for f in found]
        self.of_word = np.minimum(np.searchsorted(keys, self.hashes), max(len(keys) - 1, 0))

    def counts(self, learnt: np.ndarray) -> np.ndarray:
        """How often each key occurs in the texts marked in `learnt`."""
        total, first = np.zeros(len(self.keys)), 0
        for (lengths, codes), place in zip(self.parts, self.found):
            weights = np.repeat(learnt[first : first + len(lengths)], lengths)
            total[place] += np.bincount(codes, weights, len(place))
            first += len(lengths)
        weights = np.repeat(learnt, np.diff(self.words.starts))
        np.add.at(total, self.of_word, np.bincount(self.words.codes, weights, len(self.of_word)))
        return total.astype(np.int64)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of all grams' values in each text."""
        result = []
        for (lengths, codes), place in zip(self.parts, self.found):
            ends = np.cumsum(lengths)
            running = np.concatenate([[0], np.cumsum(values[place][codes])])
            result.append(running[ends] - running[ends - lengths])
        return np.concatenate([*result, np.zeros(0)])


BLOCK = (
    "block long, bucket int, keys binary, counts binary, texts binary, sizes binary, ids binary, marks binary, "
    "learnt_texts long, learnt_words long"
)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [n for n, _ in fields])


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """One row after the other: a batch may hold the texts of many blocks, too much to copy at once."""
    for i in range(batch.num_rows):
        yield tuple(column[i].as_py() for column in batch.columns)


def _block_rows(part: pa.RecordBatch, number: int, buckets: int) -> list[pa.RecordBatch]:
    """A row (bucket -1) with the texts of a block, and rows with its keys for each bucket."""
    words = split_words(part.column(2))
    texts = _plain(words)
    held = part.column(1).to_numpy(zero_copy_only=False)
    ids = part.column(0)
    marks = held.astype(np.uint8) + ids.is_null().to_numpy(zero_copy_only=False)
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[0].as_buffer()
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    told = (pa.compress(joined, "zstd", asbytes=True), sizes.tobytes(), ids.fill_null(0).to_numpy().tobytes())
    learnt = int((~held).sum()), int(np.diff(words.starts)[~held].sum())
    first = _batch([(number, -1, None, None, *told, marks.astype(np.uint8).tobytes(), *learnt)], BLOCK)
    del joined
    block = Block(words, texts, buckets)
    keys, counts = block.keys[block.order], block.counts(~held)[block.order]
    cuts = np.flatnonzero(np.r_[True, np.diff(block.bucket) > 0, True])
    rows = [
        (number, int(block.bucket[a]), keys[a:b].tobytes(), counts[a:b].astype(np.int32).tobytes(), *[None] * 6)
        for a, b in zip(cuts[:-1], cuts[1:])
    ]
    return [first, _batch(rows, BLOCK)]


def _make_blocks(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The rows of all blocks."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, BLOCK_BYTES):
            number += 1
            yield from _block_rows(part, number, buckets)


def _shared_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, n): counts of the grams of short contexts, from rows (keys, counts)."""
    for batch in batches:
        keys = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int32)
        grams = (keys < WORD) & (counts > 0)
        found, n = _summed(_symbols(keys[grams], SHARED), counts[grams])
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))], ["gram", "n"])


ANSWER = "block long, bucket int, scores binary, counts binary, distinct long"


def _answer(batches: Iterator[pa.RecordBatch], shared: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """For each row of keys the grams' scores and the words' counts in the corpus; rows come by bucket."""

    def answers(rows: list[tuple]) -> pa.RecordBatch:
        keys = [np.frombuffer(r[2], np.uint64) for r in rows]
        distinct, counts = _summed(np.concatenate(keys), np.concatenate([np.frombuffer(r[3], np.int32) for r in rows]))
        grams = int(np.searchsorted(distinct, WORD))
        scores = score_grams(distinct[:grams], counts[:grams], shared).astype(np.float32)
        counts, known = counts.astype(np.int64), int((counts[grams:] > 0).sum())
        told = []
        for row, own in zip(rows, keys):
            at = np.searchsorted(distinct, own)
            told.append((row[0], row[1], scores[at[at < grams]].tobytes(), counts[at[at >= grams]].tobytes(), known))
            known = 0
        return _batch(told, ANSWER)

    held: list[tuple] = []
    for batch in batches:
        for row in _rows(batch):
            if held and held[0][1] != row[1]:
                yield answers(held)
                held = []
                release_memory()
            held.append(row)
    if held:
        yield answers(held)
        held = []
        release_memory()


def _score_blocks(batches: Iterator[pa.RecordBatch], buckets: int, room: float) -> Iterator[pa.RecordBatch]:
    """Sums over documents; each block's texts come first, then its answers by bucket."""

    def scored(text: tuple, answers: list[tuple]) -> pa.RecordBatch:
        sizes, ids = np.frombuffer(text[3], np.int64), np.frombuffer(text[4], np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        size = int(ends[-1])
        data = pa.decompress(text[2], size, "zstd") if size else pa.py_buffer(b"")
        texts = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(ends), data)
        words = split_words(texts, lower=False)
        block = Block(words, texts.cast(pa.string()), buckets)
        values = np.empty(len(block.keys))
        is_gram = block.order < block.grams
        values[block.order[is_gram]] = np.frombuffer(b"".join(a[0] for a in answers), np.float32)
        values[block.order[~is_gram]] = np.frombuffer(b"".join(a[1] for a in answers), np.int64)
        count = values[block.of_word][words.codes]
        told = [np.concatenate([[0], np.cumsum(v)])[words.starts] for v in (count > 0, np.log10((count + 0.1) / room))]
        marks = np.frombuffer(text[5], np.uint8)  # 2: held out for want of a doc_id
        columns = [
            pa.array(ids, mask=marks == 2),
            pa.array(marks > 0),
            pa.array(np.diff(words.starts)),
            pa.array(np.diff(told[0]).astype(np.int64)),
            pa.array(np.diff(told[1])),
            pa.array(block.sums(values)),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_words", "n_known", "base", "score"])

    text, answers = None, []
    for batch in batches:
        for row in _rows(batch):
            if row[1] < 0:
                if text:
                    yield scored(text, answers)
                    release_memory()
                text, answers = row, []
            else:
                answers.append(row[6:])
    if text:
        yield scored(text, answers)
        text, answers = None, []
        release_memory()


def score_texts(docs: DataFrame, held_out: str) -> DataFrame:
    """Log10 probabilities of every whole text, by this model and by word frequencies.

    The models learn from all documents that do not meet the SQL condition `held_out` on doc_id. A text
    is its words, A-Z lower-cased and one space apart, and then one end. `base_score` adds up the
    logarithms of the words' smoothed shares, `score` those of the bytes; `n_known` counts the tokens
    seen in training. NULL and empty texts are an end alone. Very long texts are scored whole. Repeated
    rows count as often as they occur; rows without a doc_id are scored but not learnt from. Other
    columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "language-model")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    held = F.coalesce(F.expr(held_out), F.lit(True))
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * width
    blocks = docs.select("doc_id", held.alias("held"), "text").mapInArrow(lambda rows: _make_blocks(rows, buckets), BLOCK)
    blocks = scratch.keep(blocks, "blocks")
    asked = blocks.where("bucket >= 0").select("block", "bucket", "keys", "counts")

    short = asked.select("keys", "counts").mapInArrow(_shared_counts, "gram long, n long")
    short = short.groupBy("gram").agg(F.sum("n").alias("n")).orderBy("gram").toArrow()
    shared = spark.sparkContext.broadcast((short["gram"].to_numpy().astype(np.uint64), short["n"].to_numpy().astype(np.float64)))
    by_bucket = asked.repartition(width, "bucket").sortWithinPartitions("bucket")
    answers = scratch.keep(by_bucket.mapInArrow(lambda rows: _answer(rows, shared.value), ANSWER), "answers")

    # The end of a text is a word of its own; every byte gram of it is counted above.
    texts, total = blocks.agg(F.sum("learnt_texts"), F.sum("learnt_words")).first()
    texts = texts or 0
    distinct = answers.agg(F.sum("distinct")).first()[0]
    total, distinct = (total or 0) + texts, (distinct or 0) + (texts > 0)
    room = total + 0.1 * (distinct + 1)

    held_texts = blocks.where("bucket < 0").select("block", "bucket", "texts", "sizes", "ids", "marks")
    told = answers.select("block", "bucket", "scores", "counts")
    together = held_texts.unionByName(told, allowMissingColumns=True)
    together = together.repartition(width, "block").sortWithinPartitions("block", "bucket")
    sums = together.mapInArrow(
        lambda rows: _score_blocks(rows, buckets, room),
        "doc_id long, held_out boolean, n_words long, n_known long, base double, score double",
    )
    return sums.select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10((texts + 0.1) / room))).alias("base_score"),
        "score",
    )
