"""Drop lines that several documents share, keeping each in the document of the smallest id.

The lines found in several documents are indexed in shards: a minimal perfect hash gives each line
a slot in compact arrays of fingerprints, document counts and first documents. Documents never meet
each other's lines. Their line hashes stream past the arrays of one shard at a time; a shard that
is asked for often (a very common line) is copied, and its questions are dealt over the copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.batches import slices, with_columns
from marketspark.llm.perfect_hash import PerfectHash
from marketspark.sources.scratch import Scratch

WHITE = b" \t\n\x0b\x0c\r"
#: Shared lines in one shard of the index, about 1 MB of arrays.
SHARD_LINES = 50_000
#: Questions that one copy of a shard answers, about 3 MB. Questions thus outweigh the copied arrays.
SHARD_QUESTIONS = 100_000


def line_keys(text: str, shortest: int) -> list[int | None]:
    """A 128-bit key for each line, None where it has fewer than `shortest` code points.

    White space at both ends and the case of A-Z don't count.
    """
    keys: list[int | None] = []
    for line in text.encode("utf-8", "surrogatepass").lower().split(b"\n"):  # bytes: A-Z only
        line = line.strip(WHITE)
        long = len(line) >= 4 * shortest or len(line.decode("utf-8", "replace")) >= shortest
        keys.append(xxhash.xxh3_128_intdigest(line) if long else None)
    return keys


def _halves(keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
    whole = np.frombuffer(b"".join(k.to_bytes(16, "little") for k in keys), np.int64).reshape(-1, 2)
    return whole[:, 1], whole[:, 0]


def _document_lines(docs: DataFrame, shortest: int) -> DataFrame:
    """(high, low, doc_id): each distinct line key of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [
                    list({k for k in line_keys(t, shortest) if k is not None})
                    for t in part.column(1).to_pylist()
                ]
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(found)), [*map(len, found)])))
                high, low = _halves([k for keys in found for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(low), ids], ["high", "low", "doc_id"])

    present = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return present.mapInArrow(run, "high long, low long, doc_id long")


def _build_shards(lines: DataFrame) -> DataFrame:
    """One row of arrays per shard of `lines` (shard, high, low, n_docs, first_doc)."""

    def build(table: pa.Table) -> pa.Table:
        high, low, n_docs, first = (table[c].to_numpy() for c in ("high", "low", "n_docs", "first_doc"))
        index = PerfectHash.build(high.view(np.uint64), low.view(np.uint64))
        order = np.argsort(index.slots(high.view(np.uint64), low.view(np.uint64)))
        return pa.table(
            {
                "shard": table["shard"][:1],
                "levels": pa.array([index.to_bytes()], pa.binary()),
                "fingerprints": pa.array([low[order].tobytes()], pa.binary()),
                "counts": pa.array([np.minimum(n_docs[order], 2**32 - 1).astype(np.uint32).tobytes()], pa.binary()),
                "first_docs": pa.array([first[order].tobytes()], pa.binary()),
            }
        )

    return lines.groupBy("shard").applyInArrow(
        build,
        "shard long, levels binary, fingerprints binary, counts binary, first_docs binary",
    )


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer questions (shard, high, low, doc_id) from the arrays that come before them."""
    shard = index = None
    for batch in batches:
        shards = batch.column(0).to_numpy()
        starts = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]]) if len(shards) else []
        for start, end in zip(starts, [*starts[1:], len(shards)]):
            part = batch.slice(start, end - start)
            held = part.column(4).is_valid().to_numpy(zero_copy_only=False)
            if held.any():
                row = part.slice(int(np.flatnonzero(held)[0]), 1).to_pylist()[0]
                shard = row["shard"]
                index = PerfectHash.from_bytes(row["levels"])
                prints = np.frombuffer(row["fingerprints"], np.int64)
                counts = np.frombuffer(row["counts"], np.uint32)
                first = np.frombuffer(row["first_docs"], np.int64)
                part = part.filter(pa.array(~held))
            if shards[start] != shard or not part.num_rows:
                continue  # no line of this shard is in several documents
            high, low, doc = (part.column(i).to_numpy() for i in (1, 2, 3))
            slot = index.slots(high.view(np.uint64), low.view(np.uint64))
            repeated = (slot >= 0) & (prints[slot] == low) & (counts[slot] > 1) & (first[slot] != doc)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[repeated]) for x in (doc, high, low)], ["doc_id", "high", "low"]
            )


def repeated_lines(docs: DataFrame, shortest: int = 10) -> DataFrame:
    """(doc_id, keys): the keys of the lines that each document loses."""
    spark = docs.sparkSession
    scratch = Scratch(spark, "line-dedup")
    lines = scratch.keep(_document_lines(docs, shortest), "lines")
    shared = scratch.keep(
        lines.groupBy("high", "low")
        .agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where("first_doc < last_doc")
        .drop("last_doc"),
        "shared",
    )
    n_shards = 1 + shared.count() // SHARD_LINES
    shard = F.pmod("high", F.lit(n_shards))
    # Every line of every document is a question, most of them about lines that nobody shares.
    asked = lines.groupBy(shard.alias("shard")).agg(F.count("*").alias("n"))
    copies = asked.select("shard", F.ceil(F.col("n") / SHARD_QUESTIONS).alias("copies"))
    arrays = _build_shards(shared.withColumn("shard", shard))
    arrays = arrays.join(copies, "shard").withColumn(
        "copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))
    )
    # One row per shard, so one for each SHARD_LINES shared lines.
    questions = lines.withColumn("shard", shard).join(F.broadcast(copies), "shard")
    questions = questions.withColumn("copy", F.pmod(F.xxhash64("doc_id"), "copies"))
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = ["shard", "high", "low", "doc_id", "levels", "fingerprints", "counts", "first_docs", "copy"]
    answers = (
        arrays.unionByName(questions, allowMissingColumns=True)
        .select(columns)
        .repartition(width, "shard", "copy")
        .sortWithinPartitions("shard", "copy", F.col("levels").isNull())
        .drop("copy")
        .mapInArrow(_probe, "doc_id long, high long, low long")
    )
    return answers.groupBy("doc_id").agg(F.collect_list(F.struct("high", "low")).alias("keys"))


def drop_repeated_lines(docs: DataFrame, shortest: int = 10) -> DataFrame:
    """Documents without the lines that a document of a smaller id has too.

    A line's key is the line without white space at both ends and with A-Z lower-cased. Keys of at
    least `shortest` code points that occur in several documents keep their lines in the document of
    the smallest id only; all other lines stay, joined by line feeds. Adds `n_lines`, the number of
    lines before, and `n_dropped`, replacing columns of these names. NULL and empty texts have one
    empty line and become empty. Rows that repeat a doc_id count as one document; rows without a
    doc_id keep all their lines. Texts of any length are worked on whole. An empty table gives an empty one.
    """
    lost = repeated_lines(docs, shortest).select(F.col("doc_id").alias("__doc"), F.col("keys").alias("__keys"))
    joined = docs.join(lost, docs["doc_id"] == F.col("__doc"), "left").drop("__doc")
    joined = joined.withColumn("__both", F.struct("text", "__keys")).drop("__keys")

    def clean(both: pa.StructArray) -> list[pa.Array]:
        texts, n_lines, n_dropped = [], [], []
        for text, keys in zip(both.field(0).to_pylist(), both.field(1).to_pylist()):
            text = text or ""
            lines = text.split("\n")
            n_lines.append(len(lines))
            if keys:
                gone = {(k["high"] << 64) | (k["low"] & 0xFFFFFFFFFFFFFFFF) for k in keys}
                signed = (k if k is None or k < 1 << 127 else k - (1 << 128) for k in line_keys(text, shortest))
                lines = [line for line, key in zip(lines, signed) if key not in gone]
                text = "\n".join(lines)
            n_dropped.append(n_lines[-1] - len(lines))
            texts.append(text)
        return [pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]

    cleaned = with_columns(joined, "__both", "text string, n_lines long, n_dropped long", lambda: clean).drop("__both")
    return cleaned.select(*docs.columns, *[c for c in ("n_lines", "n_dropped") if c not in docs.columns])


def line_dedup_digests(docs: DataFrame) -> DataFrame:
    """Per document the lines before and dropped, and a digest of the text that is left."""
    return drop_repeated_lines(docs.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
