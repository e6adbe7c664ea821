"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

The words are laid into two tries, forward and reversed, whose nodes are numbered. A word with one
character skipped is a pair of nodes, what stands before it and what comes after it, and so is the
word with a gap between two characters. Two words with the same pair for a skipped character differ
in that character; a gap of one word that equals a skipped character of another is an insertion. So
all neighbours come from grouping by pairs of numbers. A group holds one word at most for the gap and
one for each character of the alphabet.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.batches import slices
from marketspark.sources.scratch import Scratch

LETTERS = regex.compile("[A-Za-zÀ-ÿ]+")
#: Words of fewer characters or occurrences are left out.
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: A variant's form occurs at least so many times as often.
LEAST_RATIO = 5
#: Words of a trie that one bucket numbers.
BUCKET_WORDS = 50_000
BATCH_BYTES = 4 << 20
#: Distinct words counted in a task before they are passed on.
HELD_WORDS = 200_000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter[str] = Counter()

    def told() -> pa.RecordBatch:
        words = [w for w in held if len(w) >= LEAST_LENGTH]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([held[w] for w in words], pa.int64())], ["word", "n"])

    for batch in batches:
        for part in slices(batch, BATCH_BYTES):
            for text in pc.ascii_lower(part.column(0).drop_null()).to_pylist():
                held.update(LETTERS.findall(text))
            if len(held) > HELD_WORDS:
                yield told()
                held.clear()
    yield told()


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): all words of the column `text`, A-Z lower-cased, that are long and frequent enough."""
    counted = docs.select("text").mapInArrow(_count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _number_nodes(words: DataFrame, spelling: str, nodes: str, n_words: int) -> DataFrame:
    """Add the numbers of the trie nodes that each word passes, the root first.

    Some of the words, one for `BUCKET_WORDS`, cut the sorted words into buckets. A node that several
    buckets pass is a beginning of such a cut, so these have their numbers beforehand; all others are
    numbered within their bucket.
    """
    keyed = words.withColumn("__key", F.expr(spelling))
    picked = keyed.select("__key").orderBy(F.xxhash64("__key"), "__key").limit(n_words // BUCKET_WORDS).collect()
    cuts = sorted(r[0] for r in picked)
    known = {p: i for i, p in enumerate(sorted({c[:i] for c in [*cuts, ""] for i in range(len(c) + 1)}))}
    shared = words.sparkSession.sparkContext.broadcast((cuts, known))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in keyed.schema.fields]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts, _ = shared.value
        for batch in batches:
            bucket = [bisect_right(cuts, key) for key in batch.column("__key").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bucket, pa.int64())], [*batch.schema.names, "__bucket"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, known = shared.value
        last, path, bucket, next_ = "", [known[""]], -1, 0
        for batch in batches:
            paths = []
            for key, own in zip(batch.column("__key").to_pylist(), batch.column("__bucket").to_pylist()):
                if own != bucket:
                    last, path, bucket, next_ = "", path[:1], own, (own + 1) << 36
                same = len(commonprefix((last, key)))
                path = path[: same + 1]
                for i in range(same + 1, len(key) + 1):
                    node = known.get(key[:i])
                    if node is None:
                        node, next_ = next_, next_ + 1
                    path.append(node)
                last = key
                paths.append(path)
            names = batch.schema.names
            kept = [c for c, name in zip(batch.columns, names) if not name.startswith("__")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(paths, pa.list_(pa.int64()))], [n for n in names if not n.startswith("__")] + [nodes]
            )

    dealt = keyed.mapInArrow(deal, ", ".join([*fields, "__bucket long"]))
    width = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.repartition(width, "__bucket").sortWithinPartitions("__bucket", "__key")
    return dealt.mapInArrow(number, ", ".join([*fields[:-1], f"`{nodes}` array<long>"]))


def _neighbours(numbered: DataFrame) -> DataFrame:
    """(word, n_near, best): partial counts of near words and the best of them, as (-n, word)."""
    # kind 0: a gap; 1: a skipped character that begins a row of equal ones; 2: another skipped one.
    # Skipping any character of such a row gives the same word, so only the first meets gaps.
    length = F.length("word")
    skipped = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.struct(
            F.element_at("before", i).alias("before"),
            F.element_at("after", length - i + 1).alias("after"),
            F.when((i > 1) & (F.substring("word", i, F.lit(1)) == F.substring("word", i - 1, F.lit(1))), 2)
            .otherwise(1)
            .alias("kind"),
        ),
    )
    gaps = F.transform(
        F.sequence(F.lit(0), length),
        lambda i: F.struct(
            F.element_at("before", i + 1).alias("before"), F.element_at("after", length - i + 1).alias("after"), F.lit(0).alias("kind")
        ),
    )
    keys = numbered.select("word", "n", F.explode(F.concat(skipped, gaps)).alias("k"))
    member = F.struct((-F.col("n")).alias("rank"), "word", F.col("k.kind").alias("kind"))
    groups = keys.groupBy("k.before", "k.after").agg(F.collect_list(member).alias("members")).where("size(members) > 1")
    near = F.filter(
        "members",
        lambda other: (other["word"] != F.col("own.word"))
        & ((F.col("own.kind") + other["kind"] == 1) | ((F.col("own.kind") > 0) & (other["kind"] > 0))),
    )
    found = groups.select("members", F.explode("members").alias("own")).select("own.word", near.alias("near"))
    best = F.array_min(F.transform("near", lambda x: F.struct(x["rank"].alias("rank"), x["word"].alias("word"))))
    return found.where("size(near) > 0").select("word", F.size("near").cast("long").alias("n_near"), best.alias("best"))


def group_variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of at least six characters and five occurrences.

    Words are runs of Latin letters, A-Z lower-cased, counted over whole texts. `n_near` counts the
    words that differ by exactly one inserted, deleted or replaced character. The most frequent of
    them, of equal ones the first by code point, is the word's `form` if it occurs at least five times
    as often; `root` is where following forms ends, the word itself without a form. Repeated rows count
    as often as they occur; NULL and empty texts have no words; very long texts and words are taken
    whole. Other columns are ignored; an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "spelling-variants")
    words = scratch.keep(count_words(docs), "words")
    n_words, most = words.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()
    numbered = _number_nodes(words, "word", "before", n_words)
    numbered = _number_nodes(numbered, "reverse(word)", "after", n_words)
    near = _neighbours(scratch.keep(numbered, "nodes"))
    alone = words.select("word", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<rank:long,word:string>").alias("best"), "n")
    joined = near.withColumn("n", F.lit(None).cast("long")).unionByName(alone)
    found = joined.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    has_form = -F.col("best.rank") >= LEAST_RATIO * F.col("n")
    found = scratch.keep(
        found.select(
            "word",
            F.when(has_form, F.col("best.word")).alias("form"),
            "n",
            "n_near",
            F.when(has_form, -F.col("best.rank")).alias("form_n"),
        ),
        "forms",
    )
    # Counts grow fivefold at each step, so chains are short; each round doubles the steps taken.
    steps = math.log(max(most / LEAST_COUNT, 1), LEAST_RATIO)
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = roots.select(F.col("word").alias("through"), F.col("root").alias("end"))
        roots = roots.join(further, F.col("root") == F.col("through"), "left")
        roots = scratch.keep(roots.select("word", F.coalesce("end", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
