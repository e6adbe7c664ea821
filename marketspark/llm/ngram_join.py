"""Join documents whose sets of word shingles are nearly equal, and group them by these links.

Two sets of Jaccard similarity of at least 3/4 share a shingle among the first quarter of either,
in any order common to all documents. Rare shingles come first, so few sets meet:

1. The smallest set at a shingle leads it. Each set is compared with the leader that it meets most
   often; sets linked in this way need no further comparison with each other. Shingles at which
   exactly the same sets meet, as those of a shared passage do, count as one from then on.
2. Sets that meet but are not connected yet are dealt to tiles of neighbouring sizes. In a tile,
   bitmaps of hashed shingles bound each pair's overlap from above.
3. Pairs within the bound are decided by intersecting their sorted shingle arrays.

Each set is first paired with the few others of its tile that look most like it, which connects large
groups by few pairs. Tiles that had more pairs come again, for the sets still unconnected.

Equal sets count once throughout. No pair within the limit is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.batches import slices
from marketspark.llm.components import connected_components
from marketspark.llm.words import shingles, split_words
from marketspark.sources.scratch import Scratch

#: Least similarity, as 100 * intersection >= LEAST * union.
LEAST = 75
#: A shingle counts as common when it is in one of so many documents. There are at most this many
#: times the mean set size of them, so the list is safe to send to all executors.
COMMON = 1000
#: Most bits in the signature that a set brings to its tiles. It has one or two for each shingle: with
#: much fewer, unrelated sets would look alike.
BITS = 4096
#: Pairs are looked at again by signatures with room for their sets, of this many bits at most.
MOST_BITS = 1 << 16
#: Steps of size, each by the least similarity, that one band of tiles spans.
BAND = 6
#: Pairs that each set of a tile may ask for before groups are known.
PARTNERS = 8
#: Of the shingles at which a set meets others, so many go with it to its tiles. Two sets that share an
#: earlier one of these are compared there.
EARLIER = 16
#: Bits of the filter that picks documents for exact comparison.
FILTER_BITS = 1 << 23
#: Sets on each side of a tile.
TILE = 1000


def _sorted_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    hashes, starts = shingles(split_words(texts), width)
    return [np.unique(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:])]


def _set_id(values: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(values.tobytes())).view(np.int64))


def _bitmap(values: np.ndarray, each: int, most: int) -> bytes:
    """Hashed shingles as a bitmap of `each` to twice as many bits for each of them, but of `most` at most."""
    size = min(most, max(64, 1 << (each * len(values)).bit_length()))
    bits = np.zeros(size, bool)
    bits[(values & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def _distinct(sets: list[np.ndarray]) -> dict[int, np.ndarray]:
    return {_set_id(s): s for s in sets if len(s)}


def _survey(docs: DataFrame, width: int) -> DataFrame:
    """Rows (doc_id, n, set_id, bits, fine) of documents, and rows (shingle, n) of locally common shingles."""

    names = ["doc_id", "n", "set_id", "bits", "fine", "shingle"]

    def common(held: list[np.ndarray], docs: int) -> pa.RecordBatch:
        # Half the global share, as a common shingle may be a little rarer here.
        often = max(2, docs // (2 * COMMON))
        counted = np.zeros(1 << 20, np.int64)
        for part in held:
            counted += np.bincount((part >> np.uint64(44)).astype(np.int64), minlength=1 << 20)
        held = [part[counted[(part >> np.uint64(44)).astype(np.int64)] >= often] for part in held]
        found, counts = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
        found, counts = found[counts >= often], counts[counts >= often]
        nothing = [pa.nulls(len(found), t) for t in (pa.int64(), pa.int64(), pa.binary(), pa.binary())]
        return pa.RecordBatch.from_arrays(
            [nothing[0], pa.array(counts, pa.int64()), *nothing[1:], pa.array(found.view(np.int64))], names
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for part in slices(batch):
                sets = _sorted_sets(part.column(1), width)
                held.append(np.concatenate([*_distinct(sets).values(), np.zeros(0, np.uint64)]))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                        pa.array([_bitmap(s, 1, BITS) if len(s) else None for s in sets], pa.binary()),
                        pa.array([_bitmap(s, 2, MOST_BITS) if len(s) else None for s in sets], pa.binary()),
                        pa.nulls(len(sets), pa.int64()),
                    ],
                    names,
                )
            yield common(held, batch.num_rows)

    return docs.mapInArrow(run, "doc_id long, n long, set_id long, bits binary, fine binary, shingle long")


def _first_shingles(docs: DataFrame, common: tuple[np.ndarray, np.ndarray], width: int) -> DataFrame:
    """(shingle, set_id, n): the shingles of each set by which it can meet a similar one."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts = shared.value
        for batch in batches:
            for part in slices(batch):
                rows = []
                for set_id, values in _distinct(_sorted_sets(part.column(1), width)).items():
                    n = len(values)
                    needed = n - -(-n * LEAST // 100) + 1
                    at = np.minimum(np.searchsorted(frequent, values), max(len(frequent) - 1, 0))
                    known = frequent[at] == values if len(frequent) else np.zeros(n, bool)
                    first = values[~known][:needed]
                    if len(first) < needed:
                        late = np.lexsort((values[known], counts[at[known]]))
                        first = np.concatenate([first, values[known][late][: needed - len(first)]])
                    rows.append((set_id, n, first))
                taken = [len(r[2]) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([*(r[2] for r in rows), np.zeros(0, np.uint64)]).view(np.int64)),
                        pa.array(np.repeat(np.array([r[0] for r in rows], np.int64), taken)),
                        pa.array(np.repeat(np.array([r[1] for r in rows], np.int32), taken)),
                    ],
                    ["shingle", "set_id", "n"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "shingle long, set_id long, n int")


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shingle, leader, member, ...): each set beside the smallest one of similar size at its shingle.

    A set that leads others while smaller ones of similar size stand at its shingle is led by the next
    smaller one. Rows come sorted by shingle, size and set; only the last leader and the last set are
    carried from batch to batch.
    """
    carried = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        told = len(carried[0])
        rows = [np.concatenate([c, x.to_numpy().astype(np.int64)]) for c, x in zip(carried, batch.columns)]
        shingle, set_id, n = rows
        if not len(shingle):
            continue
        begins = np.r_[True, shingle[1:] != shingle[:-1]]
        new = begins.copy()
        while True:
            leader = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            outgrown = n * LEAST > n[leader] * 100
            # The first set too large for its leader leads the rest.
            first = outgrown & ~np.r_[False, outgrown[:-1] & (leader[1:] == leader[:-1])]
            if not first.any():
                break
            new |= first
        carried = [x[np.unique([leader[-1], len(leader) - 1])] for x in rows]
        before = np.maximum(np.arange(len(new)) - 1, 0)
        leader = np.where(new & ~begins & (n * LEAST <= n[before] * 100), before, leader)
        repeated = ~begins & (set_id == set_id[before])
        kept = (set_id != set_id[leader]) & ~repeated
        kept[:told] = False
        led = leader[kept]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (shingle[kept], set_id[led], n[led], set_id[kept], n[kept])],
            ["shingle", "leader", "leader_n", "member", "member_n"],
        )


def _distinct_meetings(met: DataFrame) -> DataFrame:
    """One shingle of those at which exactly the same sets meet; `shingles` tells how many these were."""
    groups = met.groupBy("shingle").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("leader", "member")).alias("sets"))
    kept = groups.groupBy("size", "sets").agg(F.min("shingle").alias("shingle"), F.count("*").alias("shingles"))
    return met.join(kept.select("shingle", "shingles"), "shingle")


def _least_overlap(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The intersection that two sets of these sizes need."""
    return -(-(n + m) * LEAST // (100 + LEAST))


def _most_overlap(n: np.ndarray, bits: np.ndarray, m: np.ndarray, others: np.ndarray) -> np.ndarray:
    """What two sets can share at most: a bit that only one has is a shingle that the other lacks."""
    lacking = np.bitwise_count(bits & ~others).sum(axis=-1, dtype=np.int64)
    lacked = np.bitwise_count(others & ~bits).sum(axis=-1, dtype=np.int64)
    return np.minimum(n - lacking, m - lacked)


def _folded(bitmaps: list[bytes], size: int) -> np.ndarray:
    """Bitmaps of `size` bytes or a multiple, brought to `size` bytes: a hash keeps its low bits."""
    whole = np.zeros((len(bitmaps), size), np.uint8)
    for row, bitmap in zip(whole, bitmaps):
        np.bitwise_or.reduce(np.frombuffer(bitmap, np.uint8).reshape(-1, size), axis=0, out=row)
    return whole.view(np.uint64)


def _likeliest(pairs: np.ndarray, likeness: np.ndarray, most: int) -> np.ndarray:
    """Whether each pair (row, row) is among the `most` likeliest ones of either row."""
    ends = pairs.T.ravel()
    order = np.argsort(ends << 20 | np.tile(((1 - likeness) * 1e6).astype(np.int64), 2))
    ends = ends[order]
    rank = np.arange(len(ends)) - np.searchsorted(ends, ends)
    chosen = np.zeros(len(pairs), bool)
    chosen[order[rank < most] % max(len(pairs), 1)] = True
    return chosen


def _met_before(shingle: np.ndarray, first: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether the first shingles of two sets have one in common that comes before the shingle of their tile."""
    common = (first[:, :, None] == others[:, None, :]).any(axis=2)
    return (common & (first < shingle[:, None])).any(axis=1)


def _compare_tiles(batches: Iterator[pa.RecordBatch], most: int | None) -> Iterator[pa.RecordBatch]:
    """(a, b): pairs of unconnected sets of a tile that their signatures leave possible.

    With `most`, only the likeliest of each set, and rows (shingle) for the tiles that had more.
    """

    def compare(rows: pa.RecordBatch) -> pa.RecordBatch:
        tile, side, set_id, root, n = (rows.column(c).to_numpy() for c in ("tile", "side", "set_id", "root", "n"))
        held = rows.column("bits").to_pylist()
        width = np.fromiter(map(len, held), np.int64, len(n))
        shingle = rows.column("shingle").to_numpy()
        first = rows.column("first").flatten().to_numpy().reshape(len(n), EARLIER)
        bitmaps = {}
        for size in np.unique(width).tolist():
            # The larger set of a pair has a signature of the same width or the next, which is twice that.
            at = np.flatnonzero((width == size) | (width == 2 * size))
            place = np.zeros(len(n), np.int64)
            place[at] = np.arange(len(at))
            bitmaps[size] = place, _folded([held[i] for i in at], size)
        found, likeness = [np.zeros((0, 2), np.int64)], [np.zeros(0)]
        row, step = np.arange(len(n)), 1
        while len(row):  # each row with the next one of its tile, then the one after, and so on
            row = row[row + step < len(n)]
            row = row[tile[row] == tile[row + step]]
            other = row + step
            less = (n[row] < n[other]) | ((n[row] == n[other]) & (set_id[row] < set_id[other]))
            small, large = np.where(less, row, other), np.where(less, other, row)
            open_ = (side[small] != 1) & (side[large] != 0) & (root[small] != root[large])
            open_ &= n[large] * LEAST <= n[small] * 100
            small, large = small[open_], large[open_]
            shared = np.zeros(len(small), np.int64)
            for size, (place, bits) in bitmaps.items():
                at = np.flatnonzero(width[small] == size)
                x, y = small[at], large[at]
                shared[at] = _most_overlap(n[x], bits[place[x]], n[y], bits[place[y]])
            near = shared >= _least_overlap(n[small], n[large])
            near[near] = ~_met_before(shingle[small[near]], first[small[near]], first[large[near]])
            found.append(np.stack([small[near], large[near]], axis=1))
            likeness.append(shared[near] / (n[small] + n[large])[near])
            step += 1
        pairs = np.concatenate(found)
        again = np.zeros(0, np.int64)
        if most is not None:
            chosen = _likeliest(pairs, np.concatenate(likeness), most)
            again = np.unique(shingle[pairs[~chosen, 0]])
            pairs = pairs[chosen]
        named = np.unique(set_id[pairs], axis=0)
        columns = [[*named[:, i].tolist(), *[None] * len(again)] for i in (0, 1)]
        columns.append([*[None] * len(named), *again.tolist()])
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "shingle"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tile = batch.column("tile").to_numpy()
        last = int(np.searchsorted(tile, tile[-1]))  # the last tile may go on in the next batch
        if last or (held and held[-1].column("tile")[0].as_py() != tile[0]):
            yield compare(pa.concat_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield compare(pa.concat_batches(held))


def _unconnected(met: DataFrame, labels: DataFrame, signatures: DataFrame, most: int | None) -> DataFrame:
    """(a, b, shingle): what `_compare_tiles` finds among sets that meet in a shingle."""
    sets = met.select("shingle", F.col("leader").alias("set_id"), F.col("leader_n").alias("n"))
    sets = sets.union(met.select("shingle", "member", "member_n")).distinct()
    rooted = sets.join(labels, sets["set_id"] == labels["node"], "left").drop("node")
    rooted = rooted.withColumn("root", F.coalesce("root", "set_id"))
    open_ = rooted.groupBy("shingle").agg(F.count("*").alias("size"), F.min("root").alias("r"), F.max("root").alias("s"))
    open_ = open_.where("r <> s").select("shingle", F.ceil(F.col("size") / TILE).alias("blocks"))
    met_at = F.sort_array(F.collect_list(F.struct("shingle", "blocks"))).alias("met_at")
    own = rooted.join(open_, "shingle").groupBy("set_id").agg(F.first("root").alias("root"), F.first("n").alias("n"), met_at)
    own = own.withColumn("first", F.slice("met_at", 1, EARLIER)["shingle"])
    # Shorter lists repeat their first shingle.
    own = own.withColumn("first", F.concat("first", F.array_repeat(F.col("first")[0], EARLIER - F.size("first"))))
    own = own.join(signatures, "set_id").select("set_id", "root", "n", "bits", "first", F.inline("met_at"))
    block = F.pmod(F.xxhash64("set_id"), "blocks")
    step = F.floor(F.log(F.col("n").cast("double")) / float(np.log(100 / LEAST) * (1 + 1e-9)))
    dealt = own.withColumns({"block": block, "step": step, "band": F.floor(step / BAND)})
    # Similar sets lie in the same step of sizes or the next: a set goes to its own band's tiles as
    # the smaller or the larger one (side 0, 1 or, where both blocks are its own, 2), and from the
    # lowest step of a band also to those of the band below, as the larger one.
    each = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    places = F.flatten(
        F.array(
            F.transform(each, lambda j: F.struct(
                F.col("band").alias("band"), F.col("block").alias("i"), j.alias("j"),
                F.when(j == F.col("block"), 2).otherwise(0).alias("side"))),
            F.transform(F.filter(each, lambda i: i != F.col("block")), lambda i: F.struct(
                F.col("band").alias("band"), i.alias("i"), F.col("block").alias("j"), F.lit(1).alias("side"))),
            F.transform(F.filter(each, lambda i: F.col("step") % BAND == 0), lambda i: F.struct(
                (F.col("band") - 1).alias("band"), i.alias("i"), F.col("block").alias("j"), F.lit(1).alias("side"))),
        )
    )
    dealt = dealt.select(
        "shingle", "set_id", "root", F.col("n").cast("long").alias("n"), "bits", "first", F.explode(places).alias("p")
    )
    tile = F.xxhash64("shingle", "p.band", "p.i", "p.j")
    tiles = dealt.select(tile.alias("tile"), "shingle", F.col("p.side").alias("side"), "set_id", "root", "n", "bits", "first")
    width = int(met.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = tiles.repartition(width, "tile").sortWithinPartitions("tile")
    return tiles.mapInArrow(lambda rows: _compare_tiles(rows, most), "a long, b long, shingle long").distinct()


def _possible(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """(a, b): the pairs whose fine signatures allow them to be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m = batch.column(2).to_numpy(), batch.column(4).to_numpy()
            bits, others = batch.column(3).to_pylist(), batch.column(5).to_pylist()
            size = np.fromiter((min(len(x), len(y)) for x, y in zip(bits, others)), np.int64, len(n))
            near = np.zeros(len(n), bool)
            for width in np.unique(size):
                at = np.flatnonzero(size == width)
                x, y = (_folded([side[i] for i in at], int(width)) for side in (bits, others))
                near[at] = _most_overlap(n[at], x, m[at], y) >= _least_overlap(n[at], m[at])
            yield batch.filter(pa.array(near)).select([0, 1])

    signed = pairs.join(signatures.toDF("a", "n", "bits"), "a").join(signatures.toDF("b", "m", "others"), "b")
    return signed.select("a", "b", "n", "bits", "m", "others").mapInArrow(run, "a long, b long")


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b): the pairs that are similar, by intersecting their shingles."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(100 * shared >= LEAST * (len(x) + len(y) - shared))
            yield batch.filter(pa.array(kept, pa.bool_())).select([0, 1])

    whole = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return whole.mapInArrow(similar, "a long, b long")


def _shingle_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(set_id, shingles): the sorted arrays of the documents named in `wanted` (doc_id), and a few more.

    A bitmap of hashed ids, of one megabyte at most, picks the documents without a join of their texts.
    """
    hashed = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1  # these functions count from one
    bits = wanted.groupBy(F.bitmap_bucket_number(hashed)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(hashed)))
    shared = docs.sparkSession.sparkContext.broadcast({bucket: bytes(b) for bucket, b in bits.collect()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = np.zeros(FILTER_BITS, bool)
        for bucket, held in shared.value.items():
            block = np.unpackbits(np.frombuffer(held, np.uint8), bitorder="little")
            chosen[(bucket - 1) * len(block) : bucket * len(block)] = block
        for batch in batches:
            for part in slices(batch.filter(pa.array(chosen[batch.column(0).to_numpy() - 1]))):
                sets = _distinct(_sorted_sets(part.column(1), width))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(sets), pa.int64()), pa.array([s.tobytes() for s in sets.values()], pa.binary())],
                    ["set_id", "shingles"],
                )

    return docs.select(hashed.alias("hashed"), "text").mapInArrow(run, "set_id long, shingles binary")


def near_copies(docs: DataFrame, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs`.

    A document's set holds its distinct runs of `width` words, or its whole sequence where it has
    fewer words. Documents link when 100 * intersection >= 75 * union; `component_id` is the smallest
    doc_id that links lead to. Documents without words have an empty set and link with nothing. Sets
    are told apart by 64-bit hashes. A row without a doc_id links with nothing.
    """
    scratch = Scratch(docs.sparkSession, "ngram-join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    present = docs.where("doc_id IS NOT NULL")
    survey = scratch.keep(_survey(present, width), "survey")
    members = survey.where("doc_id IS NOT NULL")
    first = members.where("n > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n", "bits", "fine")]
    )
    first = scratch.keep(first, "sets")
    signatures = first.select("set_id", "n", "fine")
    often = max(4, first.count() // COMMON)
    common = survey.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= often)
    common = common.toArrow()
    values, counts = common["shingle"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(values)

    keys = _first_shingles(present, (values[order], counts[order]), width)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_ = keys.repartition(partitions, "shingle").sortWithinPartitions("shingle", "n", "set_id")
    met = scratch.keep(
        sorted_.mapInArrow(_meet, "shingle long, leader long, leader_n long, member long, member_n long"), "met"
    )

    def sets_of(pairs: DataFrame) -> DataFrame:
        named = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
        return _shingle_sets(present, first.join(named, "set_id", "left_semi").select("doc_id"), width)

    def links_of(pairs: DataFrame) -> DataFrame:
        # The arrays take about as much room as the texts, so they go once they are compared.
        arrays = Scratch(docs.sparkSession, "shingles")
        links = scratch.keep(_links(pairs, arrays.keep(sets_of(pairs), "shingles")), "links")
        arrays.remove()
        return links

    met = scratch.keep(_distinct_meetings(met), "meetings")

    meetings = met.groupBy("member", "leader").agg(F.sum("shingles").alias("n"))
    led = meetings.groupBy("member").agg(F.max(F.struct("n", "leader")).alias("most"))
    pairs = led.select(F.col("most.leader").alias("a"), F.col("member").alias("b"))
    pairs = scratch.keep(_possible(pairs, signatures), "led")
    links = links_of(pairs)
    labels = connected_components(links, scratch)

    for most in (PARTNERS, None):
        found = scratch.keep(_unconnected(met, labels, first.select("set_id", "bits"), most), "tiles")
        pairs = scratch.keep(_possible(found.where("a IS NOT NULL").select("a", "b"), signatures), "pairs")
        links = links.union(links_of(pairs))
        labels = connected_components(links, scratch)
        met = met.join(found.where("shingle IS NOT NULL").select("shingle").distinct(), "shingle", "left_semi")

    rooted = first.select("set_id", "doc_id").join(labels, F.col("set_id") == F.col("node"), "left")
    rooted = scratch.keep(rooted.select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root")), "rooted")
    smallest = scratch.keep(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "components")
    named = scratch.keep(rooted.join(smallest, "root").select("set_id", "component_id"), "named")
    grouped = members.select("doc_id", "n", "set_id").join(named, "set_id", "left")
    grouped = grouped.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    without_id = _survey(docs.where("doc_id IS NULL"), width).where("shingle IS NULL")
    return grouped.unionByName(
        without_id.select("doc_id", F.col("n").alias("n_shingles"), F.lit(None).cast("long").alias("component_id"))
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Of each group of near copies the document of the smallest id; rows without a doc_id stay."""
    copies = near_copies(docs).where("component_id < doc_id").select(F.col("doc_id").alias("__copy")).distinct()
    return docs.join(copies, docs["doc_id"] == F.col("__copy"), "left_anti")
