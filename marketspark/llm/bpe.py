"""Byte-level BPE: texts to token ids and back, equal to the public `tokenizers` library.

A text is cut into pieces that never merge with each other. The distinct pieces of a batch are
encoded together: each row of a matrix holds one piece, and a segment tree over the ranks of its
adjacent pairs has the leftmost pair of lowest rank at its root. A merge changes three leaves, so
it costs a logarithmic number of tree nodes; rows drop out when their root holds no pair.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.batches import with_columns

#: How the byte-level tokenizers cut text before merging.
CUT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: A space inside or at the end of a longer run of white space, where tokens may span it.
SPANNING = r"[\t-\r\x{85}\pZ] ([\t-\r\x{85}\pZ]|\z)"
NO_PAIR = np.iinfo(np.int64).max
#: Cells of the largest matrix of pieces worked on at once.
CELLS = 1 << 18
#: Bytes of text or ids worked on at once; their pieces take many times as much memory.
PART_BYTES = 2 << 20


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """The merge rules and tokens of one byte-level vocabulary file (JSON text)."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        vocabulary = spec["model"]["vocab"]
        characters = byte_characters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left = np.array([vocabulary[a] for a, _ in pairs], np.int64)
        right = np.array([vocabulary[b] for _, b in pairs], np.int64)
        keys = (left << 32) | right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.of_byte = np.zeros(256, np.int64)
        for character, byte in characters.items():
            self.of_byte[byte] = vocabulary[character]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        tokens = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, i in vocabulary.items():
            known = all(c in characters for c in token)
            tokens[i] = bytes(characters[c] for c in token) if known else token.encode()
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.tokens = pa.array(tokens, pa.large_binary())
        marks = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.marks = regex.compile(f"({'|'.join(marks)})") if marks else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, NO_PAIR where they never merge."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.order[at], NO_PAIR)

    def merge(self, tokens: np.ndarray) -> None:
        """Apply all merges to each row in place; -1 pads rows and takes the place of merged tokens."""
        rows, width = tokens.shape  # a power of two
        bits = width.bit_length() - 1
        tree = np.full((rows, 2 * width), NO_PAIR, np.int64)

        def leaf(rank: np.ndarray, position: np.ndarray) -> np.ndarray:
            return np.where(rank == NO_PAIR, NO_PAIR, (rank << bits) | position)

        tree[:, width:-1] = leaf(self.ranks(tokens[:, :-1], tokens[:, 1:]), np.arange(width - 1))
        size = width // 2
        while size:
            tree[:, size : 2 * size] = np.minimum(
                tree[:, 2 * size : 4 * size : 2], tree[:, 2 * size + 1 : 4 * size : 2]
            )
            size //= 2
        # One more column on either side, so that an end of the row is a neighbour without a token.
        padded = np.full((rows, width + 2), -1, np.int64)
        padded[:, 1:-1] = tokens
        after = np.tile(np.arange(1, width + 3), (rows, 1))
        before = np.tile(np.arange(-1, width + 1), (rows, 1))
        row = np.arange(rows)
        while True:
            root = tree[row, 1]
            if (root == NO_PAIR).any():
                row, root = row[root != NO_PAIR], root[root != NO_PAIR]
            if not len(row):
                break
            here = (root & (width - 1)) + 1
            gone = after[row, here]
            following = after[row, gone]
            preceding = before[row, here]
            joined = self.merged[root >> bits]
            padded[row, here] = joined
            padded[row, gone] = -1
            after[row, here] = following
            before[row, following] = here
            tree[row, width + gone - 1] = NO_PAIR
            tree[row, width + here - 1] = leaf(self.ranks(joined, padded[row, following]), here - 1)
            inner = preceding > 0
            tree[row[inner], width + preceding[inner] - 1] = leaf(
                self.ranks(padded[row[inner], preceding[inner]], joined[inner]), preceding[inner] - 1
            )
            changed = np.concatenate([row, row, row[inner]])
            node = np.concatenate([here, gone, preceding[inner]]) - 1 + width
            for _ in range(bits):
                node >>= 1
                tree[changed, node] = np.minimum(tree[changed, 2 * node], tree[changed, 2 * node + 1])
        tokens[:] = padded[:, 1:-1]

    def encode_distinct(self, pieces: list[bytes]) -> pa.LargeListArray:
        """Token ids of each piece."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(lengths, kind="stable")
        widths = 1 << np.ceil(np.log2(np.maximum(lengths[order], 2))).astype(np.int64)
        counts = np.zeros(len(pieces), np.int64)
        parts = []
        at = 0
        while at < len(order):
            width = int(widths[at])
            end = min(np.searchsorted(widths, width, "right"), at + max(1, CELLS // width))
            chosen = order[at:end]
            held = np.frombuffer(b"".join(pieces[i] for i in chosen), np.uint8)
            filled = np.arange(width) < lengths[chosen][:, None]
            tokens = np.full((len(chosen), width), -1, np.int64)
            tokens[filled] = self.of_byte[held]
            self.merge(tokens)
            left = tokens >= 0
            counts[chosen] = left.sum(axis=1)
            parts.append(tokens[left].astype(np.int32))
            at = end
        starts = np.concatenate([[0], np.cumsum(counts[order])])
        lists = pa.LargeListArray.from_arrays(starts, np.concatenate([*parts, np.zeros(0, np.int32)]))
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return lists.take(pa.array(back))

    def encode_pieces(self, starts: np.ndarray, pieces: pa.Array) -> pa.LargeListArray:
        """Token ids of the texts whose pieces, in order, are `pieces[starts[i]:starts[i + 1]]`."""
        numbered = pieces.dictionary_encode()
        words: dict[str, int] = {}
        found, counts = [], []
        for piece in numbered.dictionary.to_pylist():
            cut = CUT.findall(piece)
            counts.append(len(cut))
            found += [words.setdefault(w, len(words)) for w in cut]
        of_word = self.encode_distinct([w.encode() for w in words])
        tokens = of_word.take(pa.array(found, pa.int64()))
        ends = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        of_piece = pa.LargeListArray.from_arrays(tokens.offsets.take(pa.array(ends)), tokens.values)
        tokens = of_piece.take(numbered.indices)
        return pa.LargeListArray.from_arrays(tokens.offsets.take(pa.array(starts)), tokens.values)

    def encode_uneven(self, texts: list[str]) -> pa.LargeListArray:
        """Texts with special tokens or runs of white space, each cut by the pattern as a whole."""
        counts, parts, special = [0], [], []
        for text in texts:
            for section in self.marks.split(text) if self.marks else [text]:
                if section in self.special:
                    special.append((len(parts), self.special[section]))
                    parts.append("")
                else:
                    parts += CUT.findall(section)
            counts.append(len(parts))
        lists = self.encode_pieces(np.arange(len(parts) + 1), pa.array(parts, pa.large_string()))
        if special:
            at, ids = map(np.array, zip(*special))
            offsets = lists.offsets.to_numpy()
            values = np.insert(lists.values.to_numpy(), offsets[at], ids).astype(np.int32)
            longer = np.zeros(len(offsets), np.int64)
            np.add.at(longer, at + 1, 1)
            lists = pa.LargeListArray.from_arrays(offsets + np.cumsum(longer), values)
        return pa.LargeListArray.from_arrays(lists.offsets.take(pa.array(counts)), lists.values)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; NULL counts as empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        uneven = pc.match_substring_regex(texts, SPANNING)
        for token in self.special:
            uneven = pc.or_(uneven, pc.match_substring(texts, token))
        even = texts.filter(pc.invert(uneven))
        # In even texts each space starts a token, so they can be cut there.
        split = pc.split_pattern(even, " ")
        starts = split.offsets.to_numpy()
        pieces = split.flatten()
        space = np.ones(len(pieces), bool)
        space[starts[:-1]] = False
        spaces = pa.array(["", " "], pa.large_string()).take(pa.array(space.astype(np.int64)))
        pieces = pc.binary_join_element_wise(spaces, pieces, pa.scalar("", pa.large_string()))
        lists = pa.concat_arrays(
            [self.encode_pieces(starts, pieces), self.encode_uneven(texts.filter(uneven).to_pylist())]
        )
        mask = uneven.to_numpy(zero_copy_only=False)
        place = np.where(mask, len(even) + np.cumsum(mask) - 1, np.cumsum(~mask) - 1)
        return lists.take(pa.array(place)).cast(pa.list_(pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; bytes that are no UTF-8 become U+FFFD, NULL becomes empty."""
        ids = ids.fill_null([]) if ids.null_count else ids
        flat = self.tokens.take(ids.flatten())
        offsets = ids.offsets.to_numpy().astype(np.int64)
        own = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1]
        ends = np.ascontiguousarray(own[offsets - offsets[0]])
        joined = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(ids), [None, pa.py_buffer(ends), flat.buffers()[2]]
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([b.decode("utf-8", "replace") for b in joined.to_pylist()], pa.string())



def _one(function: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], list[pa.Array]]:
    return lambda values: [function(values)]


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The text of a vocabulary file, from any storage that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text; NULL and empty texts have none.

    `vocabulary` is the text of a byte-level vocabulary file, a few megabytes of fixed size.
    Special tokens written out in a text get their own ids, as the library does by default.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return with_columns(
        docs, text, f"`{ids}` array<int>", lambda: _one(ByteBpe(shared.value).encode), PART_BYTES
    )


def decode(docs: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that a column of token ids stands for."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return with_columns(
        docs, ids, f"`{text}` string", lambda: _one(ByteBpe(shared.value).decode), PART_BYTES
    )


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add the column `text` encoded (`token_ids`) and decoded again (`decoded`), in one step.

    A worker thus holds the vocabulary once. See `encode` and `decode`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare() -> Callable[[pa.Array], list[pa.Array]]:
        coder = ByteBpe(shared.value)

        def there_and_back(texts: pa.Array) -> list[pa.Array]:
            ids = coder.encode(texts)
            return [ids, coder.decode(ids)]

        return there_and_back

    return with_columns(docs, "text", "token_ids array<int>, decoded string", prepare, PART_BYTES)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of its tokens and digests of their ids and of the decoded text."""
    return round_trip(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
