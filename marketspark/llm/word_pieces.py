"""Count the pieces that greedy longest-match splitting gives, without making the pieces.

The vocabulary is a trie. Where a word leaves the trie, the failure link of its node says which node
the unmatched rest stands at, and a stored count says how many pieces were completed on the way. So
each character is read once. All distinct words of a batch advance together, one character a step.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketspark.llm.batches import with_columns
from marketspark.llm.bpe import byte_characters
from marketspark.llm.words import split_words

NOWHERE = -1


class PieceCounter:
    """An automaton over byte strings; the root is node 0."""

    def __init__(self, pieces: list[bytes]):
        children: list[dict[int, int]] = [{}]
        complete = {0: False}
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            complete[node] = bool(piece)
        self.failure = np.full(len(children), NOWHERE, np.int64)
        self.popped = np.zeros(len(children), np.int64)
        layer = [0]
        while layer:  # by depth, as links lead to nodes of less depth
            following = []
            for node in layer:
                for byte, child in children[node].items():
                    following.append(child)
                    if complete.get(child):
                        self.failure[child], self.popped[child] = 0, 1
                        continue
                    at, count = self.failure[node], self.popped[node]
                    while at != NOWHERE and byte not in children[at]:
                        count += self.popped[at]
                        at = self.failure[at]
                    if at != NOWHERE:
                        self.failure[child], self.popped[child] = children[at][byte], count
            layer = following
        edges = sorted((node << 8 | byte, child) for node, own in enumerate(children) for byte, child in own.items())
        self.edges = np.array([e for e, _ in edges], np.int64)
        self.targets = np.array([t for _, t in edges], np.int64)

    def _step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        keys = nodes << 8 | symbols
        at = np.minimum(np.searchsorted(self.edges, keys), len(self.edges) - 1)
        return np.where(self.edges[at] == keys, self.targets[at], NOWHERE)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Pieces of each word; a word that the vocabulary cannot spell is one unknown piece."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-lengths, kind="stable")
        symbols = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        begins = (np.cumsum(lengths) - lengths)[order]
        nodes = np.zeros(len(words), np.int64)
        counts = np.zeros(len(words), np.int64)
        known = np.ones(len(words), bool)
        longest = -lengths[order]
        for i in range(int(lengths.max(initial=0))):
            open_ = np.flatnonzero(known[: np.searchsorted(longest, -i, "left")])
            while len(open_):
                reached = self._step(nodes[open_], symbols[begins[open_] + i])
                nodes[open_[reached >= 0]] = reached[reached >= 0]
                open_ = open_[reached < 0]
                counts[open_] += self.popped[nodes[open_]]
                nodes[open_] = self.failure[nodes[open_]]
                known[open_[nodes[open_] == NOWHERE]] = False
                open_ = open_[nodes[open_] != NOWHERE]
        left = np.flatnonzero(known & (nodes > 0))
        while len(left):
            counts[left] += self.popped[nodes[left]]
            nodes[left] = self.failure[nodes[left]]
            known[left[nodes[left] == NOWHERE]] = False
            left = left[nodes[left] > 0]
        result = np.empty(len(words), np.int64)
        result[order] = np.where(known, counts, 1)
        return result


def vocabulary_pieces(file_text: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary file; those that begin a word start with a space."""
    characters = byte_characters()
    tokens = json.loads(file_text)["model"]["vocab"]
    return [bytes(characters[c] for c in t) for t in tokens if all(c in characters for c in t)]


def count_pieces(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """Add `n_words` and `n_pieces` of every whole text, replacing columns of these names.

    Words are runs of characters other than ASCII white space, with their case; each is split from
    the left into the longest pieces, the first of which may include a space before the word. NULL
    and empty texts have no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def prepare():
        counter = PieceCounter(shared.value)

        def count(texts: pa.Array) -> list[pa.Array]:
            words = split_words(texts, lower=False)
            entries = words.vocabulary.cast(pa.large_binary()).to_pylist()
            of_word = counter.count([b" " + w for w in entries])
            total = np.concatenate([[0], np.cumsum(of_word[words.codes])]) if len(words.codes) else np.zeros(1, np.int64)
            return [pa.array(np.diff(words.starts)), pa.array(np.diff(total[words.starts]))]

        return count

    return with_columns(docs, "text", "n_words long, n_pieces long", prepare)
