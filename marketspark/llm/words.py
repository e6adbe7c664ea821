"""Words and word shingles of text batches, computed on whole Arrow arrays at once.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return, with A-Z lower-cased. Every other character, other Unicode spaces included,
belongs to a word. NULL text has no words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE = " \t\n\x0b\x0c\r"
MIX = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(29)


@dataclass
class Words:
    """The words of a batch: document i holds `codes[starts[i]:starts[i + 1]]`, which index `vocabulary`."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each entry of the vocabulary."""
        entries = self.vocabulary.cast(pa.large_binary()).to_pylist()
        return np.fromiter(map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries))


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Split a string array into words and number the distinct ones."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = lists.flatten().dictionary_encode()
    codes = flat.indices.to_numpy().astype(np.int64)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0] if len(offsets) else 0
    blank = pc.index(flat.dictionary, pa.scalar("", flat.dictionary.type)).as_py()
    if blank >= 0:  # white space at either end of a text leaves an empty string
        kept = codes != blank
        offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
        codes = codes[kept]
    return Words(offsets, codes, flat.dictionary)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits may serve as a key."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> SHIFT)


def shingles(words: Words, width: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words, in text order, and where each document's runs start.

    With `short`, a document of fewer words gives its whole sequence as one shingle.
    """
    per_word = words.hashes()[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    counts = np.diff(words.starts)
    runs = np.maximum(counts - width + 1, 0)
    starts = np.concatenate([[0], np.cumsum(runs)]).astype(np.int64)
    first = np.repeat(words.starts[:-1] - starts[:-1], runs) + np.arange(starts[-1])
    rolled = np.zeros(len(first), np.uint64)
    for i in range(width):
        rolled = (rolled ^ (rolled >> SHIFT)) * MIX + per_word[first + i]
    rolled = mix(rolled)
    brief = np.flatnonzero((counts > 0) & (counts < width)) if short else []
    if len(brief) == 0:
        return rolled, starts
    whole = np.fromiter(
        (xxhash.xxh3_64_intdigest(per_word[words.starts[i] : words.starts[i + 1]].tobytes()) for i in brief),
        np.uint64,
        len(brief),
    )
    rolled = np.insert(rolled, starts[brief], whole)
    runs[brief] = 1
    return rolled, np.concatenate([[0], np.cumsum(runs)]).astype(np.int64)
