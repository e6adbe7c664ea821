"""A minimal perfect hash over 128-bit keys, built and probed as whole arrays.

Each level has a bitmap about twice as long as its keys. A key that hashes to a bit alone is placed
there; keys that collide go on to the next level. A key's slot is the number of bits set before its
own, so n keys get the slots 0 to n - 1 and cost about four bits each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MIX = np.uint64(0xD6E8FEB86659FD93)
STEP = 0x9E3779B97F4A7C15


def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * STEP & 0xFFFFFFFFFFFFFFFF)
    value = (high ^ seed) * MIX
    value = (value ^ (value >> np.uint64(32)) ^ low) * MIX
    return ((value ^ (value >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    levels: list[np.ndarray]  # booleans, one per bit

    def __post_init__(self):
        placed = np.cumsum([0, *(level.sum() for level in self.levels)])
        self._ranks = [np.cumsum(level) - 1 + n for level, n in zip(self.levels, placed)]

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        """`high` and `low` are the halves of distinct keys."""
        levels = []
        while len(high):
            size = 2 * len(high) + 1
            place = _places(high, low, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            left = ~alone[place]
            high, low = high[left], low[left]
        return cls(levels)

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that was not built in gets any slot, or -1."""
        found = np.full(len(high), -1, np.int64)
        open_ = np.arange(len(high))
        for number, (level, rank) in enumerate(zip(self.levels, self._ranks)):
            place = _places(high[open_], low[open_], number, len(level))
            hit = level[place]
            found[open_[hit]] = rank[place[hit]]
            open_ = open_[~hit]
            if not len(open_):
                break
        return found

    def to_bytes(self) -> bytes:
        """All levels in one value, each after its number of bits."""
        return b"".join(len(x).to_bytes(8, "little") + np.packbits(x).tobytes() for x in self.levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        levels, at = [], 0
        while at < len(data):
            size = int.from_bytes(data[at : at + 8], "little")
            end = at + 8 + (size + 7) // 8
            levels.append(np.unpackbits(np.frombuffer(data[at + 8 : end], np.uint8), count=size).astype(bool))
            at = end
        return cls(levels)
