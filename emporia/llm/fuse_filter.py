"""A static binary fuse filter: set membership in about 18 bits a key.

Each key's fingerprint is the XOR of three table cells in neighbouring
segments. Keys are peeled off in waves, each wave taking every key that is
alone in one of its cells, and the cells are then filled in reverse order.
"""

from __future__ import annotations

import math

import numpy as np

from emporia.llm.words import mix


class FuseFilter:
    """``key in filter`` for arrays of distinct 64-bit keys; wrong for about 1 in 65,536 others."""

    def __init__(self, seed: int, segments: int, length: int, cells: np.ndarray):
        self.seed, self.segments, self.length, self.cells = seed, segments, length, cells

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix(keys + np.uint64(self.seed * 0x9E3779B97F4A7C15 % 2**64))
        inner = mix(hashes)
        segment = ((hashes >> np.uint64(32)) * np.uint64(self.segments) >> np.uint64(32)).astype(np.int64)
        own = [(inner >> np.uint64(21 * i)).astype(np.int64) & (self.length - 1) for i in range(3)]
        places = np.stack([(segment + i) * self.length + own[i] for i in range(3)], axis=1)
        return places, (hashes & np.uint64(0xFFFF)).astype(np.uint16)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        n = max(len(keys), 2)
        length = 1 << min(18, max(2, int(math.log(n) / math.log(3.33) + 2.25)))
        factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        segments = max(1, math.ceil(n * factor / length) - 2)
        seed = 0
        while True:
            out = cls(seed, segments, length, np.zeros((segments + 2) * length, np.uint16))
            if out._fill(keys):
                return out
            seed += 1
            segments += seed % 4 == 0

    def _fill(self, keys: np.ndarray) -> bool:
        places, prints = self._places(keys)
        count = np.bincount(places.ravel(), minlength=len(self.cells))
        owners = np.zeros(len(self.cells), np.int64)
        np.add.at(owners, places.ravel(), np.repeat(np.arange(len(keys)), 3))
        waves, alone = [], np.flatnonzero(count == 1)
        while len(alone):
            who, where = np.unique(owners[alone], return_index=True)
            waves.append((who, alone[where]))
            touched = places[who].ravel()
            np.subtract.at(count, touched, 1)
            np.subtract.at(owners, touched, np.repeat(who, 3))
            touched = np.unique(touched)
            alone = touched[count[touched] == 1]
        if sum(len(who) for who, _ in waves) < len(keys):
            return False
        for who, cell in reversed(waves):
            a, b, c = places[who].T
            self.cells[cell] = prints[who] ^ self.cells[a] ^ self.cells[b] ^ self.cells[c]
        return True

    def has(self, keys: np.ndarray) -> np.ndarray:
        (a, b, c), prints = (x := self._places(keys))[0].T, x[1]
        return self.cells[a] ^ self.cells[b] ^ self.cells[c] == prints

    def to_bytes(self) -> bytes:
        return np.array([self.seed, self.segments, self.length], np.int64).tobytes() + self.cells.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> FuseFilter:
        return cls(*np.frombuffer(data, np.int64, 3).tolist(), np.frombuffer(data, np.uint16, offset=24))
