"""A grammar of a sequence by recompression, and how far equal parts of it extend.

Each level of the grammar names the level below it once more: first every block of
equal neighbours, then pairs of a left and a right symbol, which a bit of each
symbol's name tells. What a symbol stands for depends on its name alone, so equal
parts of the sequence get the same names except near their ends. Two places are
compared by climbing to the highest level whose symbols begin at both and match, and
by going down again where they differ: a few steps per level, whatever the length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from emporia.llm.words import mix

_BLOCK, _PAIR = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


@dataclass
class Side:
    """What a walk in one direction needs of each symbol: its child that comes first, and how many equal ones follow, itself included."""

    child: np.ndarray
    left: np.ndarray


class Grammar:
    """The levels of ``names`` (64-bit) one after the other; the first symbols are the sequence itself.

    The first and last name must occur nowhere else.
    """

    def __init__(self, names: np.ndarray):
        levels, parents, children, blocks, at, round_ = [], [], [(np.zeros(len(names), np.int32), np.zeros(len(names), np.int32))], [], 0, 0
        while True:
            n, round_ = len(names), round_ + 1
            starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
            sizes = np.diff(np.append(starts, n))
            place = np.arange(n) - np.repeat(starts, sizes)
            levels.append(names)
            blocks.append(((np.repeat(sizes, sizes) - place).astype(np.int32), (place + 1).astype(np.int32)))
            if n == 1:
                parents.append(np.array([at], np.int32))
                break
            block = np.where(sizes == 1, names[starts], mix(names[starts] * _BLOCK + sizes.astype(np.uint64)))
            side = (mix(block + np.uint64(round_)) >> np.uint64(40)) & np.uint64(1)
            paired = np.zeros(len(block), bool)
            paired[:-1] = side[:-1] < side[1:]
            head = np.ones(len(block), bool)
            head[1:] = ~paired[:-1]
            first = np.flatnonzero(head)
            following = block[np.minimum(first + 1, len(block) - 1)]
            names = np.where(paired[first], mix(block[first] * _PAIR + mix(following + _BLOCK)), block[first])
            parents.append((np.repeat(np.cumsum(head) - 1, sizes) + at + n).astype(np.int32))
            begins = starts[first]
            children.append(((begins + at).astype(np.int32), (np.append(begins[1:], n) - 1 + at).astype(np.int32)))
            at += n
        self.size = len(levels[0])
        self.names, self.parent = np.concatenate(levels), np.concatenate(parents)
        self.forward, self.backward = (Side(np.concatenate([c[i] for c in children]), np.concatenate([b[i] for b in blocks])) for i in (0, 1))

    def extend(self, a: np.ndarray, b: np.ndarray, step: int = 1) -> np.ndarray:
        """How many symbols of the sequence match from each place ``a`` and ``b != a`` on, to the right or (``step=-1``) to the left."""
        side = self.forward if step == 1 else self.backward
        out, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
        begin, a, b = a, a.astype(np.int64), b.astype(np.int64)
        while len(open_):
            up_a, up_b = self.parent[a], self.parent[b]
            climb = (side.child[up_a] == a) & (side.child[up_b] == b) & (self.names[up_a] == self.names[up_b]) & (up_a != up_b)
            equal = self.names[a] == self.names[b]
            both = np.minimum(side.left[a], side.left[b]) * step
            leaf = a < self.size
            done = ~climb & ~equal & leaf
            out[open_[done]] = (a[done] - begin[open_[done]]) * step
            a = np.where(climb, up_a, np.where(equal, a + both, side.child[a]))[~done]
            b = np.where(climb, up_b, np.where(equal, b + both, side.child[b]))[~done]
            open_ = open_[~done]
        return out
