"""A k-d tree over letter counts, and words one edit apart found with it.

Words are rows of a byte matrix, all of one length, one byte for each letter (Latin-1).
A vector of letter counts is a row of bits: one says whether a letter occurs, the next
whether it occurs twice, and so on, so vectors differ in as many bits as their counts
differ by.  Inserting or deleting a letter changes one count by 1 and replacing one changes
two, so a search needs to look only at boxes and words within a distance of 2.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Letters are counted modulo this; letters that share a count only bring words closer together.
LETTERS = 32
#: Numbers that hold the counts of a word, for words of this many letters each, and at most.
WIDTH_LETTERS, WIDTH = 24, 4
#: Largest change of the letter counts by one edit.
REACH = 2
#: Words of a leaf.
LEAF = 48
#: Pairs whose letters are compared at once.
PAIRS = 1 << 18


def letter_counts(words: np.ndarray, width: int) -> np.ndarray:
    """A column for each word: ``width`` 64-bit numbers, each with two more occurrences of every letter."""
    n, length = words.shape
    cell = (words & (LETTERS - 1)) + np.arange(n)[:, None] * LETTERS
    counts = np.bincount(cell.ravel(), minlength=n * LETTERS).reshape(n, LETTERS)
    bits = [np.packbits(counts > 2 * np.arange(width)[:, None, None] + more, axis=-1) for more in (0, 1)]
    return np.ascontiguousarray(np.concatenate(bits, -1)).view(np.uint64)[:, :, 0]


def width(length: int) -> int:
    """How many numbers tell words of ``length`` letters apart well."""
    return min(1 + length // WIDTH_LETTERS, WIDTH)


def _distance(low: np.ndarray, high: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How far vectors are from a box: what it has at least and they lack, and what they have beyond it."""
    return np.bitwise_count((low & ~counts) | (counts & ~high)).sum(0, dtype=np.int16)


class Node:
    """A box of letter counts: either two halves, or the ``members`` of a leaf."""

    def __init__(self, counts: np.ndarray, members: np.ndarray, leaf: int, box: tuple | None = None):
        """``box`` holds the smallest and greatest counts; without it, it is drawn around the members."""
        own = counts[:, members]
        self.members, self.halves = members, ()
        self.low, self.high = box or (np.bitwise_and.reduce(own, 1, keepdims=True),
                                      np.bitwise_or.reduce(own, 1, keepdims=True))
        if len(members) <= leaf:
            return
        some = np.ascontiguousarray(own[:, ::max(1, len(members) >> 10)].T)
        share = np.unpackbits(some.view(np.uint8), axis=1, bitorder="little").mean(0)
        column, place = divmod(int(np.abs(share - 0.5).argmin()), 64)
        bit = np.zeros_like(self.low)
        bit[column] = np.uint64(1 << place)
        more = (own[column] & bit[column]) > 0
        if more.any() and not more.all():
            boxes = ((self.low, self.high & ~bit), (self.low | bit, self.high)) if box else (None, None)
            self.halves = tuple(Node(counts, members[side], leaf, b) for side, b in zip((~more, more), boxes))

    def leaves(self) -> Iterator[Node]:
        if not self.halves:
            yield self
        for half in self.halves:
            yield from half.leaves()

    def near(self, counts: np.ndarray, which: np.ndarray, reach: int = REACH) -> Iterator[tuple[Node, np.ndarray]]:
        """Leaves whose box is within ``reach`` of some of the vectors ``which``, with those vectors."""
        which = which[_distance(self.low, self.high, counts[:, which]) <= reach]
        if len(which) and self.halves:
            for half in self.halves:
                yield from half.near(counts, which, reach)
        elif len(which):
            yield self, which


def one_edit_apart(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each word becomes the other one by one edit; the others are as long or one letter longer."""
    if words.shape[1] == others.shape[1]:
        return (words != others).sum(1) == 1
    ahead = np.logical_and.accumulate(words == others[:, :-1], 1).sum(1)
    behind = np.logical_and.accumulate((words == others[:, 1:])[:, ::-1], 1).sum(1)
    return ahead + behind >= words.shape[1]


def near_pairs(words: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of a word and another one that are one edit apart."""
    found = [np.zeros((2, 0), np.int64)]
    if len(words) and len(others):
        counts, other_counts = (letter_counts(side, width(words.shape[1])) for side in (words, others))
        tree = Node(other_counts, np.arange(len(others)), LEAF)
        waiting, size = [], 0
        for leaf, which in tree.near(counts, np.arange(len(words))):
            own = other_counts[:, None, leaf.members]
            i, j = np.nonzero(_distance(own, own, counts[:, which, None]) <= REACH)
            waiting.append((which[i], leaf.members[j]))
            size += len(i)
            if size > PAIRS:
                found.append(_verified(words, others, waiting))
                waiting, size = [], 0
        if waiting:
            found.append(_verified(words, others, waiting))
    i, j = np.concatenate(found, 1)
    return i, j


def _verified(words: np.ndarray, others: np.ndarray, pairs: list) -> np.ndarray:
    i, j = (np.concatenate(side) for side in zip(*pairs))
    right = one_edit_apart(words[i], others[j])
    return np.stack([i[right], j[right]])
