"""A signature tree for Jaccard similarity self-joins over a bounded batch of sets."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, combinations_with_replacement, product

import numpy as np

LEAF_SETS = 16
FAN_OUT = 4


@dataclass(eq=False)
class _Node:
    members: np.ndarray
    bitmap: np.ndarray
    smallest: int
    largest: int
    children: Sequence["_Node"]


class SignatureTree:
    """An index whose nodes store the bitwise OR of their sets' bitmaps and the range of set sizes.

    Each token that occurs in at least two sets gets its own bit. The popcount of two nodes' common
    bits is therefore an upper bound on the overlap between their sets, and is exact for single sets.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(tokens) for tokens in sets])
        self._bitmaps = _bitmaps(sets, self.sizes)
        # Similar sets tend to have the same lowest shared token; sort by it to keep bitmaps sparse.
        first_word = (self._bitmaps != 0).argmax(axis=1)
        bits = self._bitmaps[np.arange(len(sets)), first_word]
        order = np.lexsort((self.sizes, bits & -bits, first_word))
        level = [
            self._leaf(order[i : i + LEAF_SETS]) for i in range(0, len(sets), LEAF_SETS)
        ]
        while len(level) > 1:
            level = [_build_parent(children) for children in batched(level, FAN_OUT)]
        self._root = level[0]

    def _leaf(self, members: np.ndarray) -> _Node:
        sizes = self.sizes[members].tolist()
        bitmap = np.bitwise_or.reduce(self._bitmaps[members])
        return _Node(members, bitmap, min(sizes), max(sizes), ())

    def leaf_pairs(
        self, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate leaf pairs, pruning node pairs whose sets cannot reach ``threshold``."""
        stack = [(self._root, self._root)]
        while stack:
            a, b = stack.pop()
            overlap = min(
                int(np.bitwise_count(a.bitmap & b.bitmap).sum()), a.largest, b.largest
            )
            if not _is_similar(
                overlap, max(a.smallest, overlap), max(b.smallest, overlap), threshold
            ):
                continue
            if not a.children:
                yield a.members, b.members
            elif a is b:
                stack.extend(combinations_with_replacement(a.children, 2))
            else:
                stack.extend(product(a.children, b.children))

    def links(self, threshold: Fraction) -> Iterator[tuple[int, int, int]]:
        """Yield the indices and intersection size of each pair of similar sets exactly once."""
        for left, right in self.leaf_pairs(threshold):
            yield from self._links_between(left, right, threshold)

    def components(self, threshold: Fraction) -> np.ndarray:
        """Label each set with the lowest index in its connected component.

        Leaf pairs whose members are already in a single component are skipped.
        """
        labels = np.arange(len(self.sizes))
        for left, right in self.leaf_pairs(threshold):
            if len({*labels[left].tolist(), *labels[right].tolist()}) == 1:
                continue
            for a, b, _ in self._links_between(left, right, threshold):
                if labels[a] != labels[b]:
                    labels[labels == max(labels[a], labels[b])] = min(
                        labels[a], labels[b]
                    )
        return labels

    def _links_between(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, int, int]]:
        common_bits = self._bitmaps[left, None] & self._bitmaps[right]
        overlaps = np.bitwise_count(common_bits).sum(axis=2, dtype=np.int64)
        is_match = _is_similar(
            overlaps, self.sizes[left, None], self.sizes[right], threshold
        )
        a, b = np.nonzero(np.triu(is_match, 1) if left is right else is_match)
        return zip(left[a].tolist(), right[b].tolist(), overlaps[a, b].tolist())


def _is_similar(overlap, size, other_size, threshold: Fraction):
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _build_parent(children: Sequence[_Node]) -> _Node:
    return _Node(
        np.concatenate([child.members for child in children]),
        np.bitwise_or.reduce([child.bitmap for child in children]),
        min(child.smallest for child in children),
        max(child.largest for child in children),
        children,
    )


def _bitmaps(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    _, token_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    bit_indices = (np.cumsum(is_shared) - 1)[token_ids[is_shared[token_ids]]].astype(
        np.uint64
    )
    set_indices = np.repeat(np.arange(len(sets)), sizes)[is_shared[token_ids]]
    bitmaps = np.zeros((len(sets), int(is_shared.sum()) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (set_indices, bit_indices // 64), np.uint64(1) << (bit_indices % 64)
    )
    return bitmaps
