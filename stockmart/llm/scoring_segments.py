"""Finds all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    start: int
    end: int
    score: float


def maximal_segments(
    scores: Iterable[tuple[int, float]], default_score: float
) -> list[Segment]:
    """Return, in order, the disjoint segments whose score no trimming or extension can improve.

    ``scores`` holds (position, positive score) pairs in ascending order of position. Every other
    position has ``default_score``, which must be negative. Segment ends are exclusive.
    """
    # Entries: start, end, the prefix sums at both, and the last earlier entry with a lower start sum.
    stack: list[tuple[int, int, float, float, int]] = []
    end_sum, end = 0.0, 0
    for position, score in scores:
        start, start_sum = position, end_sum + (position - end) * default_score
        end_sum, end = start_sum + score, position + 1
        index = len(stack) - 1
        while index >= 0:
            prev_start, _, prev_start_sum, prev_end_sum, back_pointer = stack[index]
            if prev_start_sum < start_sum:
                if prev_end_sum >= end_sum:
                    break
                start, start_sum = prev_start, prev_start_sum
                del stack[index:]
            index = back_pointer
        stack.append((start, end, start_sum, end_sum, index))
    return [
        Segment(start, end, end_sum - start_sum)
        for start, end, start_sum, end_sum, _ in stack
    ]
