"""Linear-time algorithms for finding high-scoring contiguous segments of a sequence."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open index range `[start, end)` and its total score."""

    start: int
    end: int
    score: float


def find_best_segment(scores: Iterable[float]) -> Segment:
    """Return the maximum-sum segment (the first on ties), or an empty segment if no score is positive."""
    best_start = best_end = start = 0
    best_sum = current_sum = 0.0
    for end, score in enumerate(scores, 1):
        current_sum += score
        if current_sum <= 0:
            start, current_sum = end, 0.0
        elif current_sum > best_sum:
            best_start = start
            best_end = end
            best_sum = current_sum
    return Segment(best_start, best_end, best_sum)


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal scoring segments in a single pass, ordered by position.

    Equivalent to taking the maximum-sum segment and recursing on both sides of it.
    See Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences", 1999.
    Only positive scores can start or extend a segment, so the loop skips the rest.
    """
    prefix_sums = np.append(0.0, np.cumsum(scores))
    positive = np.flatnonzero(scores > 0)
    # Per candidate segment: start, end, the prefix sums at both, and the index of the last
    # candidate with a lower starting prefix sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for start, low, high in zip(
        positive.tolist(),
        prefix_sums[positive].tolist(),
        prefix_sums[positive + 1].tolist(),
    ):
        end, lower_idx = start + 1, len(stack) - 1
        while lower_idx >= 0:
            prev_start, _, prev_low, prev_high, prev_lower_idx = stack[lower_idx]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del stack[lower_idx:]
            lower_idx = prev_lower_idx
        stack.append((start, end, low, high, lower_idx))
    return [Segment(start, end, high - low) for start, end, low, high, _ in stack]
