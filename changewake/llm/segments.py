"""Find all maximal scoring segments of a sequence in linear time.

The method is from Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring
Subsequences" (1999).
"""

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int
    """Index of the nearest preceding candidate with a lower ``total_before``, or -1 if none."""


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the top-scoring segment and, recursively, those on either side, sorted by position."""
    prefix_sums = np.append(0.0, np.cumsum(scores))
    candidates: list[_Candidate] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start = i
        total_before = float(prefix_sums[i])
        total_after = float(prefix_sums[i + 1])
        lower_idx = len(candidates) - 1
        while True:
            while lower_idx >= 0 and candidates[lower_idx].total_before >= total_before:
                lower_idx = candidates[lower_idx].lower
            if lower_idx < 0 or candidates[lower_idx].total_after >= total_after:
                break
            previous = candidates[lower_idx]
            del candidates[lower_idx:]
            start = previous.start
            total_before = previous.total_before
            lower_idx = previous.lower
        candidates.append(
            _Candidate(start, i + 1, total_before, total_after, lower_idx)
        )
    return [Segment(c.start, c.end, c.total_after - c.total_before) for c in candidates]
