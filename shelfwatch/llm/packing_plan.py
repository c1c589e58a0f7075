"""Plan how to pack pieces into windows, using only the histogram of their lengths.

Lengths are rounded up into at most ``MAX_CLASSES`` buckets. All combinations of up to ``MAX_DEPTH`` buckets
that fill a window are enumerated, and non-negative least squares finds the repeat counts that best match
the histogram (Krell et al., "Efficient sequence packing without cross-contamination", 2021).
The counts are rounded and leftover pieces are packed greedily, first into the slack left by rounding lengths up.
The problem size depends only on the window, not on the corpus.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

MAX_CLASSES, MAX_DEPTH = 256, 3


class PackingPattern(NamedTuple):
    """Piece counts by length for one window, and the number of windows packed that way."""

    pieces: Counter[int]
    repeats: int


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``||matrix @ x - target||``, using the Lawson-Hanson active-set method."""
    solution = np.zeros(matrix.shape[1])
    active = np.zeros(0, int)
    tolerance = 1e-9 * np.abs(target).max(initial=0)
    for _ in range(3 * matrix.shape[1]):
        dual = (target - matrix[:, active] @ solution[active]) @ matrix
        dual[active] = 0
        if dual.max() <= tolerance:
            break
        active = np.append(active, entering := dual.argmax())
        while len(active):
            columns = matrix[:, active]
            current = solution[active]
            trial = np.linalg.solve(columns.T @ columns, target @ columns)
            if not (infeasible := trial <= 0).any():
                solution[active] = trial
                break
            updated = current + (trial - current) * np.min(
                current[infeasible] / (current[infeasible] - trial[infeasible])
            )
            solution[active] = np.where(updated > tolerance, updated, 0)
            active = active[updated > tolerance]
        if entering not in active:
            break
    return solution


def integer_partitions(
    total: int, depth: int, largest: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield every partition of ``total`` into at most ``depth`` positive integers, in descending order."""
    if not total:
        yield ()
    elif depth:
        for first in range(
            min(total, largest or total), math.ceil(total / depth) - 1, -1
        ):
            yield from (
                (first, *rest)
                for rest in integer_partitions(total - first, depth - 1, first)
            )


class _RemainingPieces:
    """Counts, by length, of the pieces not yet assigned to a pattern."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = Counter(histogram)
        self.lengths = sorted(length for length, n in histogram.items() if n)

    def longest_within(self, capacity: int, selected: Counter[int]) -> int:
        """Return the largest length within ``capacity`` that has a piece left beyond those ``selected``, or 0."""
        for i in reversed(range(bisect_right(self.lengths, capacity))):
            if self.counts[self.lengths[i]] > selected[self.lengths[i]]:
                return self.lengths[i]
        return 0

    def fill(self, capacity: int) -> Counter[int]:
        """Greedily select pieces that fit in ``capacity``, longest first."""
        selected = Counter()
        while length := self.longest_within(capacity, selected):
            selected[length] = min(capacity // length, self.counts[length])
            capacity -= length * selected[length]
        return selected

    def take(self, selected: Counter[int], max_repeats: float = math.inf) -> int:
        """Remove the selected pieces as many times as possible, up to ``max_repeats``, and return that count."""
        repeats = min(
            max_repeats, *(self.counts[length] // n for length, n in selected.items())
        )
        for length, n in selected.items():
            self.counts[length] -= n * repeats
            if not self.counts[length]:
                self.lengths.remove(length)
        return repeats


def _solve_pattern_counts(
    histogram: Mapping[int, int], window: int, bucket_width: int
) -> list[tuple[tuple[int, ...], int]]:
    """Return bucket combinations with rounded repeat counts, most frequent first. Bucket n ends at ``n * bucket_width``."""
    n_buckets = window // bucket_width
    demand = np.zeros(n_buckets + 2)
    for length, n in histogram.items():
        demand[math.ceil(length / bucket_width)] += n
    combinations = [
        combo
        for combo in integer_partitions(n_buckets, MAX_DEPTH)
        if demand[list(combo)].all()
    ]
    usage = np.zeros((len(demand), len(combinations)))
    for column, buckets in enumerate(combinations):
        np.add.at(usage[:, column], list(buckets), 1)
    repeats = np.rint(non_negative_least_squares(usage, demand))
    return [
        (combinations[i], int(repeats[i]))
        for i in np.argsort(-repeats, kind="stable")
        if repeats[i]
    ]


def _allocate_solved_patterns(
    remaining: _RemainingPieces, window: int
) -> Iterator[PackingPattern]:
    """Convert the solved bucket combinations into patterns of exact lengths, as long as matching pieces remain."""
    bucket_width = math.ceil(window / MAX_CLASSES)
    for buckets, repeats in _solve_pattern_counts(
        remaining.counts, window, bucket_width
    ):
        while repeats:
            selected = Counter()
            for bucket in buckets:
                length = remaining.longest_within(bucket * bucket_width, selected)
                selected[length if length > (bucket - 1) * bucket_width else 0] += 1
            if 0 in selected:
                break
            n_allocated = remaining.take(selected, repeats)
            repeats -= n_allocated
            yield PackingPattern(selected, n_allocated)


def plan_packing(histogram: Mapping[int, int], window: int) -> list[PackingPattern]:
    """Return patterns that use each piece in the histogram exactly once. Lengths must be from 1 to ``window``."""
    if not all(1 <= length <= window for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {window}.")
    remaining, plan = _RemainingPieces(histogram), []
    for pieces, repeats in list(_allocate_solved_patterns(remaining, window)):
        while repeats and (extra := remaining.fill(window - sum(pieces.elements()))):
            plan.append(PackingPattern(pieces + extra, remaining.take(extra, repeats)))
            repeats -= plan[-1].repeats
        if repeats:
            plan.append(PackingPattern(pieces, repeats))
    while pieces := remaining.fill(window):
        plan.append(PackingPattern(pieces, remaining.take(pieces)))
    return plan
