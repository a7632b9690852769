"""Plan the bin packing of pieces into sequences from a histogram of piece lengths.

This is the linear grouping scheme of Fernandez de la Vega and Lueker, "Bin Packing Can Be Solved
within 1 + e in Linear Time" (1981):

1. Sort the large pieces and split them into groups of equal count. Round each length up to the
   maximum of its group, which leaves few distinct sizes.
2. Solve a linear program for how often to use each configuration of those sizes, using column
   generation (Gilmore and Gomory, 1961).
3. Replace the rounded sizes with actual pieces, which frees some capacity.
4. Pack the small pieces, and any large ones left after rounding the LP solution, using best fit.

Sequences with the same layout are run-length encoded. Neither the running time nor the plan size
therefore depends on the number of pieces, and a whole corpus is packed globally, not per shard.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

NUM_SIZE_GROUPS = 256
SMALL_PIECE_RATIO = 0.25

# The LP has converged once no configuration could save more than this fraction of the sequences.
_TOLERANCE = 1e-6
_PIVOTS_PER_SIZE = 200


class Placement(NamedTuple):
    """Assignment of ``n_pieces`` pieces of one ``length``, from ``first_rank`` within that length.

    They fill consecutive sequences, ``per_sequence`` in each, starting at position ``offset``.
    """

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


class PackingPlan(NamedTuple):
    placements: list[Placement]
    n_sequences: int


class _SequenceRun(NamedTuple):
    """A run of ``n`` consecutive sequences with the same remaining capacity, ``room``."""

    first: int
    n: int
    room: int


def plan_packing(
    counts: Mapping[int, int],
    capacity: int,
    groups: int = NUM_SIZE_GROUPS,
    small_share: float = SMALL_PIECE_RATIO,
) -> PackingPlan:
    """Pack the length histogram ``counts``. Pieces up to ``small_share * capacity`` are small."""
    if groups < 1 or not all(0 < length <= capacity for length in counts):
        raise ValueError(
            f"packing needs at least one group, and lengths from 1 to {capacity}"
        )
    packer = _Packer(capacity)
    large_counts = {
        length: n for length, n in counts.items() if length > small_share * capacity
    }
    size_classes = build_linear_groups(large_counts, groups)
    sizes = np.array(list(size_classes), int)
    pools = list(size_classes.values())
    demands = np.array([pool.total() for pool in pools], float)
    for configuration, multiplicity in solve_configuration_lp(sizes, demands, capacity):
        slots = [
            (pools[i], int(configuration[i])) for i in np.flatnonzero(configuration)
        ]
        if n := min(
            round(multiplicity), *(pool.total() // n_slots for pool, n_slots in slots)
        ):
            packer.substitute(
                [pool for pool, n_slots in slots for _ in range(n_slots)], n
            )
    for length in sorted(counts, reverse=True):
        packer.best_fit(length, counts[length] - packer.n_placed[length])
    return PackingPlan(packer.placements, packer.n_sequences)


def build_linear_groups(counts: Mapping[int, int], groups: int) -> dict[int, Counter]:
    """Map each rounded size to its actual length counts, merging groups with the same size."""
    per_group = -(-sum(counts.values()) // groups)
    size_classes = defaultdict(Counter)
    free_slots = 0
    for length, n in sorted(counts.items(), reverse=True):
        while n:
            if not free_slots:
                size, free_slots = length, per_group
            n_assigned = min(n, free_slots)
            size_classes[size][length] += n_assigned
            n = n - n_assigned
            free_slots = free_slots - n_assigned
    return dict(size_classes)


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, float]]:
    """Minimise the fractional sequence count, returning (configuration, multiplicity) pairs.

    Uses the revised simplex method, starting from single-size configurations. Every basis is a
    feasible packing, so hitting the pivot limit only affects optimality.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / basis.diagonal())
    candidates = basis[:0]
    # Perturb the demands, since equal demands would make most pivots degenerate.
    perturbed_demands = demands * np.random.default_rng(0).uniform(
        1, 1 + _TOLERANCE, len(sizes)
    )
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        if (values := candidates @ dual_prices).max(initial=0) <= 1 + _TOLERANCE:
            candidates = _solve_knapsack(sizes, dual_prices, capacity)
            if (values := candidates @ dual_prices).max() <= 1 + _TOLERANCE:
                break
        entering = candidates[values.argmax()]
        direction = inverse @ entering
        (eligible_rows,) = np.nonzero(direction > _TOLERANCE)
        leaving = eligible_rows[
            np.argmin(
                (inverse @ perturbed_demands)[eligible_rows] / direction[eligible_rows]
            )
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, entering
    return sorted(
        zip(basis, (inverse @ demands).clip(0).tolist()), key=lambda pair: -pair[1]
    )


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack for the highest-value configuration containing each size."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for capacities in np.array_split(
        np.arange(capacity + 1), capacity // sizes.min() + 1
    ):
        residual = capacities[:, None] - sizes
        candidate_values = np.where(residual >= 0, best_value[residual] + prices, 0)
        best_value[capacities] = candidate_values.max(axis=1, initial=0)
        last_added[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes))
    remaining = capacity - sizes
    while len(unfinished := np.flatnonzero(last_added[remaining] >= 0)):
        added = last_added[remaining[unfinished]]
        configurations[unfinished, added] += 1
        remaining[unfinished] -= sizes[added]
    return configurations


class _Packer:
    """Tracks the placements and the open sequence runs, sorted by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.placements: list[Placement] = []
        self.n_placed: Counter = Counter()
        self.n_sequences = 0
        self._runs: list[_SequenceRun] = []

    def substitute(self, slots: list[Counter], n: int) -> None:
        """Open ``n`` sequences and fill each slot from its pool of actual piece lengths."""
        runs = [self._open(n)]
        for pool in slots:
            runs = [filled for run in runs for filled in self._fill_slot(run, pool)]
        self._shelve(*runs)

    def best_fit(self, length: int, n: int) -> None:
        """Place ``n`` pieces where they leave the least free capacity, opening sequences as needed.

        A sequence that takes one piece remains the best fit for the next, so it is filled in bulk.
        """
        while n:
            index = bisect_left(self._runs, length, key=lambda r: r.room)
            fits = index < len(self._runs)
            run = (
                self._runs.pop(index)
                if fits
                else self._open(-(-n // (self.capacity // length)))
            )
            per_sequence = min(run.room // length, n)
            filled, remainder = self._put(
                run, min(run.n, n // per_sequence), length, per_sequence
            )
            n -= filled.n * per_sequence
            self._shelve(filled, remainder)

    def _fill_slot(self, run: _SequenceRun, pool: Counter) -> Iterator[_SequenceRun]:
        for length, available in pool.items():
            if n := min(run.n, available):
                filled, run = self._put(run, n, length, 1)
                pool[length] -= n
                yield filled

    def _open(self, n: int) -> _SequenceRun:
        self.n_sequences += n
        return _SequenceRun(self.n_sequences - n, n, self.capacity)

    def _put(
        self, run: _SequenceRun, n: int, length: int, per_sequence: int
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Add pieces to the first ``n`` sequences of a run and return (filled, remainder) runs."""
        rank_span = self.n_placed[length], n * per_sequence
        offset = self.capacity - run.room
        self.placements.append(
            Placement(length, *rank_span, run.first, per_sequence, offset)
        )
        self.n_placed[length] += n * per_sequence
        filled = _SequenceRun(run.first, n, run.room - length * per_sequence)
        return filled, _SequenceRun(run.first + n, run.n - n, run.room)

    def _shelve(self, *runs: _SequenceRun) -> None:
        for run in runs:
            if run.n and run.room:
                insort(self._runs, run, key=lambda r: r.room)
