"""Bin packing over a histogram of lengths, using the configuration linear program (LP).

A *pattern* is a multiset of lengths that fits in one sequence. The LP chooses pattern counts that
cover the demand for every length with the fewest sequences. There are too many patterns to
enumerate, so it is solved by multiplicative weights: each length has a price that decays as its
demand is covered, and a knapsack subproblem finds the highest-value patterns at those prices. The
fractional solution is rounded, and best-fit decreasing packs the remaining pieces.

Runtime and plan size are bounded by the capacity, regardless of the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

Pattern = tuple[int, ...]
Plan = Counter[Pattern]

# Maximum fraction of any length's demand covered in one iteration.
_STEP_SIZE = 0.05
# Covering a length's full demand multiplies its price by exp(-_PRICE_DECAY).
_PRICE_DECAY = 0.3
# Patterns within this relative tolerance of the best value are used in the same iteration.
_SLACK = 0.005
_NUM_ITERATIONS = 600


def plan_packing(histogram: np.ndarray) -> Plan:
    """Choose patterns that hold exactly ``histogram[length]`` pieces of each length.

    The histogram's last index is the capacity. The LP solution is rounded with and without carry,
    and the plan with fewer sequences is returned.
    """
    solution = solve_configuration_lp(histogram)
    candidate_plans = (
        round_solution(histogram, solution, carry) for carry in (True, False)
    )
    return min(candidate_plans, key=Counter.total)


def solve_configuration_lp(histogram: np.ndarray) -> dict[Pattern, float]:
    """Return pattern weights that cover demand about evenly across lengths below the capacity."""
    lengths = np.flatnonzero(histogram[:-1])
    solution = defaultdict(float)
    if not len(lengths):
        return solution
    demand = np.maximum(histogram, 1)
    coverage = np.zeros(len(histogram))
    prices = np.zeros(len(histogram))
    for iteration in range(_NUM_ITERATIONS):
        excess_coverage = coverage[lengths] - coverage[lengths].min()
        prices[lengths] = lengths * np.exp(-_PRICE_DECAY * excess_coverage)
        patterns = _find_best_patterns(prices, lengths)
        pattern_idx = np.nonzero(patterns)[0]
        piece_lengths = patterns[patterns > 0]
        # Split each length's per-iteration budget among the patterns that contain it.
        weights = demand[patterns[:, 0]].astype(float)
        for _ in range(3):
            load = (
                np.bincount(piece_lengths, weights[pattern_idx], len(demand)) / demand
            )
            weights *= _STEP_SIZE / load[patterns].max(axis=1)
        coverage += (
            np.bincount(piece_lengths, weights[pattern_idx], len(demand)) / demand
        )
        # The first half of the iterations is a warm-up for the prices and is not accumulated.
        if iteration >= _NUM_ITERATIONS // 2:
            for pattern, weight in zip(
                np.sort(patterns)[:, ::-1].tolist(), weights.tolist()
            ):
                solution[tuple(filter(None, pattern))] += weight
    return solution


def round_solution(
    histogram: np.ndarray, solution: dict[Pattern, float], carry: bool
) -> Plan:
    """Round to integer pattern counts, limited by available pieces, and pack the rest by best fit.

    The solution is scaled to hold all tokens and rounded down. With ``carry``, each pattern's
    rounding remainder carries over to the next in sorted order, which is the most similar one.
    """
    remaining, plan = histogram.tolist(), Counter()
    total_tokens = int(histogram[:-1] @ np.arange(len(histogram) - 1))
    solution_tokens = sum(sum(pattern) * weight for pattern, weight in solution.items())
    fractional_count = 0.0
    for pattern, weight in sorted(solution.items(), reverse=True):
        fractional_count = (
            fractional_count * carry + weight * total_tokens / solution_tokens
        )
        if fractional_count >= 1:
            length_counts = Counter(pattern)
            n_sequences = min(
                int(fractional_count),
                *(remaining[length] // n for length, n in length_counts.items()),
            )
            fractional_count = min(fractional_count - n_sequences, 1.0)
            if n_sequences:
                plan[pattern] = n_sequences
                for length, n in length_counts.items():
                    remaining[length] -= n * n_sequences
    return best_fit_decreasing(np.array(remaining), plan)


def best_fit_decreasing(histogram: np.ndarray, initial_plan: Plan) -> Plan:
    """Add pieces to a plan, longest first, each to the fullest sequence that can fit it.

    Identical sequences are processed as a group, so runtime does not grow with the counts.
    """
    capacity = len(histogram) - 1
    by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    free_space_keys: list[int] = []

    def add_sequences(pattern: Pattern, n_sequences: int) -> None:
        if n_sequences and pattern:
            free_space = capacity - sum(pattern)
            if not by_free_space[free_space]:
                insort(free_space_keys, free_space)
            by_free_space[free_space].append((pattern, n_sequences))

    for pattern, n_sequences in initial_plan.items():
        add_sequences(pattern, n_sequences)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            idx = bisect_left(free_space_keys, length)
            if idx == len(free_space_keys):
                free_space, pattern, n_sequences = capacity, (), remaining
            else:
                free_space = free_space_keys[idx]
                pattern, n_sequences = by_free_space[free_space].pop()
                if not by_free_space[free_space]:
                    del free_space_keys[idx]
            pieces_per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // pieces_per_sequence)
            add_sequences(pattern + (length,) * pieces_per_sequence, n_filled)
            add_sequences(pattern, n_sequences - n_filled)
            remaining -= pieces_per_sequence * n_filled

    plan = Counter()
    for group in by_free_space.values():
        for pattern, n_sequences in group:
            plan[pattern] += n_sequences
    return plan


def _find_best_patterns(prices: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Solve an unbounded knapsack for the highest-value pattern containing each length.

    Return the patterns within ``_SLACK`` of the best value, as zero-padded rows.
    """
    capacity = len(prices) - 1
    best_value = np.zeros(capacity + 1)
    best_length = np.zeros(capacity + 1, np.int64)
    for size in range(lengths[0], capacity + 1):
        # Entry i combines a piece of length size - i with the best packing of the other i tokens.
        candidate_values = best_value[:size] + prices[size:0:-1]
        remainder = candidate_values.argmax()
        best_value[size], best_length[size] = (
            candidate_values[remainder],
            size - remainder,
        )
    pattern_values = prices[lengths] + best_value[capacity - lengths]
    columns = [lengths[pattern_values >= (1 - _SLACK) * pattern_values.max()]]
    free_space = capacity - columns[0]
    while (next_lengths := best_length[free_space]).any():
        # A zero-price length represents unused space, not a piece.
        columns.append(np.where(prices[next_lengths] > 0, next_lengths, 0))
        free_space -= next_lengths
    return np.column_stack(columns)
