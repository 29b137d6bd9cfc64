"""Plan which segment sizes to pack into each window, using only their histogram (Krell et al., 2021).

Planning cost depends on the number of distinct sizes, not on the number of documents.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

PackingStrategy = tuple[int, ...]


def enumerate_exact_strategies(
    capacity: int, max_depth: int, min_size: int = 1
) -> Iterator[PackingStrategy]:
    """Yield every non-decreasing combination of at most ``max_depth`` sizes that sums to ``capacity``."""
    yield (capacity,)
    if max_depth > 1:
        for size in range(min_size, capacity // 2 + 1):
            yield from (
                (size, *rest)
                for rest in enumerate_exact_strategies(
                    capacity - size, max_depth - 1, size
                )
            )


def nonnegative_least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes ``||x @ columns - target||``, using the Lawson-Hanson active-set method."""
    solution = np.zeros(len(columns))
    passive_set = np.zeros(0, int)
    norms = np.linalg.norm(columns, axis=1)
    tolerance = 1e-9 * np.linalg.norm(target)
    for _ in range(3 * len(columns)):
        neg_gradient = (
            columns @ (target - solution[passive_set] @ columns[passive_set]) / norms
        )
        neg_gradient[passive_set] = 0
        entering = neg_gradient.argmax()
        if neg_gradient[entering] <= tolerance:
            break
        passive_set = np.append(passive_set, entering)
        while True:
            basis = columns[passive_set]
            current = solution[passive_set]
            trial = np.linalg.solve(basis @ basis.T, basis @ target)
            negative = np.flatnonzero(trial < 0)
            if not len(negative):
                solution[passive_set] = trial
                break
            step_sizes = current[negative] / (current[negative] - trial[negative])
            solution[passive_set] = np.maximum(
                current + step_sizes.min() * (trial - current), 0
            )
            leaving = negative[step_sizes.argmin()]
            solution[passive_set[leaving]] = 0
            passive_set = np.delete(passive_set, leaving)
        if entering not in passive_set:
            break
    return solution


def pack_nnls(
    histogram: Mapping[int, int], capacity: int, max_depth: int
) -> Counter[PackingStrategy]:
    """Return the repeat count of each exact-fit strategy: the rounded NNLS solution, capped by available segments."""
    strategies = list(enumerate_exact_strategies(capacity, max_depth))
    # Weight errors by size, since a short leftover segment fits almost anywhere.
    columns = np.array(
        [
            np.bincount(strategy, weights=strategy, minlength=capacity + 1)
            for strategy in strategies
        ]
    )
    target = np.array(
        [float(size * histogram.get(size, 0)) for size in range(capacity + 1)]
    )
    repeats = np.rint(nonnegative_least_squares(columns, target)).astype(int)

    remaining, plan = Counter(histogram), Counter()
    for index in sorted(np.flatnonzero(repeats), key=lambda index: -repeats[index]):
        required = Counter(strategies[index])
        num_windows = min(
            int(repeats[index]),
            *(remaining[size] // per_window for size, per_window in required.items())
        )
        plan[strategies[index]] = num_windows
        remaining.subtract(
            {size: num_windows * per_window for size, per_window in required.items()}
        )
    return +plan


def pack_best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Counter[PackingStrategy]:
    """Pack segments using best-fit decreasing, updating all windows with identical contents in one step."""
    by_free_space: dict[int, list[tuple[PackingStrategy, int]]] = defaultdict(list)
    by_free_space[capacity].append(((), sum(histogram.values())))
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space = next(
                free_space
                for free_space in range(size, capacity + 1)
                if by_free_space[free_space]
            )
            strategy, num_windows = by_free_space[free_space].pop()
            per_window = min(free_space // size, remaining)
            num_filled = min(num_windows, remaining // per_window)
            by_free_space[free_space - per_window * size].append(
                (strategy + (size,) * per_window, num_filled)
            )
            if num_filled < num_windows:
                by_free_space[free_space].append((strategy, num_windows - num_filled))
            remaining -= per_window * num_filled
    return Counter(
        {
            strategy: num_windows
            for group in by_free_space.values()
            for strategy, num_windows in group
            if strategy
        }
    )


def plan_packing(
    histogram: Mapping[int, int], capacity: int, max_depth: int
) -> Counter[PackingStrategy]:
    """Return packing strategies and their window counts, covering every segment in the histogram exactly once."""
    nnls_plan = pack_nnls(histogram, capacity, max_depth)
    residual = Counter(histogram)
    for strategy, num_windows in nnls_plan.items():
        for size in strategy:
            residual[size] -= num_windows
    return nnls_plan + pack_best_fit_decreasing(+residual, capacity)


def split_plan_by_padding(
    plan: Counter[PackingStrategy], capacity: int, max_padding: float
) -> tuple[Counter[PackingStrategy], Counter[int]]:
    """Return the strategies within the ``max_padding`` fraction, and a size histogram of the remaining segments."""
    accepted_plan = Counter()
    residual_histogram = Counter()
    for strategy, num_windows in plan.items():
        if capacity - sum(strategy) <= max_padding * capacity:
            accepted_plan[strategy] = num_windows
        else:
            for size in strategy:
                residual_histogram[size] += num_windows
    return accepted_plan, residual_histogram
