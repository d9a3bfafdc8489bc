"""Plan sequence packing from a histogram of chunk lengths using non-negative least squares (NNLS).

A *pattern* is a combination of chunk lengths packed into one sequence. Pattern repeat counts are fitted to the
histogram and rounded, and the few remaining chunks are packed with best-fit decreasing (based on Krell et al.,
"Efficient Sequence Packing without Cross-contamination", 2021). Runtime and plan size depend on the sequence length,
not the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

from crivo.llm.arrays import find_run_offsets, concat_ranges

# Chunk lengths in descending order.
Pattern = tuple[int, ...]

# Caps the number of equations in the fit. For longer sequences, lengths are grouped into multi-token bins.
MAX_FITTED_LENGTHS = 2048

_SLOTS = 3

# The fit is rounded afterwards, so it only needs to be accurate to about one chunk. Best-fit packing handles the rest.
_WORKING_SETS = 40
_STEPS_PER_WORKING_SET = 150
_MIN_GAIN = 0.05

# Rounding offsets for repeat counts: nearest, floor, and floor minus one, which gives best-fit packing more options.
_ROUNDINGS = (0.5, 0.0, -1.0)


def plan_sequences(histogram: np.ndarray) -> dict[Pattern, int]:
    """Return patterns and repeat counts that pack exactly ``histogram[length]`` chunks of each length.

    The last index of the histogram is the sequence length.
    """
    capacity = len(histogram) - 1
    bin_width = -(-capacity // MAX_FITTED_LENGTHS)
    bin_indices = -(-np.arange(capacity + 1) // bin_width)
    binned_histogram = np.bincount(bin_indices, histogram)[: capacity // bin_width + 1]
    fitted = fit_repeats(binned_histogram)

    def build_rounded_plan(offset: float) -> dict[Pattern, int]:
        plan, remaining = Counter(), histogram.tolist()
        for pattern in sorted(fitted, reverse=True):
            plan.update(
                _allocate_sequences(
                    pattern, max(int(fitted[pattern] + offset), 0), bin_width, remaining
                )
            )
        return pack_best_fit(plan, remaining)

    return min(map(build_rounded_plan, _ROUNDINGS), key=lambda plan: sum(plan.values()))


def fit_repeats(histogram: np.ndarray) -> dict[Pattern, float]:
    """Fit non-negative repeat counts for full patterns, minimising the squared error against the histogram.

    The solution is sparse, so the solver uses a working set. Each round adds the patterns with the steepest descent
    and drops those whose repeat count has reached zero.
    """
    patterns = _FullPatterns(histogram > 0)
    target = np.append(0.0, histogram[1:])
    working_set = np.zeros((_SLOTS, 0), np.int64)
    repeats = np.zeros(0)
    residual = target
    for _ in range(_WORKING_SETS):
        candidates = patterns.steepest(residual)
        if not candidates.size:
            break
        working_set, unique_indices = np.unique(
            np.hstack([working_set, candidates]), axis=1, return_index=True
        )
        initial_repeats = np.append(repeats, np.zeros(candidates.shape[1]))[
            unique_indices
        ]
        repeats, residual = _run_projected_gradient(
            patterns.lengths[working_set],
            patterns.counts[working_set],
            target,
            initial_repeats,
        )
        working_set = working_set[:, repeats > 0]
        repeats = repeats[repeats > 0]
    fitted = Counter()
    for options, num_repeats in zip(working_set.T, repeats.tolist()):
        fitted[
            _as_pattern(patterns.lengths[options].repeat(patterns.counts[options]))
        ] += num_repeats
    return fitted


def pack_best_fit(
    plan: Mapping[Pattern, int], remaining: list[int]
) -> dict[Pattern, int]:
    """Add ``remaining[length]`` chunks of each length to a plan using best-fit decreasing bin packing."""
    capacity = len(remaining) - 1
    by_free_space = sorted(
        (capacity - sum(pattern), pattern, repeats) for pattern, repeats in plan.items()
    )
    by_free_space.append((capacity, (), sum(remaining)))
    for length in range(capacity, 0, -1):
        count = remaining[length]
        while count:
            free_space, pattern, repeats = by_free_space.pop(
                bisect_left(by_free_space, (length,))
            )
            per_sequence = min(free_space // length, count)
            num_updated = min(repeats, count // per_sequence)
            count -= per_sequence * num_updated
            insort(
                by_free_space,
                (
                    free_space - per_sequence * length,
                    _as_pattern(pattern + (length,) * per_sequence),
                    num_updated,
                ),
            )
            if num_updated < repeats:
                insort(by_free_space, (free_space, pattern, repeats - num_updated))
    final_plan = Counter()
    for _, pattern, repeats in by_free_space:
        final_plan[pattern] += repeats
    return {pattern: repeats for pattern, repeats in final_plan.items() if pattern}


def _as_pattern(lengths) -> Pattern:
    return tuple(sorted(map(int, lengths), reverse=True))


def _allocate_sequences(
    pattern: Pattern, repeats: int, bin_width: int, remaining: list[int]
) -> dict[Pattern, int]:
    """Allocate up to ``repeats`` sequences, subtracting their chunks from ``remaining`` in place.

    The lengths in ``pattern`` are in units of ``bin_width`` tokens.
    """
    allocated = {}
    while repeats:
        selected = Counter()
        for size in pattern:
            lengths = range(size * bin_width, (size - 1) * bin_width, -1)
            length = next(
                (length for length in lengths if remaining[length] > selected[length]),
                None,
            )
            if length is None:
                return allocated
            selected[length] += 1
        num_sequences = min(
            repeats, *(remaining[length] // count for length, count in selected.items())
        )
        for length, count in selected.items():
            remaining[length] -= num_sequences * count
        allocated[_as_pattern(selected.elements())] = num_sequences
        repeats -= num_sequences
    return allocated


def _run_projected_gradient(
    lengths: np.ndarray, counts: np.ndarray, target: np.ndarray, repeats: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run accelerated projected gradient descent and return the updated repeat counts and their residual.

    ``lengths`` and ``counts`` have one row per slot and one column per pattern.
    """

    def predict_histogram(weights: np.ndarray) -> np.ndarray:
        return np.bincount(lengths.ravel(), (counts * weights).ravel(), len(target))

    def negative_gradient(residual: np.ndarray) -> np.ndarray:
        return (counts * residual[lengths]).sum(axis=0)

    # These step sizes allow all patterns to be updated at once without overshooting.
    step_sizes = 1 / negative_gradient(predict_histogram(np.ones(len(repeats))))
    lookahead = repeats
    for step in range(_STEPS_PER_WORKING_SET):
        previous = repeats
        repeats = np.maximum(
            lookahead
            + step_sizes * negative_gradient(target - predict_histogram(lookahead)),
            0,
        )
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats, target - predict_histogram(repeats)


class _FullPatterns:
    """The search space of patterns that split a sequence into three slots, each filled exactly by observed lengths.

    A slot *option* is either empty or a single chunk. Since three short chunks cannot fill a sequence, it can also be
    several chunks of the same length, if that length is at most a quarter of the sequence. Option ``i`` consists of
    ``counts[i]`` chunks of length ``lengths[i]``.
    """

    def __init__(self, is_observed: np.ndarray):
        self._capacity = capacity = len(is_observed) - 1
        lengths = np.flatnonzero(is_observed[1:]) + 1
        max_counts = np.where(4 * lengths <= capacity, capacity // lengths, 1)
        self.lengths = np.append(0, lengths.repeat(max_counts))
        self.counts = np.append(0, concat_ranges(np.ones_like(max_counts), max_counts))
        self._sizes = self.lengths * self.counts
        # Size of the third slot, indexed by free space and second slot size; -1 if the second slot does not fit.
        self._third_sizes = np.maximum(
            np.subtract.outer(np.arange(capacity + 1), np.arange(capacity // 2 + 1)), -1
        )

    def steepest(self, residual: np.ndarray) -> np.ndarray:
        """For each length, return the slot options of up to two patterns that contain it and reduce the error fast."""
        gains = self.counts * residual[self.lengths]
        best = _argmax_by_group(self._sizes, gains)
        option_by_size = np.zeros(self._capacity + 2, np.int64)
        gain_by_size = np.full(self._capacity + 2, -np.inf)
        option_by_size[self._sizes[best]], gain_by_size[self._sizes[best]] = (
            best,
            gains[best],
        )

        second_gains = gain_by_size[: self._third_sizes.shape[1]]
        third_gains = gain_by_size[self._third_sizes]
        free_space = self._capacity - self._sizes
        candidates = []
        # Maximising total gain keeps selecting the same few lengths, so also maximise the smaller of the two gains.
        for scores in (
            second_gains + third_gains,
            np.minimum(second_gains, third_gains),
        ):
            second_sizes = scores.argmax(axis=1)[free_space]
            third_sizes = self._third_sizes[free_space, second_sizes]
            total_gains = gains + gain_by_size[second_sizes] + gain_by_size[third_sizes]
            first_options = _argmax_by_group(self.lengths, total_gains)
            first_options = first_options[total_gains[first_options] > _MIN_GAIN]
            candidates.append(
                [
                    first_options,
                    option_by_size[second_sizes[first_options]],
                    option_by_size[third_sizes[first_options]],
                ]
            )
        return np.sort(np.hstack(candidates), axis=0)


def _argmax_by_group(groups: np.ndarray, gains: np.ndarray) -> np.ndarray:
    order = np.lexsort((-gains, groups))
    return order[find_run_offsets(groups[order])[:-1]]
