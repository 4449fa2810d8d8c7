"""Solve the cutting-stock problem by column generation, following Gilmore and Gomory (1961).

A *pattern* gives the number of items of each size in one bin. The input is a histogram of sizes, so the running time
depends on the bin capacity rather than the number of items.
"""

from typing import NamedTuple

import numpy as np

OPTIMALITY_GAP = 1e-5

_TOLERANCE = 1e-7


class PatternAllocation(NamedTuple):
    """A ``pattern`` and the number of ``bins`` that use it."""

    pattern: np.ndarray
    bins: int


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = OPTIMALITY_GAP
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (one per row) and fractional bin counts that meet ``demand``. ``sizes`` must be ascending.

    Uses the revised simplex method with one basis pattern per size. The dual prices are the item values of a knapsack
    subproblem, whose solutions enter the basis while their value exceeds one bin. Stops once the knapsack bound or the
    total-size bound shows that the solution is within the relative ``gap`` of the optimum.
    """
    # Perturb the demand slightly to prevent cycling among degenerate bases.
    perturbed_demand = demand + 1e-5 * (1 + np.random.default_rng(0).random(len(sizes)))
    patterns = _build_first_fit_basis(sizes, perturbed_demand, capacity)
    basis_inverse = _invert_upper_triangle(patterns.T)
    bins = np.maximum(basis_inverse @ perturbed_demand, 0)
    while bins.sum() * capacity > (1 + gap) * (demand @ sizes):
        candidates = find_best_patterns(
            sizes, dual_prices := basis_inverse.sum(axis=0), capacity
        )
        if (candidates @ dual_prices).max() <= 1 + gap:
            break
        while (
            candidate_values := candidates @ basis_inverse.sum(axis=0)
        ).max() > 1 + gap:
            entering = candidates[candidate_values.argmax()]
            direction = basis_inverse @ entering
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                (bins[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            step = bins[leaving] / direction[leaving]
            basis_inverse -= np.outer(direction, pivot_row)
            bins = np.maximum(bins - step * direction, 0)
            basis_inverse[leaving], bins[leaving], patterns[leaving] = (
                pivot_row,
                step,
                entering,
            )
    return patterns, np.maximum(basis_inverse @ demand, 0)


def find_best_patterns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, solving an unbounded knapsack by dynamic programming."""
    best_value = np.zeros(capacity + 1)
    counts = np.zeros((capacity + 1, len(sizes)))
    for subcapacity in range(sizes.min(), capacity + 1):
        candidate_values = np.where(
            sizes <= subcapacity, best_value[subcapacity - sizes] + dual_prices, -np.inf
        )
        if (
            candidate_values[best_item := candidate_values.argmax()]
            > best_value[subcapacity - 1]
        ):
            best_value[subcapacity], counts[subcapacity] = (
                candidate_values[best_item],
                counts[subcapacity - sizes[best_item]],
            )
            counts[subcapacity, best_item] += 1
        else:
            best_value[subcapacity], counts[subcapacity] = (
                best_value[subcapacity - 1],
                counts[subcapacity - 1],
            )
    return counts[capacity - sizes] + np.eye(len(sizes))


def solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[PatternAllocation]:
    """Return integer pattern allocations that meet ``demand`` exactly.

    The LP solution is rounded down, then rounded up where enough items remain, and re-solved for the residual demand.
    """
    allocations, residual_demand = [], demand.copy()
    while residual_demand.any():
        unmet_indices = np.flatnonzero(residual_demand)
        previous_count = len(allocations)
        patterns = np.zeros((len(unmet_indices), len(sizes)), np.int64)
        patterns[:, unmet_indices], bins = solve_lp_relaxation(
            sizes[unmet_indices], residual_demand[unmet_indices], capacity
        )
        integer_part, fraction = np.divmod(bins + _TOLERANCE, 1)
        fraction_order = np.argsort(-fraction, kind="stable")
        for pattern, max_bins in [
            *zip(patterns, integer_part),
            *zip(patterns[fraction_order], fraction[fraction_order].round()),
        ]:
            if n_bins := int(
                min(
                    max_bins,
                    (residual_demand[pattern > 0] // pattern[pattern > 0]).min(),
                )
            ):
                allocations.append(PatternAllocation(pattern, n_bins))
                residual_demand -= n_bins * pattern
        if len(allocations) == previous_count:
            allocations.append(
                PatternAllocation(
                    np.minimum(patterns[fraction_order[0]], residual_demand), 1
                )
            )
            residual_demand -= allocations[-1].pattern
    return allocations


def _build_first_fit_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build an initial feasible basis, largest size first.

    Each pattern covers the residual demand for one size and fills its free capacity with smaller sizes.
    """
    patterns = np.diag(capacity // sizes)
    residual_demand = demand.copy()
    for i in reversed(range(len(sizes))):
        bins = residual_demand[i] / patterns[i, i]
        free_capacity = capacity % sizes[i]
        for j in reversed(range(i)):
            if sizes[j] <= free_capacity and residual_demand[j] >= bins > 0:
                patterns[i, j] = min(
                    free_capacity // sizes[j], residual_demand[j] // bins
                )
                residual_demand[j] -= patterns[i, j] * bins
                free_capacity -= patterns[i, j] * sizes[j]
    return patterns


def _invert_upper_triangle(matrix: np.ndarray) -> np.ndarray:
    """Invert an upper triangular matrix by back substitution.

    OpenBLAS's multithreaded inverse can hang in a process that has forked, as PySpark's has.
    """
    inverse = np.eye(len(matrix))
    for i in reversed(range(len(matrix))):
        inverse[i] = (inverse[i] - matrix[i, i + 1 :] @ inverse[i + 1 :]) / matrix[i, i]
    return inverse
