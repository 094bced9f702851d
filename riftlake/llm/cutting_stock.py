"""Filling sequences from a histogram of piece sizes: cutting stock by column generation."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable selection of pieces that fits one sequence, by dynamic programming.

    `values` and `sizes` are per kind of piece; a kind can be taken repeatedly. Returns the value
    and how many of each kind are taken.
    """
    best = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        totals = values[fits] + best[room - sizes[fits]]
        if len(fits) and totals.max() > best[room - 1] + 1e-12:
            taken[room] = fits[totals.argmax()]
            best[room] = totals.max()
        else:
            best[room] = best[room - 1]
    counts, room = np.zeros(len(sizes), dtype=np.int64), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            counts[taken[room]] += 1
            room -= sizes[taken[room]]
    return best[capacity], counts


def solve_relaxed(sizes: np.ndarray, demand: np.ndarray, capacity: int, most_steps: int = 4000) -> tuple[np.ndarray, np.ndarray]:
    """Fewest sequences, in fractions, that hold `demand` pieces of each size.

    The linear program starts with patterns of one kind each. Its dual prices say what a piece of
    each kind is worth; the knapsack finds the pattern worth most, which enters the basis while it
    is worth more than one sequence. `most_steps` bounds the work: the solution is feasible at
    every step. Returns the basic patterns, one per column, and their amounts.
    """
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.linalg.inv(basis)
    amounts = inverse @ demand
    for step in range(most_steps):
        prices = inverse.sum(axis=0)
        value, pattern = best_pattern(np.maximum(prices, 0), sizes, capacity)
        if value <= 1 + 1e-6:
            break
        direction = inverse @ pattern
        growing = direction > 1e-9
        ratios = np.where(growing, amounts / np.where(growing, direction, 1), np.inf)
        leaves = int(ratios.argmin())
        basis[:, leaves] = pattern
        if step % 64 == 63:
            inverse = np.linalg.inv(basis)  # rounding errors do not pile up
        else:
            row = inverse[leaves] / direction[leaves]
            inverse -= np.outer(direction, row)
            inverse[leaves] = row
        amounts = np.maximum(inverse @ demand, 0)
    return basis.astype(np.int64), amounts


def pack_histogram(histogram: Mapping[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns that use up `histogram` (pieces by size) exactly.

    Each entry is a pattern, as pieces by size that together fit `capacity`, and how many sequences
    follow it. Amounts of the linear program are rounded down; what is left, under one sequence per
    pattern, is packed largest first into the fullest sequence with room.
    """
    kinds = sorted((size for size, count in histogram.items() if count), reverse=True)
    if not kinds:
        return []
    sizes, left = np.array(kinds), np.array([histogram[size] for size in kinds], dtype=np.int64)
    basis, amounts = solve_relaxed(sizes, left.astype(float), capacity)
    plan: Counter[tuple[int, ...]] = Counter()
    for column in np.argsort(-amounts, kind="stable"):
        pattern = basis[:, column]
        used = pattern > 0
        times = min(int(amounts[column] + 1e-6), int((left[used] // pattern[used]).min()))
        if times > 0:
            plan[tuple(pattern.tolist())] += times
            left -= times * pattern
    open_rooms: list[list] = []  # room and pattern of each sequence that is being filled
    for kind, size in enumerate(kinds):
        for _ in range(int(left[kind])):
            room = min((r for r in open_rooms if r[0] >= size), default=None, key=lambda r: r[0])
            if room is None:
                open_rooms.append(room := [capacity, [0] * len(kinds)])
            room[0] -= size
            room[1][kind] += 1
    plan.update(tuple(pattern) for _, pattern in open_rooms)
    return [({kinds[k]: n for k, n in enumerate(pattern) if n}, times) for pattern, times in plan.items()]
