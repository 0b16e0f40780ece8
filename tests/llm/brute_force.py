"""Brute-force (all-pairs) reference implementations of the similarity joins."""

from fractions import Fraction

import numpy as np


def jaccard_adjacency(sets: list[set], threshold: float) -> np.ndarray:
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    adjacency = np.zeros((len(sets), len(sets)), bool)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            overlap = len(a & b)
            adjacency[i, j] = adjacency[j, i] = (
                overlap > 0
                and overlap * denominator >= (len(a) + len(b) - overlap) * numerator
            )
    return adjacency


def min_component_ids(ids: list[int | None], adjacency: np.ndarray) -> list[int | None]:
    """Return the minimum non-null id in each row's connected component."""
    component_ids = {}
    for row in range(len(ids)):
        if row not in component_ids:
            members, frontier = {row}, {row}
            while (
                frontier := set(
                    np.flatnonzero(adjacency[list(frontier)].any(axis=0)).tolist()
                )
                - members
            ):
                members |= frontier
            min_id = min(
                (ids[member] for member in members if ids[member] is not None),
                default=None,
            )
            component_ids |= dict.fromkeys(members, min_id)
    return [component_ids[row] for row in range(len(ids))]


def shingles(text: str | None, n_words: int = 5) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + n_words])
        for start in range(max(1, len(words) - n_words + 1))
    } - {()}
