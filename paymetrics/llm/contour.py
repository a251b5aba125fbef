"""Leading eigenvectors of a symmetric matrix by contour integration (FEAST).

The integral of the resolvent around a circle in the complex plane projects onto the eigenvectors
whose eigenvalues lie inside.  Inertia counts place the circles and prove that none is missed.
"""

from __future__ import annotations

import numpy as np

#: Points on the upper half of each circle; the lower half mirrors it.
NODES = 8
#: Eigenvalues closer than this, relative to the largest, share a circle.
APART = 1e-9
#: Projections of one interval before it counts as failed; few are needed.
MOST_ROUNDS = 30


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder reflections)."""
    work, off = np.array(matrix, float), np.zeros(max(len(matrix) - 1, 0))
    for at in range(len(work) - 1):
        column = work[at + 1 :, at].copy()
        off[at] = -np.copysign(np.linalg.norm(column), column[0])
        column[0] -= off[at]
        length = np.linalg.norm(column)
        if length:
            column /= length
            image = work[at + 1 :, at + 1 :] @ column
            image -= (column @ image) * column
            work[at + 1 :, at + 1 :] -= 2 * (np.outer(column, image) + np.outer(image, column))
    return work.diagonal().copy(), off


def count_above(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of the shifted matrix."""
    least = np.finfo(float).eps * (np.abs(diagonal).max(initial=0) + np.abs(off).max(initial=0)) + np.finfo(float).tiny
    above, pivot = np.zeros(len(shifts), int), np.ones(len(shifts))
    for value, beside in zip(diagonal, np.append(0, off)):
        pivot = value - shifts - beside**2 / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        above += pivot > 0
    return above


def intervals(diagonal: np.ndarray, off: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Centre, radius and number of eigenvalues of circles that hold at least the ``wanted`` largest ones.

    Each eigenvalue is bracketed by inertia counts; the circles end halfway to the nearest one outside.
    """
    size = len(diagonal)
    reach = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0)
    low, high, order = np.full(size, -1.1 * reach), np.full(size, 1.1 * reach), np.arange(size)
    while (high - low).max() > APART * reach / 8:
        middle = (low + high) / 2
        more = count_above(diagonal, off, middle) > order
        low, high = np.where(more, middle, low), np.where(more, high, middle)
    near = (low + high) / 2
    gaps = np.concatenate([[reach], near[:-1] - near[1:], [reach]])
    edges = np.flatnonzero(gaps > APART * reach)
    found = []
    for first, after in zip(edges[:-1], edges[1:]):
        if first >= wanted:
            break
        spread = (near[first] - near[after - 1]) / 2
        found.append((near[after - 1] + spread, spread + min(gaps[first], gaps[after]) / 2, int(after - first)))
    return found


def project(matrix: np.ndarray, centre: float, radius: float, count: int) -> np.ndarray:
    """Orthonormal columns that span the eigenvectors inside the circle."""
    size = len(matrix)
    angles = np.exp(1j * np.pi * (np.arange(NODES) + 0.5) / NODES)
    shifted = [(centre + radius * angle) * np.eye(size) - matrix for angle in angles]
    vectors = np.random.default_rng(0).standard_normal((size, count))
    for _ in range(MOST_ROUNDS):
        image = sum((radius * angle * np.linalg.solve(one, vectors)).real for angle, one in zip(angles, shifted))
        basis, _ = np.linalg.qr(image)
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turned
        inside = np.abs(values - centre) <= radius
        rest = matrix @ vectors[:, inside] - vectors[:, inside] * values[inside]
        if inside.sum() == count and np.abs(rest).max() <= 4 * size * np.finfo(float).eps * np.abs(matrix).max():
            return vectors[:, inside]
    raise ArithmeticError(f"expected {count} eigenvalues within {radius} of {centre}, found {inside.sum()}")


def leading_eigenvectors(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues, falling, and their unit eigenvectors as rows; at most ``wanted``.

    Eigenvalues that rounding can't tell from zero are left out.
    """
    if not np.any(matrix):
        return np.zeros(0), np.zeros((0, len(matrix)))
    circles = intervals(*tridiagonal(matrix), wanted)
    basis, _ = np.linalg.qr(np.concatenate([project(matrix, *circle) for circle in circles], axis=1))
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    kept = np.flatnonzero(values > len(matrix) * np.finfo(float).eps * values.max())[::-1][:wanted]
    return values[kept], (basis @ turned)[:, kept].T
