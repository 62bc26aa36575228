"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a shifted matrix is +1 on the eigenvectors above the shift
and -1 on those below, so it gives the projector on either invariant subspace.
The matrix is restricted to each of them and split again, until every subspace
is one eigenvector. Polar factors come from the dynamically weighted Halley
iteration (Nakatsukasa, Bai and Gygi, 2010), which needs only QR factorisations.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = EPSILON / size
    for _ in range(20):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        root = np.sqrt(1 + d)
        a = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        low = min(1.0, low * (a + b * square) / (1 + c * square))
        moved, x = np.linalg.norm(new - x), new
        if 1 - low < 10 * EPSILON and moved < np.cbrt(EPSILON):
            break
    return x


def split(matrix: np.ndarray, scale: float) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the eigenvectors above
    some shift, and their number; None if all eigenvalues are the same within
    the rounding error of ``scale``."""
    size, diagonal = len(matrix), np.diag(matrix)
    if np.linalg.norm(matrix - diagonal.mean() * np.eye(size)) <= 4 * size * EPSILON * scale:
        return None
    random = np.random.default_rng(size)
    low, high = diagonal.min(), diagonal.max()
    best = None
    # A shift that meets an eigenvalue gives no projector; then the next is tried.
    for shift in [np.median(diagonal), diagonal.mean(), *random.uniform(low, high, 8)]:
        projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
        above = round(np.trace(projector))
        if not 0 < above < size:
            continue
        basis = random.standard_normal((size, above))
        for _ in range(3):
            basis = np.linalg.qr(projector @ basis[:, :above], mode="complete")[0]
        left = np.linalg.norm(basis[:, above:].T @ matrix @ basis[:, :above])
        if best is None or left < best[0]:
            best = left, basis, above
        if left <= 16 * size * EPSILON * scale:
            break
    return best and best[1:]


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric ``matrix``, falling, and
    their unit eigenvectors as columns. Subspaces below them are not split."""
    scale = np.linalg.norm(matrix)
    work, values, vectors = [(matrix, np.eye(len(matrix)))], [], []
    while work and len(values) < count:
        part, basis = work.pop()
        halves = split(part, scale) if len(part) > 1 else None
        if halves:
            rotation, above = halves
            for own in (rotation[:, above:], rotation[:, :above]):
                inner = own.T @ part @ own
                work.append(((inner + inner.T) / 2, basis @ own))
        else:
            values += np.diag(part).tolist()
            vectors += list(basis.T)
    order = np.argsort(values, kind="stable")[::-1][:count]
    vectors = np.array(vectors).reshape(-1, len(matrix))[order]
    return np.array(values)[order], vectors.T
