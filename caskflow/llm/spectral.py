"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of A - s*I has the eigenvalues 1 and -1: it tells the eigenvectors of A
above s from those below. Half of its sum with the identity projects on the upper ones. A is
rotated into the two subspaces and each part is split again, until the parts are single
directions. Polar factors come from the dynamically weighted Halley iteration on QR
decompositions (QDWH), which needs about six steps whatever the matrix.
"""

from __future__ import annotations

import math

import numpy as np

PRECISION = np.finfo(np.float64).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix without eigenvalue 0."""
    size = len(matrix)
    factor, low = matrix / np.linalg.norm(matrix), PRECISION / size
    for _ in range(30):
        square = low * low
        root = math.sqrt(1 + (4 * (1 - square) / square**2) ** (1 / 3))
        a = root + math.sqrt(max(0.0, 8 - 4 * (root**2 - 1) + 8 * (2 - square) / (square * root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([math.sqrt(c) * factor, np.eye(size)]))[0]
        following = b / c * factor + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        following = (following + following.T) / 2
        change, factor = np.linalg.norm(following - factor), following
        low = min(1.0, low * (a + b * square) / (1 + c * square))
        if change < 1e-9 and 1 - low < 1e-9:
            break
    return factor


def _split(matrix: np.ndarray, scale: float) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first columns span the eigenvectors of the upper eigenvalues,
    and their number."""
    size = len(matrix)
    random = np.random.default_rng(size)
    middle = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - middle * np.eye(size)) / math.sqrt(size)
    best = None
    for _ in range(8):  # a split point on an eigenvalue gives no clean subspaces; try another
        projector = (polar_factor(matrix - middle * np.eye(size)) + np.eye(size)) / 2
        upper = round(float(np.trace(projector)))
        if 0 < upper < size:
            basis = np.linalg.qr(projector @ random.standard_normal((size, upper)))[0]
            basis = np.linalg.qr(projector @ basis, mode="complete")[0]
            coupling = np.linalg.norm(basis[:, upper:].T @ matrix @ basis[:, :upper])
            if best is None or coupling < best[0]:
                best = coupling, basis, upper
            if coupling <= 10 * size * PRECISION * scale:
                break
        middle += spread * random.uniform(-0.5, 0.5)
    return best[1:]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and unit eigenvectors as rows."""
    scale, found = float(np.linalg.norm(matrix)), []
    parts = [(matrix, np.eye(len(matrix)))]
    while parts:
        part, basis = parts.pop()
        size = len(part)
        middle = np.trace(part) / max(1, size)
        if size <= 1 or np.linalg.norm(part - middle * np.eye(size)) <= size * PRECISION * scale:
            found.append(basis)
            continue
        turn, upper = _split(part, scale)
        for side in (turn[:, :upper], turn[:, upper:]):
            inner = side.T @ part @ side
            parts.append(((inner + inner.T) / 2, basis @ side))
    vectors = np.hstack(found).T
    values = np.einsum("ij,jk,ik->i", vectors, matrix, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[order]
