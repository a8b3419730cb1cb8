"""Leading eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of ``A - sI`` is +1 on the eigenvectors above ``s`` and -1 on those below, so it
gives the projector on each group. The matrix is split into one block per group, and the
blocks are split again. Polar factors come from the QR-based dynamically weighted Halley
iteration (Nakatsukasa and Higham, 2013).
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix whose condition is below about 1e16."""
    d = len(a)
    x = a / np.linalg.norm(a)
    least = EPS  # lower bound of the singular values of x
    while 1 - least > 10 * EPS:
        s = least * least
        c = np.cbrt(4 * (1 - s) / s**2)
        a_k = np.sqrt(1 + c) + np.sqrt(8 - 4 * c + 8 * (2 - s) / (s * np.sqrt(1 + c))) / 2
        b_k = (a_k - 1) ** 2 / 4
        c_k = a_k + b_k - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c_k) * x, np.eye(d)]))
        x = b_k / c_k * x + (a_k - b_k / c_k) / np.sqrt(c_k) * q[:d] @ q[d:].T
        x = (x + x.T) / 2
        least = min(1.0, least * (a_k + b_k * s) / (1 + c_k * s))
    return x @ (3 * np.eye(d) - x @ x) / 2


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant subspaces, that of the larger eigenvalues first."""
    d, diagonal = len(a), np.diag(a)
    low, high = diagonal.min(), diagonal.max()
    start = np.random.default_rng(d).standard_normal((d, d))
    # The mean lies between the eigenvalues; the others are for a shift that is an eigenvalue itself.
    spread = np.linalg.norm(a - diagonal.mean() * np.eye(d)) / d
    shifts = [np.median(diagonal), diagonal.mean(), *(low + (high - low) * np.array([0.47, 0.59, 0.31, 0.73])),
              *(diagonal.mean() + spread * np.array([0.1, -0.1, 0.3, -0.3]))]
    for shift in shifts:
        shifted = a - shift * np.eye(d)
        if not shifted.any():
            continue
        above = (polar_factor(shifted) + np.eye(d)) / 2
        rank = round(np.trace(above))
        if 0 < rank < d and np.linalg.norm(above @ above - above) < 1e-10 * d:
            q, _ = np.linalg.qr(above @ start[:, :rank])
            q, _ = np.linalg.qr(above @ q, mode="complete")
            return q[:, :rank], q[:, rank:]
    raise ArithmeticError("no shift separates the eigenvalues")


def leading_eigenvectors(a: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` largest eigenvalues of symmetric ``a``, falling, and their unit eigenvectors as columns.

    Equal eigenvalues get any orthonormal vectors of their subspace.
    """
    scale = np.linalg.norm(a)

    def solve(block: np.ndarray, basis: np.ndarray, top: int) -> list[tuple[float, np.ndarray]]:
        if np.linalg.norm(block - np.diag(np.diag(block))) <= 4 * EPS * scale:
            order = np.argsort(-np.diag(block), kind="stable")[:top]
            return [(block[i, i], basis[:, i]) for i in order]
        found: list[tuple[float, np.ndarray]] = []
        for part in _split(block):
            if len(found) < top:
                inner = part.T @ block @ part
                found += solve((inner + inner.T) / 2, basis @ part, top - len(found))
        return found

    pairs = sorted(solve(a, np.eye(len(a)), min(top, len(a))), key=lambda p: -p[0])
    return np.array([value for value, _ in pairs]), np.array([v / np.linalg.norm(v) for _, v in pairs]).reshape(-1, len(a)).T
