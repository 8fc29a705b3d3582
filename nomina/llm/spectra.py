"""Rank-one updates of a symmetric eigendecomposition."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def _part_equal(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, slack: float) -> None:
    """Turn pairs of nearly equal eigenvalues so that only the latter of each has a share in z."""
    at = np.flatnonzero(z)
    i = at[0]
    for j in at[1:]:
        size = np.hypot(z[i], z[j])
        c, s = z[j] / size, -z[i] / size
        if abs((values[j] - values[i]) * c * s) <= slack:
            z[i], z[j] = 0.0, size
            vectors[:, [i, j]] = vectors[:, [i, j]] @ np.array([[c, -s], [s, c]])
            values[i], values[j] = values[i] * c * c + values[j] * s * s, values[i] * s * s + values[j] * c * c
        i = j


def _roots(d: np.ndarray, z2: np.ndarray) -> np.ndarray:
    """Solve 1 + sum(z2 / (d - x)) = 0, which has one root above each entry of ascending `d`.

    Returns d_j - x_i for each root i and entry j. Each root is kept as its distance from the nearer
    entry, so these differences are exact to the last digits. A step solves the equation of the two
    poles around a root that agrees in value and slope; where it leaves the bracket, the bracket is halved.
    """
    k = len(d)
    gap = np.append(np.diff(d), z2.sum())
    away = d[None, :] - d[:, None]
    below = np.tri(k)
    nearer_next = 1 + (z2 / (away - gap[:, None] / 2)).sum(axis=1) < 0
    nearer_next[-1] = False
    near = np.where(nearer_next, -gap, 0.0)
    far = near + gap
    away = away + near[:, None]
    low, high = np.where(nearer_next, near / 2, 0.0), np.where(nearer_next, 0.0, gap / 2)
    high[-1] = gap[-1]
    x = (low + high) / 2
    for _ in range(100):
        inverse = 1 / (away - x[:, None])
        terms = z2 * inverse
        slopes = terms * inverse
        every, lower = terms.sum(axis=1), np.einsum("ij,ij->i", terms, below)  # poles below the root count negatively
        total = 1 + every
        done = np.abs(total) <= EPS * k * (1 + every - 2 * lower)
        low, high = np.where(total < 0, x, low), np.where(total < 0, high, x)
        done |= high - low <= 2 * EPS * np.minimum(np.abs(low), np.abs(high))
        if done.all():
            break
        p, q = near - x, far - x
        left = np.einsum("ij,ij->i", slopes, below)
        right = slopes.sum(axis=1) - left
        a, b = left * p * p, right * q * q
        c = total - left * p - right * q
        half, product = c * (p + q) + a + b, p * q * total
        root = np.sqrt(np.maximum(half * half - 4 * c * product, 0))
        step = np.where(half <= 0, (half - root) / (2 * c), 2 * product / (half + root))
        new = x + step
        x = np.where(done, x, np.where((new >= low) & (new <= high), new, (low + high) / 2))
    return away - x[:, None]


def add_rank_one(values: np.ndarray, vectors: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) after adding the product of `new` with itself.

    Directions in which the new vector has no share keep their pair (deflation). The others solve the
    secular equation; their vectors come from the shares for which the roots are exact, and so stay at
    right angles however close the eigenvalues are.
    """
    z = vectors.T @ new
    norm = np.sqrt(z @ z)
    slack = 8 * EPS * max(values[-1], norm * norm)
    z[np.abs(z) * norm <= slack] = 0.0
    at = np.flatnonzero(z)
    if not len(at):
        return values, vectors
    pairs = z[at[1:]] * z[at[:-1]] / (z[at[1:]] ** 2 + z[at[:-1]] ** 2)
    if np.any(np.abs(np.diff(values[at]) * pairs) <= slack):
        values, vectors = values.copy(), vectors.copy()
        _part_equal(values, vectors, z, slack)
        at = np.flatnonzero(z)
        at = at[np.argsort(values[at], kind="stable")]
    d, own = values[at], z[at]
    with np.errstate(all="ignore"):
        gaps = _roots(d, own * own)
        ratios = -gaps / np.where(np.eye(len(at), dtype=bool), 1.0, d[:, None] - d[None, :])
    exact = np.copysign(np.sqrt(np.abs(ratios.prod(axis=0))), own)
    turned = exact / gaps
    turned /= np.sqrt((turned * turned).sum(axis=1))[:, None]
    values, vectors = values.copy(), vectors.copy()
    values[at] = d - np.diagonal(gaps)
    vectors[:, at] = vectors[:, at] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]
