"""k-means on numeric rows: many starts share each pass, and the driver holds their centres only."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.iterate import sum_partials
from cohortkit.operators.segments import weighted_kmeans

SAMPLE = 2000  # rows that the starting centres come from


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((x[:, None, :] - centres[None]) ** 2).sum(axis=2)


def best_centres(rows: DataFrame, key: str, cols: list[str], k: int, starts: int, seed: int, max_iter: int = 200,
                 tol: float = 1e-9) -> np.ndarray:
    """The centres with the least summed squared distance among ``starts`` runs over all ``rows``, largest segment first.

    A run starts from the solution for a drawn sample of at most ``SAMPLE`` rows and moves its centres to their members'
    means until none moves by more than ``tol``. With fewer than k different rows in the sample there are fewer centres.
    """
    drawn = rows.orderBy(F.xxhash64(key, F.lit(seed)), key).limit(SAMPLE).select(*cols).collect()
    sample = np.unique(np.array([tuple(r) for r in drawn], dtype=float).reshape(-1, len(cols)), axis=0, return_counts=True)
    if not len(sample[0]):
        return np.zeros((0, len(cols)))
    runs = np.array([weighted_kmeans(*sample, k, seed=seed + s, n_init=1)[0] for s in range(starts)])
    k, p = runs.shape[1:]
    width = k * (p + 1) + 1

    def stats(x: np.ndarray) -> np.ndarray:
        out = np.zeros((len(runs), width))
        for r, centres in enumerate(runs):
            far = _distances(x, centres)
            member = far.argmin(axis=1)[:, None] == np.arange(k)
            out[r] = np.concatenate([member.sum(axis=0), (member.T.astype(float) @ x).ravel(), [far.min(axis=1).sum()]])
        return out.ravel()

    for _ in range(max_iter):
        total = sum_partials(rows, cols, stats, runs.shape[0] * width).reshape(-1, width)
        sizes, sums = total[:, :k], total[:, k:-1].reshape(-1, k, p)
        moved = np.where(sizes[..., None] > 0, sums / np.maximum(sizes, 1)[..., None], runs)
        still = np.abs(moved - runs).max() <= tol
        runs = moved
        if still:
            break
    best = int(total[:, -1].argmin())
    return runs[best][sorted(range(k), key=lambda j: (-sizes[best, j], tuple(runs[best, j])))]


def nearest_centre(centres: np.ndarray, cols: list[str]) -> Column:
    """The 1-based number of the centre nearest to a row, the first of equally near ones."""
    far = [sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, centre)), F.lit(0.0)) for centre in centres]
    return F.array_position(F.array(*far), F.array_min(F.array(*far))).cast("int")
