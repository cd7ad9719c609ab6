"""Maximum-margin classifiers and regressions with linear, polynomial and radial kernels, many settings at a time.

A kernel is replaced by its values at a bounded, seeded sample of rows (landmarks), scaled so that products of these
features are close to the kernel. On them, squared margin losses have Newton steps that need only the cross products of the
rows inside the margin: one pass over the rows takes a step for all settings, folds and classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cohortkit.operators.iterate import sum_blocks

SLACK = 0.1  # a number's error up to which a regression counts none


@dataclass(frozen=True)
class Setting:
    """A kernel ('linear', 'polynomial' or 'radial'), its degree or width, and the cost of margin errors."""

    kernel: str
    shape: float
    cost: float


@dataclass(frozen=True)
class Problem:
    """A setting fitted without the rows of one fold, for one class against the others, or for the number itself (None)."""

    setting: Setting
    fold: int | None
    positive: float | None


class Features:
    """Features whose products are close to a kernel, and a constant."""

    def __init__(self, kernel: str, shape: float, landmarks: np.ndarray):
        self.kernel, self.shape, self.landmarks = kernel, shape, landmarks
        values, vectors = np.linalg.eigh(self._products(landmarks))
        kept = values > max(values[-1], 1e-12) * 1e-8
        self.root = vectors[:, kept] / np.sqrt(values[kept])

    def _products(self, x: np.ndarray) -> np.ndarray:
        products = x @ self.landmarks.T
        if self.kernel == "linear":
            return products
        if self.kernel == "polynomial":
            return (1 + products / x.shape[1]) ** self.shape
        products *= -2
        products += (x ** 2).sum(axis=1)[:, None] + (self.landmarks ** 2).sum(axis=1)
        np.maximum(products, 0, out=products)
        products *= -self.shape
        return np.exp(products, out=products)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        out = np.ones((len(x), self.root.shape[1] + 1))
        for low in range(0, len(x), 1000):  # a thousand rows stay in the processor's cache
            out[low:low + 1000, :-1] = self._products(x[low:low + 1000]) @ self.root
        return out


def feature_maps(settings: list[Setting], landmarks: np.ndarray) -> dict[tuple[str, float], Features]:
    return {key: Features(*key, landmarks) for key in {(s.kernel, s.shape) for s in settings}}


def cross_products(phi: np.ndarray, chosen: np.ndarray) -> Iterator[np.ndarray]:
    """The cross products of the rows of ``phi`` that each column of ``chosen`` marks.

    Neighbouring columns mostly mark the same rows, so the products of the last column are changed by the rows that differ
    wherever these are fewer than the marked ones.
    """
    last, products = np.zeros(len(phi), bool), np.zeros((phi.shape[1], phi.shape[1]))
    for marked in chosen.T:
        added, dropped = marked & ~last, last & ~marked
        if added.sum() + dropped.sum() < marked.sum():
            for rows, sign in ((phi[added], 1), (phi[dropped], -1)):
                if len(rows):
                    products = products + sign * (rows.T @ rows)
        else:
            products = phi[marked].T @ phi[marked]
        last = marked
        yield products


def fit_margins(rows: DataFrame, columns: list[str], landmarks: np.ndarray, problems: list[Problem], steps: int = 25) -> list[np.ndarray]:
    """The weights of each problem. ``columns`` of ``rows`` are the fold, the target and the predictors."""
    maps = feature_maps([p.setting for p in problems], landmarks)
    width = len(landmarks) + 1
    sizes = {key: m.root.shape[1] + 1 for key, m in maps.items()}
    weights = [np.zeros(sizes[p.setting.kernel, p.setting.shape]) for p in problems]
    going = list(range(len(problems)))
    for k in range(steps):
        now = [(problems[i], weights[i]) for i in going]

        def stats(x, now=now):
            out = np.zeros((len(now), width * width + width))
            for key, features in maps.items():
                own = [i for i, (p, _) in enumerate(now) if (p.setting.kernel, p.setting.shape) == key]
                if not own:
                    continue
                phi = features(x[:, 2:])
                n, scores = phi.shape[1], phi @ np.column_stack([now[i][1] for i in own])
                active, targets = np.empty(scores.shape, bool), np.empty(scores.shape)
                for j, i in enumerate(own):
                    p, score = now[i][0], scores[:, j]
                    if p.positive is None:
                        short = x[:, 1] - score
                        active[:, j], targets[:, j] = np.abs(short) > SLACK, x[:, 1] - SLACK * np.sign(short)
                    else:
                        targets[:, j] = np.where(x[:, 1] == p.positive, 1.0, -1.0)
                        active[:, j] = targets[:, j] * score < 1
                    if p.fold is not None:
                        active[:, j] &= x[:, 0] != p.fold
                out[own, n * n:n * n + n] = (phi.T @ np.where(active, targets, 0.0)).T
                for fold in np.unique(x[:, 0]):
                    inside = x[:, 0] == fold
                    order = sorted((j for j, i in enumerate(own) if now[i][0].fold != fold), key=lambda j: str(now[own[j]][0].positive))
                    for j, products in zip(order, cross_products(phi[inside], active[inside][:, order])):
                        out[own[j], :n * n] += products.ravel()
            return out

        sums, left = sum_blocks(rows, columns, stats, (len(now), width * width + width)), []
        for i, own in zip(going, sums):
            n = len(weights[i])
            penalty = np.full(n, 1 / (2 * problems[i].setting.cost))
            penalty[-1] = 1e-8
            better = np.linalg.solve(own[:n * n].reshape(n, n) + np.diag(penalty), own[n * n:n * n + n])
            change = better - weights[i]
            weights[i] = weights[i] + (change if k < 10 else change / 2)
            if np.abs(change).max() > 1e-6 * (1 + np.abs(better).max()):
                left.append(i)
        going = left
        if not going:
            break
    return weights


def held_out(rows: DataFrame, columns: list[str], landmarks: np.ndarray, settings: list[Setting], fitted: dict[Problem, np.ndarray],
             classes: list[float] | None, folds: list[int | None]) -> np.ndarray:
    """For each setting, right classes, or squared errors of numbers (``classes`` is None), of rows scored without their fold.

    A fold of None scores all rows by the model of all.
    """
    maps = feature_maps(settings, landmarks)

    def stats(x):
        out = np.zeros((len(settings), 1))
        phis = {key: m(x[:, 2:]) for key, m in maps.items()}
        for i, s in enumerate(settings):
            for fold in folds:
                own = x[:, 0] == fold if fold is not None else np.ones(len(x), bool)
                scores = phis[s.kernel, s.shape][own] @ np.column_stack([fitted[Problem(s, fold, c)] for c in classes or [None]])
                if classes is None:
                    out[i] += ((x[own, 1] - scores[:, 0]) ** 2).sum()
                else:
                    out[i] += (np.array(classes)[np.argmax(scores, axis=1)] == x[own, 1]).sum()
        return out

    return sum_blocks(rows, columns, stats, (len(settings), 1))[:, 0]
