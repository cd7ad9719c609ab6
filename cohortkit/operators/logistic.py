"""Logistic regression on one number, and additive logistic models, with a test for data without a finite maximum.

Where the flags can be separated, the likelihood grows for ever and Newton steps never settle. For a polynomial in one
predictor this can be read off the order of the flags; for an additive model, the steps then point for ever in a direction
that no row contradicts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from cohortkit.operators.iterate import sum_partials


def chance(log_odds):
    return 1 / (1 + np.exp(-np.clip(log_odds, -700, 700)))


def has_finite_polynomial(x: np.ndarray, n: np.ndarray, flagged: np.ndarray, degree: int) -> bool:
    """Whether a polynomial logit has one finite maximum, for ``n`` rows and ``flagged`` ones at each distinct ``x``.

    There is none if some polynomial other than 0 is nowhere negative at flagged rows and nowhere positive at others. It
    must vanish where both occur, and change sign between the other values as their flags ask for.
    """
    mixed = (flagged > 0) & (flagged < n)
    if mixed.sum() > degree:
        return True
    roots = np.cumsum(mixed)[~mixed]
    signs = np.where(flagged > 0, 1, -1)[~mixed] * (-1) ** roots
    return int((signs[1:] != signs[:-1]).sum()) > degree - int(mixed.sum())


def polynomial_logit(x: np.ndarray, n: np.ndarray, flagged: np.ndarray, degree: int, grid: np.ndarray,
                     steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """(log-odds, standard errors) at ``grid`` of the maximum-likelihood polynomial for counts at distinct ``x``."""
    centre, half = (x.max() + x.min()) / 2, (x.max() - x.min()) / 2 or 1.0
    basis = lambda v: np.polynomial.chebyshev.chebvander((v - centre) / half, degree)
    b, beta = basis(x), np.zeros(degree + 1)
    beta[0] = np.log(flagged.sum() / (n.sum() - flagged.sum()))
    loss = lambda c: float((n * np.logaddexp(0, b @ c) - flagged * (b @ c)).sum())
    for _ in range(steps):
        p = chance(b @ beta)
        information = (b * (n * p * (1 - p))[:, None]).T @ b
        step = np.linalg.solve(information, b.T @ (flagged - n * p))
        while loss(beta + step) > loss(beta) + 1e-9 * abs(loss(beta)):
            step = step / 2
        beta = beta + step
        if np.abs(step).max() < 1e-9 * (1 + np.abs(beta).max()):
            g = basis(grid)
            return g @ beta, np.sqrt(np.einsum("ij,ji->i", g, np.linalg.solve(information, g.T)))
    raise RuntimeError("the logistic fit did not settle")


def spline_basis(x: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Natural cubic splines that are 1 at one knot and 0 at the others, at ``x`` (values x knots)."""
    gaps = np.diff(knots)
    bend = np.linalg.solve(*_bands(gaps))  # second derivatives at the inner knots, for values at all knots
    bend = np.vstack([np.zeros(len(knots)), bend, np.zeros(len(knots))])
    i = np.clip(np.searchsorted(knots, x, "right") - 1, 0, len(gaps) - 1)
    gap = gaps[i]
    right = (x - knots[i]) / gap
    left = 1 - right
    out = bend[i] * ((left ** 3 - left) * gap ** 2 / 6)[:, None] + bend[i + 1] * ((right ** 3 - right) * gap ** 2 / 6)[:, None]
    rows = np.arange(len(x))
    out[rows, i] += left
    out[rows, i + 1] += right
    return out


def _bands(gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two band matrices that tie a natural spline's second derivatives to its values."""
    inner = np.arange(len(gaps) - 1)
    tie = np.diag((gaps[:-1] + gaps[1:]) / 3) + np.diag(gaps[1:-1] / 6, 1) + np.diag(gaps[1:-1] / 6, -1)
    turn = np.zeros((len(gaps) - 1, len(gaps) + 1))
    turn[inner, inner], turn[inner, inner + 2] = 1 / gaps[:-1], 1 / gaps[1:]
    turn[inner, inner + 1] = -turn[inner, inner] - turn[inner, inner + 2]
    return tie, turn


def roughness(knots: np.ndarray) -> np.ndarray:
    """The matrix of the integrated squared second derivative, for a spline's values at its knots."""
    tie, turn = _bands(np.diff(knots))
    return turn.T @ np.linalg.solve(tie, turn)


def additive_logit(rows: DataFrame, columns: list[str], design: Callable[[np.ndarray], np.ndarray], size: int,
                   smooths: list[tuple[slice, np.ndarray, float]], steps: int = 60) -> tuple[np.ndarray, np.ndarray] | None:
    """(coefficients, covariance) of a penalised logistic model, or None if it has no finite maximum.

    ``columns`` of ``rows`` end with the flag; ``design`` turns the others into ``size`` columns. ``smooths`` lists (columns,
    roughness matrix, degrees of freedom): each penalty is set so that its term has these degrees of freedom. Their columns
    are centred splines, of which equal coefficients add nothing; these are held at an average of 0. One step is one pass
    over the rows.
    """
    beta, penalties = np.zeros(size), np.ones(len(smooths))
    for k in range(steps):
        def stats(x, beta=beta):
            b = design(x[:, :-1])
            p = chance(b @ beta)
            return np.r_[((b * (p * (1 - p))[:, None]).T @ b).ravel(), b.T @ (x[:, -1] - p)]

        sums = sum_partials(rows, columns, stats, size * size + size)
        information, score = sums[:size * size].reshape(size, size), sums[size * size:]
        level = np.trace(information) / size
        fixed = sum((_placed(s, np.full(m.shape, level), size) for s, m, _ in smooths), np.zeros((size, size)))
        penalty = lambda: sum((_placed(s, m * value, size) for (s, m, _), value in zip(smooths, penalties)), fixed)
        for _ in range(4):  # the terms' degrees of freedom hardly depend on each other
            for j, (own, matrix, wanted) in enumerate(smooths):
                low, high = -30.0, 40.0
                for _ in range(50):
                    penalties[j] = np.exp((low + high) / 2)
                    found = np.diag(np.linalg.solve(information + penalty(), information))[own].sum()
                    low, high = ((low + high) / 2, high) if found > wanted else (low, (low + high) / 2)
        inverse = np.linalg.pinv(information + penalty(), hermitian=True)
        step = inverse @ (information @ beta + score) - beta
        beta = beta + step
        if np.abs(step).max() < 1e-7 * (1 + np.abs(beta).max()):
            return beta, inverse
        if k >= 14 and _separates(rows, columns, design, step):
            return None
    raise RuntimeError("the additive logistic fit did not settle")


def _placed(own: slice, matrix: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros((size, size))
    out[own, own] = matrix
    return out


def _separates(rows: DataFrame, columns: list[str], design, direction: np.ndarray) -> bool:
    """Whether a move along ``direction`` raises no unflagged row's log-odds and lowers no flagged row's."""
    def against(x):
        moved = (design(x[:, :-1]) @ direction) * (2 * x[:, -1] - 1)
        return np.array([(moved < -1e-4).sum(), (moved > 0.1).sum()], float)

    worse, better = sum_partials(rows, columns, against, 2)
    return worse == 0 and better > 0
