"""Partial least squares path models (reflective blocks, path weighting scheme).

With standardised items every quantity of the PLS algorithm - outer
weights, construct score correlations, inner estimates, path coefficients,
loadings - is a function of the item correlation matrix. Spark computes that
matrix in one pass; the alternating algorithm runs on it. Row-level scores,
when a job needs them, are linear combinations of standardised items and are
computed as column expressions with the fitted weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class PlsModel:
    blocks: dict[str, list[str]]
    paths: list[tuple[str, str]]
    formative: tuple[str, ...] = ()  # constructs made up by their items: weights by regression (mode B), else by covariance

    @property
    def constructs(self) -> list[str]:
        return list(self.blocks)

    @property
    def items(self) -> list[str]:
        return [i for b in self.blocks.values() for i in b]

    def predecessors(self, c: str) -> list[str]:
        return [s for s, t in self.paths if t == c]

    def successors(self, c: str) -> list[str]:
        return [t for s, t in self.paths if s == c]

    def endogenous(self) -> list[str]:
        return [c for c in self.constructs if self.predecessors(c)]


@dataclass
class PlsFit:
    model: PlsModel
    weights: dict[str, np.ndarray]
    score_corr: np.ndarray
    paths: dict[tuple[str, str], float]
    r2: dict[str, float]
    loadings: dict[str, np.ndarray]
    iterations: int
    converged: bool


def _ols_corr(c: np.ndarray, y: int, xs: list[int]) -> tuple[np.ndarray, float]:
    """Standardised OLS of variable y on xs from a correlation matrix: (coefficients, R^2)."""
    if not xs:
        return np.zeros(0), 0.0
    rxx = c[np.ix_(xs, xs)]
    rxy = c[xs, y]
    b = np.linalg.solve(rxx, rxy)
    return b, float(b @ rxy)


def fit_pls(model: PlsModel, corr: np.ndarray, tol: float = 1e-7, max_iter: int = 300) -> PlsFit:
    """PLS path model from the correlation matrix of ``model.items`` (in that order)."""
    cons = model.constructs
    idx = {}
    pos = 0
    for c in cons:
        idx[c] = list(range(pos, pos + len(model.blocks[c])))
        pos += len(model.blocks[c])

    def normalise(c, w):
        r = corr[np.ix_(idx[c], idx[c])]
        w = w / np.sqrt(w @ r @ w)
        return -w if (r @ w).sum() < 0 else w

    weights = {c: normalise(c, np.ones(len(idx[c]))) for c in cons}

    def score_corr(ws):
        k = len(cons)
        out = np.eye(k)
        for a in range(k):
            for b in range(a + 1, k):
                v = ws[cons[a]] @ corr[np.ix_(idx[cons[a]], idx[cons[b]])] @ ws[cons[b]]
                out[a, b] = out[b, a] = v
        return out

    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        sc = score_corr(weights)
        ci = {c: i for i, c in enumerate(cons)}
        new = {}
        for c in cons:
            inner = np.zeros(len(cons))
            preds = model.predecessors(c)
            if preds:
                b, _ = _ols_corr(sc, ci[c], [ci[p] for p in preds])
                for p, v in zip(preds, b):
                    inner[ci[p]] = v
            for s in model.successors(c):
                inner[ci[s]] = sc[ci[c], ci[s]]
            # Covariance of each item of c with the inner estimate sum_j e_j Y_j.
            cov = np.zeros(len(idx[c]))
            for d in cons:
                if inner[ci[d]] != 0:
                    cov += inner[ci[d]] * corr[np.ix_(idx[c], idx[d])] @ weights[d]
            if c in model.formative:
                cov = np.linalg.solve(corr[np.ix_(idx[c], idx[c])], cov)
            new[c] = normalise(c, cov)
        change = max(np.max(np.abs(new[c] - weights[c])) for c in cons)
        weights = new
        if change < tol:
            converged = True
            break
    sc = score_corr(weights)
    ci = {c: i for i, c in enumerate(cons)}
    paths, r2 = {}, {}
    for c in model.endogenous():
        preds = model.predecessors(c)
        b, rsq = _ols_corr(sc, ci[c], [ci[p] for p in preds])
        for p, v in zip(preds, b):
            paths[(p, c)] = float(v)
        r2[c] = rsq
    loadings = {c: corr[np.ix_(idx[c], idx[c])] @ weights[c] for c in cons}
    return PlsFit(model, weights, sc, paths, r2, loadings, it, converged)


def htmt(corr: np.ndarray, idx_a: list[int], idx_b: list[int]) -> float:
    """Heterotrait-monotrait ratio of two item blocks from the item correlation matrix."""
    hetero = np.mean(np.abs(corr[np.ix_(idx_a, idx_b)]))

    def mono(ix):
        vals = [abs(corr[i, j]) for n, i in enumerate(ix) for j in ix[n + 1:]]
        return np.mean(vals) if vals else 1.0

    return float(hetero / np.sqrt(mono(idx_a) * mono(idx_b)))
