"""Factor-analytic statistics of a correlation matrix.

Everything here works on a p x p correlation or covariance matrix that one
Spark aggregate produced (see ``moments``); none of it touches rows.
"""

from __future__ import annotations

import numpy as np

from cohortkit.functions.dist import chi2_sf


def correlation_from_covariance(cov: np.ndarray) -> np.ndarray:
    sd = np.sqrt(np.diag(cov))
    return cov / np.outer(sd, sd)


def bartlett_sphericity(r: np.ndarray, n: int) -> tuple[float, int, float | None]:
    """Bartlett's test that the correlation matrix is the identity: (chi2, df, p)."""
    p = r.shape[0]
    chi2 = -(n - 1 - (2 * p + 5) / 6.0) * np.linalg.slogdet(r)[1]
    df = p * (p - 1) // 2
    return float(chi2), df, chi2_sf(float(chi2), df)


def kmo(r: np.ndarray) -> tuple[float, np.ndarray]:
    """Kaiser-Meyer-Olkin adequacy: overall and per item, from partial correlations of the inverse."""
    inv = np.linalg.inv(r)
    d = np.sqrt(np.diag(inv))
    q = -inv / np.outer(d, d)
    off = ~np.eye(r.shape[0], dtype=bool)
    r2 = np.where(off, r ** 2, 0.0)
    q2 = np.where(off, q ** 2, 0.0)
    overall = r2.sum() / (r2.sum() + q2.sum())
    per_item = r2.sum(axis=1) / (r2.sum(axis=1) + q2.sum(axis=1))
    return float(overall), per_item


def ml_factor_analysis(r: np.ndarray, n_factors: int, max_iter: int = 2000, tol: float = 1e-9,
                       floor: float = 0.005) -> tuple[np.ndarray, np.ndarray, bool]:
    """Maximum-likelihood exploratory factors of a correlation matrix: (loadings p x m, uniquenesses, converged).

    Alternates the closed-form loadings for fixed uniquenesses (leading
    eigenvectors of Psi^-1/2 R Psi^-1/2) with Psi = diag(R - L L^T), keeping
    every uniqueness above ``floor``.
    """
    p = r.shape[0]
    psi = np.clip((1.0 - 0.5 * n_factors / p) / np.diag(np.linalg.inv(r)), floor, 1.0)
    converged = False
    loadings = np.zeros((p, n_factors))
    for _ in range(max_iter):
        s = 1.0 / np.sqrt(psi)
        vals, vecs = np.linalg.eigh(r * np.outer(s, s))
        order = np.argsort(vals)[::-1][:n_factors]
        vals, vecs = vals[order], vecs[:, order]
        loadings = (np.sqrt(psi)[:, None] * vecs) * np.sqrt(np.clip(vals - 1.0, 0.0, None))[None, :]
        new_psi = np.clip(1.0 - np.sum(loadings ** 2, axis=1), floor, 1.0)
        if np.max(np.abs(new_psi - psi)) < tol:
            psi = new_psi
            converged = True
            break
        psi = new_psi
    return loadings, psi, converged


def varimax(loadings: np.ndarray, normalize: bool = True, max_iter: int = 1000, tol: float = 1e-10) -> np.ndarray:
    """Orthogonal varimax rotation (Kaiser normalisation by default)."""
    lam = loadings.copy()
    p, m = lam.shape
    if m < 2:
        return lam
    h = np.sqrt(np.sum(lam ** 2, axis=1)) if normalize else np.ones(p)
    h = np.where(h > 0, h, 1.0)
    lam = lam / h[:, None]
    rot = np.eye(m)
    crit = 0.0
    for _ in range(max_iter):
        z = lam @ rot
        u, sv, vt = np.linalg.svd(lam.T @ (z ** 3 - z @ np.diag(np.sum(z ** 2, axis=0)) / p))
        rot = u @ vt
        new = float(np.sum(sv))
        if new < crit * (1 + tol):
            break
        crit = new
    return (lam @ rot) * h[:, None]


def orient_factors(loadings: np.ndarray) -> np.ndarray:
    """Sign each factor so its largest absolute loading is positive; order factors by explained variance."""
    lam = loadings.copy()
    for j in range(lam.shape[1]):
        if lam[np.argmax(np.abs(lam[:, j])), j] < 0:
            lam[:, j] = -lam[:, j]
    order = np.argsort(-np.sum(lam ** 2, axis=0), kind="stable")
    return lam[:, order]


def average_linkage(names: list[str], dist: np.ndarray) -> list[tuple[int, list[str], list[str], float]]:
    """Agglomerative clustering by average pairwise distance.

    Returns (step, left members, right members, height) per merge. Ties go to
    the pair whose smallest member positions come first; members keep the
    input order.
    """
    clusters = [[i] for i in range(len(names))]
    steps = []
    step = 0
    while len(clusters) > 1:
        best = None
        for a in range(len(clusters)):
            for b in range(a + 1, len(clusters)):
                h = float(np.mean(dist[np.ix_(clusters[a], clusters[b])]))
                key = (round(h, 12), min(clusters[a]), min(clusters[b]))
                if best is None or key < best[0]:
                    best = (key, a, b, h)
        _, a, b, h = best
        left, right = sorted(clusters[a]), sorted(clusters[b])
        if min(right) < min(left):
            left, right = right, left
        step += 1
        steps.append((step, [names[i] for i in left], [names[i] for i in right], h))
        merged = sorted(left + right)
        clusters = [c for k, c in enumerate(clusters) if k not in (a, b)] + [merged]
        clusters.sort(key=min)
    return steps
