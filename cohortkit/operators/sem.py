"""Covariance-structure models (confirmatory factor analysis and structural equations).

A model is given as measurement blocks (factor -> items, the first item's
loading fixed at 1) and regressions between factors (lhs -> list of rhs).
It is written in reticular action form: with all variables v = observed +
latent, directed paths A (v x v), symmetric variances and covariances P, and
the selection F of observed variables, the implied covariance is

    Sigma = F (I - A)^-1 P (I - A)^-T F^T.

Estimates minimise the maximum-likelihood discrepancy
ln det Sigma + tr(S Sigma^-1) - ln det S - p (S with divisor n) by Fisher
scoring with step halving. Only the p x p covariance matrix of the data
enters the fit, so the row work is one Spark aggregate (see ``moments``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from cohortkit.functions.dist import chi2_sf


@dataclass
class Param:
    kind: str  # "A" (directed path) or "P" (variance / covariance)
    row: int
    col: int
    lhs: str
    op: str
    rhs: str


@dataclass
class RamModel:
    """Structure of a latent-variable model over named observed items."""

    measurement: dict[str, list[str]]
    regressions: dict[str, list[str]] = field(default_factory=dict)

    def __post_init__(self):
        self.factors = list(self.measurement)
        self.observed = [i for f in self.factors for i in self.measurement[f]]
        self.names = self.observed + self.factors
        self.index = {v: k for k, v in enumerate(self.names)}
        endogenous = set(self.regressions)
        self.exogenous = [f for f in self.factors if f not in endogenous]
        self.free: list[Param] = []
        self.fixed_loadings: list[tuple[int, int]] = []
        for f in self.factors:
            for k, item in enumerate(self.measurement[f]):
                if k == 0:
                    self.fixed_loadings.append((self.index[item], self.index[f]))
                else:
                    self.free.append(Param("A", self.index[item], self.index[f], f, "=~", item))
        for lhs, rhss in self.regressions.items():
            for rhs in rhss:
                self.free.append(Param("A", self.index[lhs], self.index[rhs], lhs, "~", rhs))
        for item in self.observed:
            self.free.append(Param("P", self.index[item], self.index[item], item, "~~", item))
        for f in self.factors:
            self.free.append(Param("P", self.index[f], self.index[f], f, "~~", f))
        for a in range(len(self.exogenous)):
            for b in range(a + 1, len(self.exogenous)):
                fa, fb = self.exogenous[a], self.exogenous[b]
                self.free.append(Param("P", self.index[fa], self.index[fb], fa, "~~", fb))

    @property
    def p(self) -> int:
        return len(self.observed)

    def fixed_zero(self) -> list[Param]:
        """Parameters fixed at zero: cross-loadings and error covariances between items."""
        out = []
        for f in self.factors:
            for item in self.observed:
                if item not in self.measurement[f]:
                    out.append(Param("A", self.index[item], self.index[f], f, "=~", item))
        for a in range(self.p):
            for b in range(a + 1, self.p):
                out.append(Param("P", a, b, self.observed[a], "~~", self.observed[b]))
        return out

    def matrices(self, theta: np.ndarray, extra: list[Param] | None = None, extra_values=None):
        v = len(self.names)
        a = np.zeros((v, v))
        pm = np.zeros((v, v))
        for r, c in self.fixed_loadings:
            a[r, c] = 1.0
        params = list(self.free) + list(extra or [])
        values = list(theta) + list(extra_values if extra_values is not None else [])
        for prm, val in zip(params, values):
            if prm.kind == "A":
                a[prm.row, prm.col] = val
            else:
                pm[prm.row, prm.col] = pm[prm.col, prm.row] = val
        return a, pm

    def implied(self, theta: np.ndarray, extra=None, extra_values=None):
        """(Sigma observed p x p, total covariance C of all variables, B = (I - A)^-1)."""
        a, pm = self.matrices(theta, extra, extra_values)
        b = np.linalg.inv(np.eye(len(self.names)) - a)
        c = b @ pm @ b.T
        return c[: self.p, : self.p], c, b

    def derivatives(self, theta: np.ndarray, params: list[Param], extra=None, extra_values=None) -> np.ndarray:
        """d Sigma / d theta_k for each parameter in ``params`` (k x p x p)."""
        a, pm = self.matrices(theta, extra, extra_values)
        b = np.linalg.inv(np.eye(len(self.names)) - a)
        bp = b @ pm @ b.T
        p = self.p
        out = np.empty((len(params), p, p))
        for k, prm in enumerate(params):
            if prm.kind == "A":
                # d(B P B^T) = B E B P B^T + (.)^T with E the unit matrix at (row, col)
                m = np.outer(b[:p, prm.row], bp[prm.col, :p])
                out[k] = m + m.T
            else:
                m = np.outer(b[:p, prm.row], b[:p, prm.col])
                out[k] = m + m.T if prm.row != prm.col else m
        return out

    def start(self, s: np.ndarray) -> np.ndarray:
        theta = np.zeros(len(self.free))
        diag = np.diag(s)
        for k, prm in enumerate(self.free):
            if prm.kind == "A" and prm.op == "=~":
                theta[k] = 1.0
            elif prm.kind == "P" and prm.row == prm.col and prm.row < self.p:
                theta[k] = 0.5 * diag[prm.row]
            elif prm.kind == "P" and prm.row == prm.col:
                marker = self.index[self.measurement[self.names[prm.row]][0]]
                theta[k] = 0.5 * diag[marker]
        return theta


def discrepancy(sigma: np.ndarray, s: np.ndarray) -> float:
    try:
        logdet = 2 * float(np.log(np.diag(np.linalg.cholesky(sigma))).sum())
    except np.linalg.LinAlgError:  # no covariance matrix
        return np.inf
    return logdet + float(np.trace(s @ np.linalg.inv(sigma))) - np.linalg.slogdet(s)[1] - s.shape[0]


@dataclass
class SemFit:
    model: RamModel
    theta: np.ndarray
    n: int
    s: np.ndarray
    fmin: float
    converged: bool
    iterations: int
    info: np.ndarray  # expected second derivative of the discrepancy, free parameters

    def std_errors(self) -> np.ndarray:
        """Asymptotic standard errors: the inverse of (n / 2) times the expected Hessian."""
        try:
            cov = np.linalg.inv(self.info * self.n / 2.0)
            return np.sqrt(np.clip(np.diag(cov), 0.0, None))
        except np.linalg.LinAlgError:
            return np.full(len(self.theta), np.nan)

    def standardized(self) -> np.ndarray:
        """Fully standardised estimates (paths scaled by total standard deviations)."""
        _, c, _ = self.model.implied(self.theta)
        sd = np.sqrt(np.clip(np.diag(c), 1e-300, None))
        out = np.empty(len(self.theta))
        for k, prm in enumerate(self.model.free):
            if prm.kind == "A":
                out[k] = self.theta[k] * sd[prm.col] / sd[prm.row]
            else:
                out[k] = self.theta[k] / (sd[prm.row] * sd[prm.col])
        return out

    def standardized_fixed_loadings(self) -> list[tuple[str, str, float]]:
        _, c, _ = self.model.implied(self.theta)
        sd = np.sqrt(np.clip(np.diag(c), 1e-300, None))
        return [(self.model.names[col], self.model.names[row], sd[col] / sd[row])
                for row, col in self.model.fixed_loadings]

    def total_covariance(self) -> np.ndarray:
        return self.model.implied(self.theta)[1]

    def chi_square(self) -> tuple[float, int, float | None]:
        p = self.model.p
        chi2 = self.n * self.fmin
        df = p * (p + 1) // 2 - len(self.theta)
        return chi2, df, chi2_sf(chi2, df) if df > 0 else None


def fit_sem(model: RamModel, s: np.ndarray, n: int, max_iter: int = 500, tol: float = 1e-10,
            start: np.ndarray | None = None) -> SemFit:
    """Maximum-likelihood fit of ``model`` to covariance ``s`` (divisor n) by Fisher scoring."""
    theta = model.start(s) if start is None else start
    sigma, _, _ = model.implied(theta)
    f = discrepancy(sigma, s)
    converged = False
    info = np.eye(len(theta))
    it = 0
    for it in range(1, max_iter + 1):
        inv = np.linalg.inv(sigma)
        d = model.derivatives(theta, model.free)
        left = np.einsum("ij,kjl->kil", inv, d)  # Sigma^-1 dSigma_k
        info = np.einsum("kij,lji->kl", left, left)
        resid = inv @ (sigma - s) @ inv
        grad = np.einsum("ij,kji->k", resid, d)
        try:
            step = np.linalg.solve(info + 1e-12 * np.eye(len(theta)), grad)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(info, grad, rcond=None)[0]
        scale = 1.0
        while scale > 1e-8:
            cand = theta - scale * step
            sig_c = model.implied(cand)[0]
            f_c = discrepancy(sig_c, s)
            if np.isfinite(f_c) and f_c <= f + 1e-14:
                break
            scale /= 2.0
        else:
            break
        theta, sigma = cand, sig_c
        change = f - f_c
        f = f_c
        if np.max(np.abs(grad)) < 1e-8 or change < tol:
            converged = True
            break
    inv = np.linalg.inv(sigma)
    d = model.derivatives(theta, model.free)
    left = np.einsum("ij,kjl->kil", inv, d)
    info = np.einsum("kij,lji->kl", left, left)
    return SemFit(model, theta, n, s, f, converged, it, info)


def fit_indices(fit: SemFit) -> dict:
    """Chi-square test, CFI, TLI, RMSEA and SRMR of a fitted model against the independence model."""
    s, n = fit.s, fit.n
    p = fit.model.p
    chi2, df, p_value = fit.chi_square()
    f_base = float(np.sum(np.log(np.diag(s))) - np.linalg.slogdet(s)[1])
    chi2_b, df_b = n * f_base, p * (p - 1) // 2
    denom = max(chi2_b - df_b, chi2 - df, 0.0)
    cfi = 1.0 - max(chi2 - df, 0.0) / denom if denom > 0 else 1.0
    tli = ((chi2_b / df_b - chi2 / df) / (chi2_b / df_b - 1.0)) if df > 0 and df_b > 0 else None
    rmsea = float(np.sqrt(max(chi2 - df, 0.0) / (df * (n - 1)))) if df > 0 and n > 1 else None
    sigma = fit.model.implied(fit.theta)[0]
    sd_s, sd_m = np.sqrt(np.diag(s)), np.sqrt(np.diag(sigma))
    resid = s / np.outer(sd_s, sd_s) - sigma / np.outer(sd_m, sd_m)
    low = resid[np.tril_indices(p)]
    srmr = float(np.sqrt(np.mean(low ** 2)))
    return {"n": n, "chi2": chi2, "df": df, "p_value": p_value, "cfi": cfi, "tli": tli, "rmsea": rmsea,
            "srmr": srmr, "chi2_baseline": chi2_b, "df_baseline": df_b}


def modification_indices(fit: SemFit) -> list[tuple[Param, float, float]]:
    """One-parameter score tests for every parameter fixed at zero: (param, mi, epc)."""
    model, theta, s, n = fit.model, fit.theta, fit.s, fit.n
    extra = model.fixed_zero()
    sigma = model.implied(theta)[0]
    inv = np.linalg.inv(sigma)
    d_free = model.derivatives(theta, model.free)
    d_extra = model.derivatives(theta, extra)
    l_free = np.einsum("ij,kjl->kil", inv, d_free)
    l_extra = np.einsum("ij,kjl->kil", inv, d_extra)
    h_ff = np.einsum("kij,lji->kl", l_free, l_free)
    h_ef = np.einsum("kij,lji->kl", l_extra, l_free)
    h_ee = np.einsum("kij,kji->k", l_extra, l_extra)
    resid = inv @ (sigma - s) @ inv
    grad = np.einsum("ij,kji->k", resid, d_extra)
    h_ff_inv = np.linalg.pinv(h_ff)
    residual_info = h_ee - np.einsum("kl,lm,km->k", h_ef, h_ff_inv, h_ef)
    out = []
    for k, prm in enumerate(extra):
        h = residual_info[k]
        if h <= 1e-12:
            out.append((prm, 0.0, 0.0))
            continue
        out.append((prm, float(n / 2.0 * grad[k] ** 2 / h), float(-grad[k] / h)))
    return out


def fit_factors(factors: dict[str, list[str]], items: list[str], s: np.ndarray, n: int) -> SemFit:
    """The confirmatory model of ``factors`` at the lowest minimum found from several starts.

    ``s`` is the covariance of ``items``. Starts set each factor along one of the main axes of its items, or of half of
    them; the item that lies closest to the axis gets the fixed loading, so the items' order doesn't matter.
    """
    place = {item: k for k, item in enumerate(items)}
    sd = np.sqrt(np.diag(s))
    axes = {}
    for name, own in factors.items():
        own = sorted(own)
        at = [place[i] for i in own]
        _, vectors = np.linalg.eigh(s[np.ix_(at, at)] / np.outer(sd[at], sd[at]))
        axes[name] = own, [vectors[:, -1 - k] for k in range(min(3, len(own)))]
    longest = max(factors, key=lambda f: (len(factors[f]), f))
    starts = [dict.fromkeys(factors, 0)] + [{**dict.fromkeys(factors, 0), longest: k} for k in range(1, len(axes[longest][1]))]
    best = None
    for choice, spread in ((c, w) for c in starts for w in (1.0, 0.3)):
        ordered, loads = {}, {}
        for name, (own, vectors) in axes.items():
            axis = vectors[choice[name]]
            rank = np.argsort(-np.abs(axis), kind="stable")
            ordered[name] = [own[i] for i in rank]
            marker = rank[0]
            loads |= {(name, own[i]): spread * axis[i] / axis[marker] * sd[place[own[i]]] / sd[place[own[marker]]] for i in rank}
        model = RamModel(ordered)
        at = [place[i] for i in model.observed]
        theta = model.start(s[np.ix_(at, at)])
        for k, free in enumerate(model.free):
            if free.op == "=~":
                theta[k] = loads[free.lhs, free.rhs]
        fit = fit_sem(model, s[np.ix_(at, at)], n, max_iter=100, tol=1e-8, start=theta)
        if best is None or fit.fmin < best.fmin:
            best = fit
    return fit_sem(best.model, best.s, n, tol=1e-12, start=best.theta)


def robust_errors(fit: SemFit, fourth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(normal-theory, robust) standard errors of the free parameters.

    ``fourth`` is the covariance over rows of the products of centred variables, in the order of ``np.tril_indices``.
    """
    i, j = np.tril_indices(fit.model.p)
    sigma = fit.model.implied(fit.theta)[0]
    slope = fit.model.derivatives(fit.theta, fit.model.free)[:, i, j].T
    weight = np.linalg.inv(sigma[np.ix_(i, i)] * sigma[np.ix_(j, j)] + sigma[np.ix_(i, j)] * sigma[np.ix_(j, i)])
    bread = np.linalg.inv(slope.T @ weight @ slope)
    side = weight @ slope @ bread
    return np.sqrt(np.diag(bread) / fit.n), np.sqrt(np.diag(side.T @ fourth @ side) / fit.n)
