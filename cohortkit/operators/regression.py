"""Least-squares fits from distributed cross-product moments.

A linear fit needs only the Gram matrix [X y]^T [X y] of its design. Spark
computes it per group (fold, split, replicate) in one pass: the design
columns are built as column expressions, each Arrow batch adds its partial
Gram matrix, and partial matrices are summed. A fold's held-out fit uses the
total minus that fold; its held-out squared error follows from the fold's
own Gram matrix, so cross-validation costs one pass over the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gram_by_group(df: DataFrame, columns: dict[str, Column], response: Column, group: Column | None = None,
                  weight: Column | None = None) -> dict[int, np.ndarray]:
    """{group: G} with G = sum of w [x, y]^T [x, y] over complete rows (x in ``columns`` order, y last).

    ``group`` must be a small non-negative integer expression (fold, split);
    without it every row is in group 0.
    """
    names = list(columns)
    k = len(names) + 1
    design = df.select(*[c.cast("double").alias(f"c{i}") for i, c in enumerate(columns.values())],
                       response.cast("double").alias("y"),
                       (group if group is not None else F.lit(0)).cast("int").alias("g"),
                       (weight if weight is not None else F.lit(1.0)).cast("double").alias("w")).dropna()
    cols = [f"c{i}" for i in range(len(names))] + ["y"]

    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in cols]).astype(np.float64)
            g = batch.column("g").to_numpy(zero_copy_only=False)
            w = batch.column("w").to_numpy(zero_copy_only=False).astype(np.float64)
            for key in np.unique(g):
                m = g == key
                xm = x[m]
                acc[int(key)] = acc.get(int(key), 0.0) + (xm * w[m, None]).T @ xm
        groups, slots, values = [], [], []
        for key, mat in acc.items():
            flat = mat.ravel()
            groups += [key] * len(flat)
            slots += list(range(len(flat)))
            values += list(flat)
        yield pa.RecordBatch.from_arrays([pa.array(groups, pa.int32()), pa.array(slots, pa.int32()),
                                          pa.array(values, pa.float64())], names=["g", "slot", "value"])

    parts = design.mapInArrow(partials, "g int, slot int, value double")
    out: dict[int, np.ndarray] = {}
    for r in parts.groupBy("g", "slot").agg(F.sum("value").alias("v")).collect():
        out.setdefault(r["g"], np.zeros(k * k))[r["slot"]] = r["v"]
    return {g: v.reshape(k, k) for g, v in out.items()}


def solve_gram(gram: np.ndarray, ridge: np.ndarray | float = 0.0) -> np.ndarray:
    """Coefficients minimising ||y - X b||^2 + b^T diag(ridge) b from the Gram matrix of [X, y]."""
    xtx, xty = gram[:-1, :-1], gram[:-1, -1]
    pen = np.diag(np.broadcast_to(np.asarray(ridge, dtype=float), (len(xty),)))
    try:
        return np.linalg.solve(xtx + pen, xty)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(xtx + pen, xty, rcond=None)[0]


def sse(gram: np.ndarray, beta: np.ndarray) -> float:
    """Sum of squared residuals of coefficients ``beta`` on the rows behind ``gram``."""
    xtx, xty, yty = gram[:-1, :-1], gram[:-1, -1], gram[-1, -1]
    return float(yty - 2 * beta @ xty + beta @ xtx @ beta)


def ols_summary(gram: np.ndarray) -> dict:
    """OLS estimates, standard errors, RSS, R-squared and degrees of freedom (first column the intercept)."""
    n = gram[0, 0]
    beta = solve_gram(gram)
    rss = sse(gram, beta)
    p = len(beta)
    sigma2 = rss / (n - p) if n > p else float("nan")
    cov = sigma2 * np.linalg.pinv(gram[:-1, :-1])
    ybar = gram[0, -1] / n
    tss = gram[-1, -1] - n * ybar ** 2
    r2 = 1 - rss / tss if tss > 0 else float("nan")
    adj = 1 - (1 - r2) * (n - 1) / (n - p) if n > p else float("nan")
    return {"beta": beta, "se": np.sqrt(np.clip(np.diag(cov), 0, None)), "rss": rss, "n": int(round(n)), "p": p,
            "df": n - p, "r2": r2, "adj_r2": adj, "sigma2": sigma2}


def cross_validated_sse(grams: dict[int, np.ndarray], ridge: np.ndarray | float = 0.0) -> float:
    """Total held-out squared error when each group is predicted by the fit on all other groups."""
    total = sum(grams.values())
    return sum(sse(g, solve_gram(total - g, ridge)) for g in grams.values())


def elastic_net_gram(xtx: np.ndarray, xty: np.ndarray, n: float, lam: float, alpha: float,
                     beta0: np.ndarray | None = None, max_iter: int = 10000, tol: float = 1e-10) -> np.ndarray:
    """Coordinate descent on standardised, centred moments for
    (1/2n) ||y - X b||^2 + lam (alpha ||b||_1 + (1 - alpha)/2 ||b||^2).

    Once the right coefficients are left, with the right signs, the rest is one linear system.
    """
    p = len(xty)
    beta = np.zeros(p) if beta0 is None else beta0.copy()
    diag = np.diag(xtx) / n
    grad = xty / n - xtx @ beta / n
    for sweep in range(1, max_iter + 1):
        if sweep % 5 == 0 and lam * (1 - alpha) > 0:
            own, exact = np.flatnonzero(beta), np.zeros(p)
            signs = np.sign(beta[own])
            exact[own] = np.linalg.solve(xtx[np.ix_(own, own)] / n + lam * (1 - alpha) * np.eye(len(own)), xty[own] / n - lam * alpha * signs)
            pull = np.abs((xty - xtx @ exact) / n - lam * (1 - alpha) * exact)
            if (np.sign(exact[own]) == signs).all() and (pull <= lam * alpha * (1 + 1e-9) + 1e-13).all():
                return exact
        delta = 0.0
        for j in range(p):
            if diag[j] <= 0:
                continue
            old = beta[j]
            z = grad[j] + diag[j] * old
            new = np.sign(z) * max(abs(z) - lam * alpha, 0.0) / (diag[j] + lam * (1 - alpha))
            if new != old:
                grad -= xtx[:, j] * (new - old) / n
                beta[j] = new
                delta = max(delta, abs(new - old))
        if delta < tol:
            break
    return beta
