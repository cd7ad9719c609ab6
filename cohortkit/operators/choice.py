"""Conditional logit for choice panels, fitted by Newton steps over task rows.

A choice task becomes one row holding its alternatives' feature values side
by side (one shuffle on the task id, where the group is a handful of
alternatives). Each Newton round is then a single aggregate over task rows:
utilities, softmax probabilities, the log-likelihood, its gradient and
Hessian are plain column arithmetic under the current coefficients (literals,
or a broadcast table of per-group coefficients when fitting several groups),
so every round runs inside whole-stage code generation with no shuffle.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def task_rows(long_df: DataFrame, task: str, alt: str, features: dict[str, Column], chosen: Column,
              n_alt: int, by: list[str] | None = None) -> DataFrame:
    """One row per task: ``{feature}_{j}`` for alternatives j = 0..n_alt-1 in ``alt`` order, and ``chosen``.

    Tasks must already be valid (exactly ``n_alt`` alternatives, one chosen).
    """
    by = by or []
    names = list(features)
    rows = long_df.select(*by, task, alt, *[c.alias(n) for n, c in features.items()], chosen.cast("int").alias("y"))
    grouped = rows.groupBy(*by, task).agg(F.array_sort(F.collect_list(F.struct(alt, "y", *names))).alias("alts"))
    cols = [F.col("alts")[j][n].cast("double").alias(f"{n}_{j}") for j in range(n_alt) for n in names]
    chosen_pos = F.array_position(F.transform("alts", lambda a: a["y"]), 1) - 1
    return grouped.select(*by, task, *cols, chosen_pos.cast("int").alias("chosen"))


def _round_stats(tasks: DataFrame, names: list[str], n_alt: int, coef: dict[str, Column], by: list[str]) -> list:
    """Task count, log-likelihood, gradient and negative Hessian per group at the given coefficients.

    The per-task quantities are built in stacked projections, so each
    exponential is computed once per task and the aggregate only sums columns.
    """
    k = len(names)
    x = {(n, j): F.col(f"{n}_{j}") for n in names for j in range(n_alt)}
    step1 = tasks.select(*by, "chosen", *[c.alias(f"{n}_{j}") for (n, j), c in x.items()],
                         *[sum((coef[n] * x[(n, j)] for n in names), F.lit(0.0)).alias(f"u_{j}") for j in range(n_alt)])
    u = [F.col(f"u_{j}") for j in range(n_alt)]
    m = F.greatest(*u) if n_alt > 1 else u[0]
    step2 = step1.select("*", *[F.exp(u[j] - m).alias(f"e_{j}") for j in range(n_alt)], m.alias("m"))
    e = [F.col(f"e_{j}") for j in range(n_alt)]
    step3 = step2.select("*", sum(e[1:], e[0]).alias("s"))
    chosen_u = F.coalesce(*[F.when(F.col("chosen") == j, u[j]) for j in range(n_alt)])
    step4 = step3.select("*", *[(e[j] / F.col("s")).alias(f"p_{j}") for j in range(n_alt)],
                         (chosen_u - F.col("m") - F.log("s")).alias("ll_task"))
    p = [F.col(f"p_{j}") for j in range(n_alt)]
    step5 = step4.select("*", *[sum((p[j] * x[(n, j)] for j in range(n_alt)), F.lit(0.0)).alias(f"xbar_{n}")
                                for n in names],
                         *[F.coalesce(*[F.when(F.col("chosen") == j, x[(n, j)]) for j in range(n_alt)]).alias(f"xc_{n}")
                           for n in names])
    aggs = [F.count(F.lit(1)).alias("n_tasks"), F.sum("ll_task").alias("ll")]
    aggs += [F.sum(F.col(f"xc_{n}") - F.col(f"xbar_{n}")).alias(f"g{a}") for a, n in enumerate(names)]
    for a in range(k):
        for b in range(a, k):
            na, nb = names[a], names[b]
            second = sum((p[j] * x[(na, j)] * x[(nb, j)] for j in range(n_alt)), F.lit(0.0))
            aggs.append(F.sum(second - F.col(f"xbar_{na}") * F.col(f"xbar_{nb}")).alias(f"h{a}_{b}"))
    return step5.groupBy(*by).agg(*aggs).collect()


def fit_conditional_logit(tasks: DataFrame, names: list[str], n_alt: int, by: list[str] | None = None,
                          max_iter: int = 50, tol: float = 1e-10) -> dict:
    """Newton-Raphson maximum likelihood; returns {group key: result dict} (key () without ``by``).

    A result holds estimates, standard errors (inverse of the negative
    Hessian), log-likelihood, task count and whether it converged.
    """
    by = by or []
    k = len(names)
    spark = tasks.sparkSession
    state: dict[tuple, dict] = {}
    for _ in range(max_iter):
        if by and state:
            table = spark.createDataFrame([(*key, *[float(v) for v in st["beta"]]) for key, st in state.items()],
                                          [*by, *[f"b_{n}" for n in names]])
            frame = tasks.join(F.broadcast(table), by)
            coef = {n: F.col(f"b_{n}") for n in names}
        else:
            frame = tasks
            beta0 = next(iter(state.values()))["beta"] if state else np.zeros(k)
            coef = {n: F.lit(float(beta0[a])) for a, n in enumerate(names)}
        rows = _round_stats(frame, names, n_alt, coef, by)
        done = True
        for r in rows:
            key = tuple(r[b] for b in by)
            st = state.setdefault(key, {"beta": np.zeros(k), "converged": False, "ll": -math.inf})
            g = np.array([r[f"g{a}"] for a in range(k)])
            h = np.zeros((k, k))
            for a in range(k):
                for b in range(a, k):
                    h[a, b] = h[b, a] = r[f"h{a}_{b}"]
            st.update(ll=r["ll"], n_tasks=r["n_tasks"], info=h, grad=g)
            if st["converged"]:
                continue
            step = np.linalg.solve(h, g) if np.linalg.matrix_rank(h) == k else np.linalg.lstsq(h, g, rcond=None)[0]
            if np.max(np.abs(step)) < 1e-9 or np.max(np.abs(g)) < tol:
                st["converged"] = True
                continue
            st["beta"] = st["beta"] + step
            done = False
        if done:
            break
    out = {}
    for key, st in state.items():
        try:
            se = np.sqrt(np.clip(np.diag(np.linalg.inv(st["info"])), 0.0, None))
        except np.linalg.LinAlgError:
            se = np.full(k, np.nan)
        out[key] = {"names": names, "beta": st["beta"], "se": se, "loglik": st["ll"], "n_tasks": st["n_tasks"],
                    "converged": st["converged"]}
    return out


def choice_shares(utilities: list[float]) -> list[float]:
    """Logit shares exp(u) / sum exp(u) of offers in one market."""
    u = np.asarray(utilities, dtype=float)
    e = np.exp(u - u.max())
    return list(e / e.sum())
