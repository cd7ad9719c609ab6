"""Descriptive statistics and tests as Spark aggregates.

Each operator shuffles only its group keys; the finishing arithmetic of small
result tables (a contingency table, a handful of group moments) runs on the
driver, whose size depends on the number of levels, never on the row count.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dist import chi2_sf, f_sf


def row_mean(cols: list[str]) -> Column:
    """Mean of the non-null values among ``cols`` (null when all are null)."""
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in cols), F.lit(0.0))
    count = sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))
    return F.when(count > 0, total / count)


def contingency(df: DataFrame, row: str, col: str) -> list[tuple]:
    """(row level, column level, n) for every combination of observed levels, empty cells included."""
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("n")).collect()
    rows = sorted({r[0] for r in counts})
    cols = sorted({r[1] for r in counts})
    seen = {(r[0], r[1]): r[2] for r in counts}
    return [(a, b, int(seen.get((a, b), 0))) for a in rows for b in cols]


def pearson_chi_square(cells: list[tuple]) -> dict:
    """Expected counts, residuals, statistic, df and p-value of a two-way table.

    The Yates continuity correction applies to 2 x 2 tables only.
    """
    rows = sorted({c[0] for c in cells})
    cols = sorted({c[1] for c in cells})
    n = {(a, b): v for a, b, v in cells}
    row_tot = {a: sum(n[(a, b)] for b in cols) for a in rows}
    col_tot = {b: sum(n[(a, b)] for a in rows) for b in cols}
    total = sum(row_tot.values())
    yates = len(rows) == 2 and len(cols) == 2
    out = {}
    stat = 0.0
    for a in rows:
        for b in cols:
            e = row_tot[a] * col_tot[b] / total if total else float("nan")
            res = (n[(a, b)] - e) / math.sqrt(e) if e > 0 else None
            out[(a, b)] = (e, res)
            if e > 0:
                dev = abs(n[(a, b)] - e)
                if yates:
                    dev = max(dev - 0.5, 0.0)
                stat += dev * dev / e
    df = (len(rows) - 1) * (len(cols) - 1)
    return {"cells": out, "row_tot": row_tot, "col_tot": col_tot, "total": total,
            "chi_square": stat, "df": df, "p_value": chi2_sf(stat, df) if df > 0 else None}


def oneway_anova(df: DataFrame, group: str, value: str, by: list[str] | None = None) -> list[dict]:
    """One-way ANOVA of ``value`` across ``group`` (optionally per ``by`` keys).

    One aggregate of per-group n, mean and population variance; sums of squares
    are combined on the driver from those k moments.
    """
    by = by or []
    moments = (df.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
               .groupBy(*by, group)
               .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.var_pop(value).alias("var"))
               .collect())
    results: dict[tuple, list] = {}
    for r in moments:
        results.setdefault(tuple(r[b] for b in by), []).append(r)
    out = []
    for key, groups in results.items():
        n = sum(g["n"] for g in groups)
        k = len(groups)
        grand = sum(g["n"] * g["mean"] for g in groups) / n
        ss_between = sum(g["n"] * (g["mean"] - grand) ** 2 for g in groups)
        ss_within = sum(g["n"] * (g["var"] or 0.0) for g in groups)
        f = (ss_between / (k - 1)) / (ss_within / (n - k)) if k > 1 and n > k and ss_within > 0 else None
        out.append({**dict(zip(by, key)), "n": n, "k": k,
                    "group_means": {g[group]: float(g["mean"]) for g in groups},
                    "ss_between": ss_between, "ss_within": ss_within, "f": f,
                    "p_value": f_sf(f, k - 1, n - k) if f is not None else None})
    return out


def cohen_kappa(cells: list[tuple], classes: list) -> tuple[float, float]:
    """Accuracy and unweighted Cohen kappa of (actual, predicted, n) cells."""
    total = sum(c[2] for c in cells)
    agree = sum(c[2] for c in cells if c[0] == c[1])
    row = {k: sum(c[2] for c in cells if c[0] == k) for k in classes}
    col = {k: sum(c[2] for c in cells if c[1] == k) for k in classes}
    po = agree / total if total else float("nan")
    pe = sum(row[k] * col[k] for k in classes) / (total * total) if total else float("nan")
    kappa = (po - pe) / (1 - pe) if pe != 1 else float("nan")
    return po, kappa


def small_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A DataFrame from a driver-side result whose size is bounded by levels or parameters.

    NumPy scalars become Python values and NaN becomes null.
    """
    return spark.createDataFrame([tuple(_plain(v) for v in row) for row in rows], schema)


def _plain(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_plain(x) for x in v]
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (float, np.floating)):
        v = float(v)
        return None if math.isnan(v) else v
    return v
