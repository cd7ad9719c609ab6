"""Customer-survey jobs: intake validation, correlations, factor analysis, CFA and structural models.

Rows are reduced once to item moments (a p x p covariance matrix from one
Spark aggregate); the factor and structural fits then work on that matrix.
Bootstrap replicates are weighted moment passes inside each partition, one
partial row per replicate, and the replicate fits run as grouped tasks.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import factor as fa
from cohortkit.functions.dist import chi2_sf
from cohortkit.operators.iterate import fit_gaussian_mixtures, sum_partials
from cohortkit.operators.moments import (covariance_from_replicate, covariance_matrix, pairwise_correlations,
                                         replicate_moments)
from cohortkit.operators.sem import RamModel, fit_factors, fit_indices, fit_sem, modification_indices, robust_errors
from cohortkit.operators.stats import small_frame
from cohortkit.session import scratch_path, ship_package
from cohortkit.sources.tables import read_table

PERCEPTION = [f"x{i}" for i in range(6, 19)]
OUTCOMES = ["x19", "x20", "x21", "x22"]
ITEMS = PERCEPTION + OUTCOMES
SECOND_BATTERY = ["imag1", "imag2", "expe1", "expe2", "loy1", "loy2", "loy3", "val1", "val2", "val3"]
SENTINEL = -99.0
# Customer tenure labels accepted in x1.
TENURE_LEVELS = ["Less than 1 year", "1 to 5 years", "Over 5 years"]
# Default assignment of the thirteen perception items to four factors.
DEFAULT_FACTORS = {"F1": ["x6", "x9", "x13", "x17"], "F2": ["x7", "x10", "x14"],
                   "F3": ["x8", "x12", "x16"], "F4": ["x11", "x15", "x18"]}
SATISFACTION = {"SAT": ["x19", "x20", "x21"]}


def latest_forms(responses: DataFrame) -> DataFrame:
    """One row per resp_id: the form with the latest submitted_at (a resubmission supersedes)."""
    cols = [c for c in responses.columns if c not in ("resp_id", "submitted_at")]
    latest = F.max(F.struct("submitted_at", *cols)).alias("w")
    return responses.groupBy("resp_id").agg(latest).select(
        "resp_id", *[F.col(f"w.{c}").alias(c) for c in cols], F.col("w.submitted_at").alias("submitted_at"))


def load_forms(spark: SparkSession, root: str) -> DataFrame:
    return latest_forms(read_table(spark, root, "survey_responses"))


def validate_forms(forms: DataFrame) -> DataFrame:
    """Sentinels become null; adds valid, n_missing and reason (first failing column in table order)."""
    fixed = forms.select(*[F.when(F.col(c) == SENTINEL, F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)
                           if c in SECOND_BATTERY else F.col(c) for c in forms.columns])
    checks = [("x1", F.col("x1").isNull() | ~F.col("x1").isin(*TENURE_LEVELS))]
    for c in [c for c in forms.columns if c in ITEMS or c in SECOND_BATTERY]:
        low, high = (0.0, 10.0) if c in ITEMS else (1.0, 7.0)
        checks.append((c, F.col(c).isNotNull() & ((F.col(c) < low) | (F.col(c) > high))))
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    n_missing = sum((F.col(c).isNull().cast("int") for c in ITEMS + SECOND_BATTERY), F.lit(0))
    return fixed.select("*", reason.alias("reason"), n_missing.cast("int").alias("n_missing")) \
        .withColumn("valid", F.col("reason").isNull())


def survey_intake_validation(spark: SparkSession, root: str) -> DataFrame:
    """Latest form per respondent, range and label checks; valid forms and the quarantine are written out."""
    checked = validate_forms(load_forms(spark, root))
    target = scratch_path(spark, "survey-intake")
    checked.filter("valid").drop("valid", "reason").write.parquet(f"{target}/clean")
    checked.filter(~F.col("valid")).write.parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/clean").select("resp_id", F.lit(True).alias("valid"), "n_missing",
                                                       F.lit(None).cast("string").alias("reason")) \
        .unionByName(spark.read.parquet(f"{target}/quarantine").select("resp_id", "valid", "n_missing", "reason"))


def survey_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r and pair count for every ordered pair of x6..x22, pairwise deletion."""
    pairs = pairwise_correlations(load_forms(spark, root), ITEMS)
    rows = [(a, b, n, r) for a, b, n, r in pairs] + [(b, a, n, r) for a, b, n, r in pairs]
    return small_frame(spark, rows, "a string, b string, n bigint, r double")


def factor_adequacy(spark: SparkSession, root: str) -> DataFrame:
    """Bartlett sphericity, KMO overall and per item, and eigenvalues of the item correlations."""
    n, _, cov = covariance_matrix(load_forms(spark, root), PERCEPTION)
    r = fa.correlation_from_covariance(cov)
    chi2, df, p = fa.bartlett_sphericity(r, n)
    overall, per_item = fa.kmo(r)
    eig = np.sort(np.linalg.eigvalsh(r))[::-1]
    rows = [(item, float(per_item[i]), float(eig[i]), chi2, df, p) for i, item in enumerate(PERCEPTION)]
    rows.append(("ALL", overall, None, chi2, df, p))
    return small_frame(spark, rows, "item string, kmo double, eigenvalue double, bartlett_chi2 double, "
                                    "bartlett_df int, bartlett_p double")


def exploratory_factors(spark: SparkSession, root: str, n_factors: int = 4) -> DataFrame:
    """Maximum-likelihood factors of the perception items, varimax-rotated: loadings and communalities."""
    n, _, cov = covariance_matrix(load_forms(spark, root), PERCEPTION)
    r = fa.correlation_from_covariance(cov)
    loadings, psi, converged = fa.ml_factor_analysis(r, n_factors)
    rotated = fa.orient_factors(fa.varimax(loadings))
    communality = np.sum(rotated ** 2, axis=1)
    rows = [(item, f"F{j + 1}", float(rotated[i, j]), float(communality[i]), float(1.0 - communality[i]), converged)
            for i, item in enumerate(PERCEPTION) for j in range(n_factors)]
    return small_frame(spark, rows, "item string, factor string, loading double, communality double, "
                                    "uniqueness double, converged boolean")


def _cfa(spark: SparkSession, root: str, factors: dict[str, list[str]] | None = None, ddof: int = 0):
    factors = factors or DEFAULT_FACTORS
    model = RamModel(dict(factors))
    n, _, cov = covariance_matrix(load_forms(spark, root), model.observed, ddof=ddof)
    return model, fit_sem(model, cov, n)


def parameter_table(fit) -> list[tuple]:
    se = fit.std_errors()
    std = fit.standardized()
    rows = [(f, "=~", item, 1.0, float(s), None) for f, item, s in fit.standardized_fixed_loadings()]
    for k, prm in enumerate(fit.model.free):
        rows.append((prm.lhs, prm.op, prm.rhs, float(fit.theta[k]), float(std[k]), float(se[k])))
    return rows


def survey_cfa(spark: SparkSession, root: str, factors: dict[str, list[str]] | None = None) -> DataFrame:
    """Four correlated factors of the perception items by maximum likelihood; raw, standardised and SE."""
    _, fit = _cfa(spark, root, factors)
    return small_frame(spark, parameter_table(fit),
                       "lhs string, op string, rhs string, estimate double, std_all double, std_error double")


def cfa_fit_indices(spark: SparkSession, root: str, factors: dict[str, list[str]] | None = None) -> DataFrame:
    """Chi-square, CFI, TLI, RMSEA and SRMR of the confirmatory model, with the usual cut-offs."""
    _, fit = _cfa(spark, root, factors)
    ix = fit_indices(fit)
    ok = (ix["cfi"] > 0.90 and (ix["tli"] or 0) > 0.90 and (ix["rmsea"] if ix["rmsea"] is not None else 1) < 0.08
          and ix["srmr"] < 0.08)
    row = (ix["n"], ix["chi2"], ix["df"], ix["p_value"], ix["cfi"], ix["tli"], ix["rmsea"], ix["srmr"], bool(ok))
    return small_frame(spark, [row], "n bigint, chi2 double, df int, p_value double, cfi double, tli double, "
                                     "rmsea double, srmr double, acceptable boolean")


def scale_reliability(spark: SparkSession, root: str, factors: dict[str, list[str]] | None = None) -> DataFrame:
    """Per factor: Cronbach alpha, composite reliability (omega), AVE and the Fornell-Larcker check."""
    factors = factors or DEFAULT_FACTORS
    model, fit = _cfa(spark, root, factors)
    n = fit.n
    cov1 = fit.s * n / (n - 1)
    std = {(f, item): s for f, item, s in fit.standardized_fixed_loadings()}
    for k, prm in enumerate(model.free):
        if prm.op == "=~":
            std[(prm.lhs, prm.rhs)] = fit.standardized()[k]
    c = fit.total_covariance()
    rows = []
    for f, items in factors.items():
        idx = [model.index[i] for i in items]
        k = len(items)
        block = cov1[np.ix_(idx, idx)]
        alpha = k / (k - 1) * (1 - np.trace(block) / block.sum()) if k > 1 else None
        lam = np.array([std[(f, i)] for i in items])
        omega = lam.sum() ** 2 / (lam.sum() ** 2 + np.sum(1 - lam ** 2))
        ave = float(np.mean(lam ** 2))
        fi = model.index[f]
        corr = [abs(c[fi, model.index[g]] / np.sqrt(c[fi, fi] * c[model.index[g], model.index[g]]))
                for g in factors if g != f]
        max_corr = float(max(corr)) if corr else None
        rows.append((f, k, alpha, float(omega), ave, float(np.sqrt(ave)), max_corr,
                     bool(max_corr is not None and np.sqrt(ave) > max_corr)))
    return small_frame(spark, rows, "factor string, k int, alpha double, omega double, ave double, sqrt_ave double, "
                                    "max_corr double, discriminant_ok boolean")


def factor_merge_tests(spark: SparkSession, root: str, factors: dict[str, list[str]] | None = None) -> DataFrame:
    """For each pair of factors, how much worse the confirmatory model fits with one factor in place of the two.

    A small difference means that the two scales don't measure different things. Every fit is the best of several starts.
    """
    factors = factors or DEFAULT_FACTORS
    items = [i for own in factors.values() for i in own]
    n, _, cov = covariance_matrix(load_forms(spark, root), items)
    full = fit_factors(factors, items, cov, n)
    chi2, df, _ = full.chi_square()
    c, index = full.total_covariance(), full.model.index
    rows = []
    for a, b in itertools.combinations(sorted(factors), 2):
        rest = {f: own for f, own in factors.items() if f not in (a, b)}
        merged, merged_df, _ = fit_factors({**rest, f"{a}+{b}": factors[a] + factors[b]}, items, cov, n).chi_square()
        worse = max(0.0, merged - chi2)
        rows.append((a, b, float(c[index[a], index[b]] / np.sqrt(c[index[a], index[a]] * c[index[b], index[b]])), worse,
                     merged_df - df, chi2_sf(worse, merged_df - df)))
    return small_frame(spark, rows, "factor_a string, factor_b string, correlation double, chi2_diff double, df_diff int, p_value double")


def sem_robust_errors(spark: SparkSession, root: str, factors: dict[str, list[str]] | None = None) -> DataFrame:
    """Free parameters of the satisfaction model with standard errors that hold for answers that aren't normal.

    A second pass over the forms adds up the fourth moments that these errors need.
    """
    model = satisfaction_model(factors)
    forms = load_forms(spark, root).select(*[F.col(c).cast("double").alias(c) for c in model.observed]).dropna()
    n, means, cov = covariance_matrix(forms, model.observed)
    fit = fit_sem(model, cov, n, tol=1e-14)
    i, j = np.tril_indices(model.p)

    def stats(x):
        off = (x[:, i] - means[i]) * (x[:, j] - means[j]) - cov[i, j]
        return (off.T @ off).ravel()

    fourth = sum_partials(forms, model.observed, stats, len(i) ** 2).reshape(len(i), len(i)) / n
    normal, robust = robust_errors(fit, fourth)
    rows = [(p.lhs, p.op, p.rhs, float(t), float(a), float(b), float(t / b), math.erfc(abs(t / b) / math.sqrt(2)))
            for p, t, a, b in zip(model.free, fit.theta, normal, robust)]
    return small_frame(spark, rows, "lhs string, op string, rhs string, estimate double, normal_se double, robust_se double, z double, "
                                    "p_value double")


def satisfaction_model(factors: dict[str, list[str]] | None = None) -> RamModel:
    factors = dict(factors or DEFAULT_FACTORS)
    return RamModel({**factors, **SATISFACTION}, {"SAT": list(factors)})


def _structural_rows(fit) -> list[tuple]:
    std = fit.standardized()
    rows = [(prm.lhs, prm.rhs, float(fit.theta[k]), float(std[k]))
            for k, prm in enumerate(fit.model.free) if prm.op == "~"]
    c = fit.total_covariance()
    sat = fit.model.index["SAT"]
    psi = [fit.theta[k] for k, prm in enumerate(fit.model.free) if prm.op == "~~" and prm.lhs == prm.rhs == "SAT"][0]
    r2 = float(1.0 - psi / c[sat, sat])
    return rows + [("SAT", "R2", r2, r2)]


def satisfaction_sem(spark: SparkSession, root: str, factors: dict[str, list[str]] | None = None) -> DataFrame:
    """Satisfaction factor (x19-x21) regressed on the four perception factors; paths and R-squared."""
    model = satisfaction_model(factors)
    n, _, cov = covariance_matrix(load_forms(spark, root), model.observed)
    fit = fit_sem(model, cov, n)
    return small_frame(spark, _structural_rows(fit), "lhs string, rhs string, estimate double, std_all double")


def cfa_modification_indices(spark: SparkSession, root: str, factors: dict[str, list[str]] | None = None) -> DataFrame:
    """Score tests for every cross-loading and error covariance fixed at zero, largest first."""
    _, fit = _cfa(spark, root, factors)
    rows = [(prm.lhs, prm.op, prm.rhs, mi, epc) for prm, mi, epc in modification_indices(fit)]
    return small_frame(spark, rows, "lhs string, op string, rhs string, mi double, epc double") \
        .orderBy(F.desc("mi"), "lhs", "op", "rhs")


def sem_bootstrap(spark: SparkSession, root: str, replicates: int = 500, seed: int = 42,
                  factors: dict[str, list[str]] | None = None) -> DataFrame:
    """Poisson-weight bootstrap of the structural paths: mean, SD and percentile interval per path."""
    model = satisfaction_model(factors)
    forms = load_forms(spark, root)
    n, means, cov = covariance_matrix(forms, model.observed)
    full = fit_sem(model, cov, n)
    moments = replicate_moments(forms, "resp_id", model.observed, replicates, seed, means)
    ship_package(spark)
    observed, centre = model.observed, means
    paths = [(prm.lhs, prm.rhs) for prm in model.free if prm.op == "~"]

    def refit(frame: pd.DataFrame) -> pd.DataFrame:
        from cohortkit.operators.sem import RamModel as Model, fit_sem as fit_one
        out = []
        local = Model(dict(model.measurement), dict(model.regressions))
        for row in frame.itertuples(index=False):
            _, s = covariance_from_replicate(row.n, np.asarray(row.sums), np.asarray(row.cross), centre)
            try:
                res = fit_one(local, s, int(round(row.n)))
                ok = res.converged
                values = [float(res.theta[k]) for k, prm in enumerate(local.free) if prm.op == "~"]
            except np.linalg.LinAlgError:
                ok, values = False, [float("nan")] * len(paths)
            for (lhs, rhs), v in zip(paths, values):
                out.append((int(row.replicate), lhs, rhs, v, ok))
        return pd.DataFrame(out, columns=["replicate", "lhs", "rhs", "value", "converged"])

    fits = moments.groupBy("replicate").applyInPandas(
        refit, "replicate int, lhs string, rhs string, value double, converged boolean")
    kept = fits.filter("converged")
    summary = kept.groupBy("lhs", "rhs").agg(
        F.avg("value").alias("boot_mean"), F.stddev_samp("value").alias("boot_sd"),
        F.percentile("value", 0.025).alias("ci_low"), F.percentile("value", 0.975).alias("ci_high"),
        F.count(F.lit(1)).cast("int").alias("n_replicates"))
    estimates = small_frame(spark, [(r[0], r[1], r[2]) for r in _structural_rows(full) if r[1] != "R2"],
                            "lhs string, rhs string, estimate double")
    return estimates.join(summary, ["lhs", "rhs"], "left").select(
        "lhs", "rhs", "estimate", "boot_mean", "boot_sd", "ci_low", "ci_high",
        F.coalesce("n_replicates", F.lit(0)).alias("n_replicates"))


def survey_item_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Average-linkage merges of the perception items on 1 - |r|, with heights and relative jumps."""
    pairs = pairwise_correlations(load_forms(spark, root), PERCEPTION)
    p = len(PERCEPTION)
    pos = {c: i for i, c in enumerate(PERCEPTION)}
    dist = np.zeros((p, p))
    for a, b, _, r in pairs:
        dist[pos[a], pos[b]] = dist[pos[b], pos[a]] = 1.0 - abs(r if r is not None else 0.0)
    rows, total = [], 0.0
    for step, left, right, h in fa.average_linkage(PERCEPTION, dist):
        rows.append((step, left, right, h, h / total if step > 1 and total > 0 else None))
        total += h
    return small_frame(spark, rows, "step int, left array<string>, right array<string>, height double, jump double")


def survey_gaussian_mixture(spark: SparkSession, root: str, max_k: int = 6, starts: int = 3,
                            seed: int = 42) -> DataFrame:
    """Full-covariance Gaussian mixtures of x19..x22 for k = 1..max_k, chosen by BIC (larger is better).

    All k and all starts are fitted together by EM, one pass over the
    persisted rows per round; start s takes as centres the rows with the
    smallest seeded hash of resp_id.
    """
    data = load_forms(spark, root).select("resp_id", *OUTCOMES).dropna().persist()
    n, _, cov = covariance_matrix(data, OUTCOMES)
    d = len(OUTCOMES)
    loglik1 = -0.5 * n * (d * np.log(2 * np.pi) + np.linalg.slogdet(cov)[1] + d)
    models = []
    for s in range(starts):
        picks = data.orderBy(F.xxhash64("resp_id", F.lit(seed + s)), "resp_id").limit(max_k).collect()
        centres = np.array([[r[c] for c in OUTCOMES] for r in picks])
        for k in range(2, min(max_k, len(centres)) + 1):
            models.append({"k": k, "weights": np.full(k, 1.0 / k), "means": centres[:k].copy(),
                           "covs": np.repeat(cov[None, :, :], k, axis=0)})
    fitted = fit_gaussian_mixtures(data, OUTCOMES, models)
    data.unpersist()
    best = {1: float(loglik1)}
    for m in fitted:
        best[m["k"]] = max(best.get(m["k"], -np.inf), float(m["loglik"]))
    rows = []
    for k in sorted(best):
        n_params = k - 1 + d * k + d * (d + 1) // 2 * k
        rows.append((k, best[k], n_params, 2 * best[k] - n_params * np.log(n)))
    top = max(range(len(rows)), key=lambda i: rows[i][3])
    out = [(k, ll, npar, bic, i == top) for i, (k, ll, npar, bic) in enumerate(rows)]
    return small_frame(spark, out, "k int, loglik double, n_params int, bic double, chosen boolean")
