"""PLS path model of image, expectation, value and loyalty (second survey battery).

Sentinel answers are imputed once on the latest forms; the PLS algorithm
then runs on the item correlation matrix (one Spark aggregate). Bootstrap
replicates are Poisson-weighted moment passes with the refits spread over
grouped tasks; cross-validated prediction applies per-fold affine predictors
to held-out rows in one Spark pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import seeded_uniform
from cohortkit.operators import regression as rg
from cohortkit.operators.moments import covariance_from_replicate, covariance_matrix, replicate_moments
from cohortkit.operators.pls import PlsModel, fit_pls, htmt
from cohortkit.operators.stats import small_frame
from cohortkit.plans.common import materialize
from cohortkit.plans.survey import SENTINEL, load_forms
from cohortkit.session import scratch_path, ship_package

BLOCKS = {"image": ["imag1", "imag2"], "expectation": ["expe1", "expe2"],
          "value": ["val1", "val2", "val3"], "loyalty": ["loy1", "loy2", "loy3"]}
PATHS = [("image", "value"), ("expectation", "value"), ("image", "loyalty"), ("value", "loyalty")]
MODEL = PlsModel(BLOCKS, PATHS)
ITEMS = MODEL.items
FORMATIVE = PlsModel(BLOCKS, [("image", "loyalty"), ("expectation", "loyalty"), ("loyalty", "value")], ("image", "expectation", "value"))


def imputed_items(spark: SparkSession, root: str) -> DataFrame:
    """Latest forms with -99 read as missing and replaced by the column mean of the other rows."""
    forms = load_forms(spark, root).select("resp_id", *[
        F.when(F.col(c) == SENTINEL, F.lit(None).cast("double")).otherwise(F.col(c)).alias(c) for c in ITEMS])
    means = forms.agg(*[F.avg(c).alias(c) for c in ITEMS]).collect()[0]
    return forms.select("resp_id", *[F.coalesce(F.col(c), F.lit(float(means[c]))).alias(c) for c in ITEMS])


def _corr(cov: np.ndarray) -> np.ndarray:
    sd = np.sqrt(np.diag(cov))
    return cov / np.outer(sd, sd)


def _fit(spark: SparkSession, root: str):
    data = imputed_items(spark, root)
    n, means, cov = covariance_matrix(data, ITEMS, ddof=1)
    return data, n, means, cov, fit_pls(MODEL, _corr(cov))


def pls_loyalty_model(spark: SparkSession, root: str) -> DataFrame:
    """Standardised path coefficients and R-squared of the PLS model."""
    *_, fit = _fit(spark, root)
    rows = [(s, t, fit.paths[(s, t)], fit.r2[t]) for s, t in PATHS]
    return small_frame(spark, rows, "source string, target string, coefficient double, target_r2 double")


def pls_measurement_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per construct: Cronbach alpha, composite reliability, AVE and the largest HTMT ratio."""
    _, _, _, cov, fit = _fit(spark, root)
    corr = _corr(cov)
    pos, idx = 0, {}
    for c, items in BLOCKS.items():
        idx[c] = list(range(pos, pos + len(items)))
        pos += len(items)
    rows = []
    for c, items in BLOCKS.items():
        k = len(items)
        block = corr[np.ix_(idx[c], idx[c])]
        alpha = k / (k - 1) * (1 - k / block.sum()) if k > 1 else None
        lam = fit.loadings[c]
        rho = lam.sum() ** 2 / (lam.sum() ** 2 + np.sum(1 - lam ** 2))
        ave = float(np.mean(lam ** 2))
        worst = max(htmt(corr, idx[c], idx[d]) for d in BLOCKS if d != c)
        rows.append((c, alpha, float(rho), ave, worst, bool(worst < 0.85)))
    return small_frame(spark, rows, "construct string, alpha double, rho_c double, ave double, max_htmt double, "
                                    "htmt_ok boolean")


def pls_structural_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per path: collinearity of the source among the target's predictors (VIF) and effect size f-squared."""
    *_, fit = _fit(spark, root)
    sc = fit.score_corr
    ci = {c: i for i, c in enumerate(MODEL.constructs)}

    def r2(y, xs):
        if not xs:
            return 0.0
        rxx, rxy = sc[np.ix_(xs, xs)], sc[xs, y]
        return float(rxy @ np.linalg.solve(rxx, rxy))

    rows = []
    for s, t in PATHS:
        preds = [ci[p] for p in MODEL.predecessors(t)]
        others = [p for p in preds if p != ci[s]]
        vif = 1.0 / (1.0 - r2(ci[s], others)) if others else 1.0
        with_s, without = r2(ci[t], preds), r2(ci[t], others)
        rows.append((s, t, vif, (with_s - without) / (1 - with_s), with_s))
    return small_frame(spark, rows, "source string, target string, vif double, f2 double, r2 double")


def _effects(fit) -> dict[str, float]:
    p = fit.paths
    out = {f"{s}->{t}": p[(s, t)] for s, t in PATHS}
    indirect = p[("image", "value")] * p[("value", "loyalty")]
    out["image->value->loyalty"] = indirect
    out["image->loyalty total"] = p[("image", "loyalty")] + indirect
    return out


def pls_bootstrap_paths(spark: SparkSession, root: str, replicates: int = 1000, seed: int = 42) -> DataFrame:
    """Poisson-weight bootstrap of the paths, the indirect and the total effect of image on loyalty."""
    data, n, means, cov, fit = _fit(spark, root)
    full = _effects(fit)
    moments = replicate_moments(data, "resp_id", ITEMS, replicates, seed, means)
    ship_package(spark)
    centre = means

    def refit(frame: pd.DataFrame) -> pd.DataFrame:
        from cohortkit.operators.pls import fit_pls as fit_one
        out = []
        for row in frame.itertuples(index=False):
            _, c = covariance_from_replicate(row.n, np.asarray(row.sums), np.asarray(row.cross), centre)
            try:
                res = fit_one(MODEL, _corr(c))
                for name, v in _effects(res).items():
                    out.append((int(row.replicate), name, float(v)))
            except np.linalg.LinAlgError:
                continue
        return pd.DataFrame(out, columns=["replicate", "effect", "value"])

    boot = moments.groupBy("replicate").applyInPandas(refit, "replicate int, effect string, value double")
    summary = boot.groupBy("effect").agg(
        F.avg("value").alias("boot_mean"), F.stddev_samp("value").alias("boot_sd"),
        F.percentile("value", 0.025).alias("ci_low"), F.percentile("value", 0.975).alias("ci_high"))
    est = small_frame(spark, list(full.items()), "effect string, estimate double")
    return est.join(summary, "effect", "left").select(
        "effect", "estimate", "boot_mean", "boot_sd", (F.col("estimate") / F.col("boot_sd")).alias("t"),
        "ci_low", "ci_high")


def _score_column(fit, construct: str, means, sds) -> F.Column:
    items = BLOCKS[construct]
    w = fit.weights[construct]
    pos = [ITEMS.index(i) for i in items]
    return sum(((F.col(i) - F.lit(float(means[p]))) / F.lit(float(sds[p])) * F.lit(float(wv))
                for i, p, wv in zip(items, pos, w)), F.lit(0.0))


def pls_moderation(spark: SparkSession, root: str) -> DataFrame:
    """Two-stage moderation: value x expectation score product as an extra predictor of loyalty."""
    data, n, means, cov, fit = _fit(spark, root)
    sds = np.sqrt(np.diag(cov))
    scores = data.select(*[_score_column(fit, c, means, sds).alias(c) for c in BLOCKS])
    scores = scores.withColumn("interaction", F.col("value") * F.col("expectation"))
    cols = ["image", "value", "interaction", "loyalty"]
    _, _, c = covariance_matrix(scores, cols, ddof=1)

    def ols(xs):
        ix = [cols.index(x) for x in xs]
        y = cols.index("loyalty")
        b = np.linalg.solve(c[np.ix_(ix, ix)], c[ix, y])
        return b, float(b @ c[ix, y] / c[y, y])

    b, r2_with = ols(["image", "value", "interaction"])
    _, r2_without = ols(["image", "value"])
    rows = [(level, float(b[1] + level * b[2]), float(b[2]), r2_with, r2_without) for level in (-1, 0, 1)]
    return small_frame(spark, rows, "level int, slope double, interaction_path double, r2_with double, "
                                    "r2_without double")


def pls_predict_error(spark: SparkSession, root: str, folds: int = 10, seed: int = 42) -> DataFrame:
    """10-fold item prediction of value and loyalty items through the model, against per-item OLS."""
    data = imputed_items(spark, root).withColumn(
        "fold", F.floor(seeded_uniform(seed, "resp_id") * folds).cast("int"))
    grams = rg.gram_by_group(data, {"one": F.lit(1.0), **{c: F.col(c) for c in ITEMS}}, F.lit(0.0),
                             group=F.col("fold"))
    total = sum(grams.values())
    exo = BLOCKS["image"] + BLOCKS["expectation"]
    endo = BLOCKS["value"] + BLOCKS["loyalty"]
    ex_idx = [ITEMS.index(i) for i in exo]
    params = []
    for k, g in grams.items():
        t = (total - g)[:-1, :-1]
        n = t[0, 0]
        mean = t[0, 1:] / n
        cov = (t[1:, 1:] - n * np.outer(mean, mean)) / (n - 1)
        sd = np.sqrt(np.diag(cov))
        fit = fit_pls(MODEL, _corr(cov))
        # Exogenous scores as affine maps of the raw exogenous items.
        score = {}
        for c in ("image", "expectation"):
            coef = np.zeros(len(exo))
            for item, wv in zip(BLOCKS[c], fit.weights[c]):
                coef[exo.index(item)] = wv / sd[ITEMS.index(item)]
            score[c] = (-(coef @ mean[ex_idx]), coef)
        p = fit.paths
        value = tuple(p[("image", "value")] * score["image"][i] + p[("expectation", "value")] * score["expectation"][i]
                      for i in range(2))
        loyal = tuple(p[("image", "loyalty")] * score["image"][i] + p[("value", "loyalty")] * value[i]
                      for i in range(2))
        hat = {"value": value, "loyalty": loyal}
        sxx = cov[np.ix_(ex_idx, ex_idx)]
        for c in ("value", "loyalty"):
            for item, lam in zip(BLOCKS[c], fit.loadings[c]):
                j = ITEMS.index(item)
                c0 = mean[j] + sd[j] * lam * hat[c][0]
                cvec = sd[j] * lam * hat[c][1]
                b = np.linalg.solve(sxx, cov[ex_idx, j])
                params.append((int(k), item, float(c0), *map(float, cvec), float(mean[j] - b @ mean[ex_idx]),
                               *map(float, b), float(mean[j])))
    schema = ("fold int, item string, p0 double, " + ", ".join(f"p{i + 1} double" for i in range(len(exo))) +
              ", l0 double, " + ", ".join(f"l{i + 1} double" for i in range(len(exo))) + ", m double")
    table = small_frame(spark, params, schema)
    long = data.select("fold", *exo, F.explode(F.array(*[F.struct(F.lit(i).alias("item"), F.col(i).alias("y"))
                                                          for i in endo])).alias("e")) \
        .select("fold", *exo, "e.item", "e.y")
    joined = long.join(F.broadcast(table), ["fold", "item"])
    pls_pred = F.col("p0") + sum((F.col(f"p{i + 1}") * F.col(x) for i, x in enumerate(exo)), F.lit(0.0))
    lm_pred = F.col("l0") + sum((F.col(f"l{i + 1}") * F.col(x) for i, x in enumerate(exo)), F.lit(0.0))
    err = joined.select("item", (F.col("y") - pls_pred).alias("ep"), (F.col("y") - lm_pred).alias("el"),
                        (F.col("y") - F.col("m")).alias("em"))
    return err.groupBy("item").agg(
        F.sqrt(F.avg(F.col("ep") ** 2)).alias("rmse_pls"), F.avg(F.abs("ep")).alias("mae_pls"),
        F.sqrt(F.avg(F.col("el") ** 2)).alias("rmse_lm"), F.avg(F.abs("el")).alias("mae_lm"),
        (1 - F.sum(F.col("ep") ** 2) / F.sum(F.col("em") ** 2)).alias("q2_predict"))


def pls_formative_constructs(spark: SparkSession, root: str, global_item: str = "loy1", replicates: int = 1000, seed: int = 42) -> DataFrame:
    """Quality of items that make up image, expectation and value, in a path model where loyalty alone is reflective.

    Per item: weight with bootstrap error and interval, correlation with the construct's score, and collinearity with the
    construct's other items. ``redundancy`` is the multiple correlation of ``global_item`` with a formative construct's items.
    Path coefficients and R-squared are written to the shared folder as a side table.
    """
    data = materialize(imputed_items(spark, root))
    _, means, cov = covariance_matrix(data, ITEMS, ddof=1)
    corr = _corr(cov)
    fit = fit_pls(FORMATIVE, corr)
    paths = [(s, t, fit.paths[s, t], fit.r2[t]) for s, t in FORMATIVE.paths]
    small_frame(spark, paths, "source string, target string, coefficient double, target_r2 double") \
        .coalesce(1).write.parquet(scratch_path(spark, "pls-formative-paths"))
    ship_package(spark)

    def refit(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in frame.itertuples(index=False):
            _, c = covariance_from_replicate(row.n, np.asarray(row.sums), np.asarray(row.cross), means)
            try:
                out += zip(ITEMS, np.concatenate(list(fit_pls(FORMATIVE, _corr(c)).weights.values())))
            except np.linalg.LinAlgError:
                continue
        return pd.DataFrame(out, columns=["item", "value"])

    moments = replicate_moments(data, "resp_id", ITEMS, replicates, seed, means)
    boot = moments.groupBy("replicate").applyInPandas(refit, "item string, value double").groupBy("item").agg(
        F.stddev_samp("value").alias("boot_sd"), F.percentile("value", 0.025).alias("ci_low"), F.percentile("value", 0.975).alias("ci_high"))
    rows = []
    for construct, items in BLOCKS.items():
        own = [ITEMS.index(i) for i in items]
        inverse = np.linalg.inv(corr[np.ix_(own, own)])
        with_global = corr[own, ITEMS.index(global_item)]
        redundancy = float(np.sqrt(with_global @ inverse @ with_global)) if construct in FORMATIVE.formative else None
        rows += [(construct, item, fit.weights[construct][i], fit.loadings[construct][i], inverse[i, i], redundancy) for i, item in enumerate(items)]
    found = small_frame(spark, rows, "construct string, item string, weight double, loading double, vif double, redundancy double")
    return found.join(boot, "item", "left").select("construct", "item", "weight", "loading", "vif", "boot_sd", "ci_low", "ci_high", "redundancy")
