"""What makes a house sell at a high price: logistic bands, additive effects and margin classifiers of a price flag.

The flag marks sales above a threshold, by default the 90th percentile of all prices. The logistic fit on year built needs
one count per year; the additive model takes one pass over the sales a step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cohortkit.functions.columns import seeded_uniform
from cohortkit.operators import logistic
from cohortkit.operators.iterate import sum_partials
from cohortkit.operators.keys import deal_rows, group_quantiles, rank_within
from cohortkit.operators.margins import Features, Problem, Setting, fit_margins, held_out
from cohortkit.operators.stats import small_frame
from cohortkit.plans.common import materialize
from cohortkit.session import scratch_path, ship_package
from cohortkit.sources.tables import read_table

SHARE = 0.9
TERMS = {"year_built": 4.0, "gr_liv_area": 5.0}  # degrees of freedom
KNOTS = 12
MARGIN_PREDICTORS = ["gr_liv_area", "year_built", "overall_qual", "lot_area"]
MARGIN_GRID = [Setting("radial", width, cost) for cost in (0.1, 1.0, 10.0, 100.0) for width in (0.1, 0.01, 0.001)]
LANDMARKS = 150


def flagged_sales(spark: SparkSession, root: str, columns: list[str], threshold: float | None = None) -> DataFrame:
    """``columns`` of all sales with a price, and ``flag``, 1.0 for prices above ``threshold`` and else 0.0."""
    sales = read_table(spark, root, "house_sales", list({*columns, "sale_price"})).where("sale_price IS NOT NULL")
    if threshold is None:
        found = group_quantiles(sales.select(F.lit(0).alias("all"), "sale_price"), "all", "sale_price", [SHARE]).collect()
        threshold = found[0]["q"][0] if found else 0.0
    return sales.select(*columns, (F.col("sale_price") > threshold).cast("double").alias("flag"))


def high_price_logit(spark: SparkSession, root: str, threshold: float | None = None, degree: int = 4) -> DataFrame:
    """Chance of a high price by year built, with bands of two standard errors, for every year in the sales' range.

    The log-odds are a polynomial of ``degree`` in the year. If all flags are equal, the chance is that flag; if the
    likelihood otherwise has no single finite maximum, chance and bands are null.
    """
    counts = flagged_sales(spark, root, ["year_built"], threshold).dropna().groupBy("year_built").agg(
        F.count(F.lit(1)).alias("n"), F.sum("flag").alias("flagged")).orderBy("year_built").collect()
    schema = "year int, prob double, low double, high double"
    if not counts:
        return small_frame(spark, [], schema)
    x, n, flagged = np.array([tuple(r) for r in counts], float).T
    grid = np.arange(int(x[0]), int(x[-1]) + 1)
    if flagged.sum() in (0, n.sum()):
        bands = [np.full(len(grid), float(flagged.sum() > 0)).tolist()] * 3
    elif not logistic.has_finite_polynomial(x, n, flagged, degree):
        bands = [[None] * len(grid)] * 3
    else:
        eta, error = logistic.polynomial_logit(x, n, flagged, degree, grid)
        bands = [logistic.chance(eta + k * error).tolist() for k in (0, -2, 2)]
    return small_frame(spark, list(zip(grid.tolist(), *bands)), schema)


def high_price_term_effects(spark: SparkSession, root: str, threshold: float | None = None) -> DataFrame:
    """Effects of year built, living area and neighbourhood on the log-odds of a high price, with bands.

    The first two are smooth terms, the last a free effect per neighbourhood. Sales of neighbourhoods where all flags are
    equal are left out. One row per term and value; each term's effects average 0 over the sales. If the model has no finite
    maximum, effects are null.
    """
    sales = flagged_sales(spark, root, [*TERMS, "neighborhood"], threshold).dropna()
    kept = sales.groupBy("neighborhood").agg(F.count(F.lit(1)).alias("n"), F.sum("flag").alias("flagged")).where(
        "flagged > 0 AND flagged < n").orderBy("neighborhood").collect()
    schema = "term string, x double, level string, effect double, low double, high double, intercept double"
    if not kept:
        return small_frame(spark, [], schema)
    levels = small_frame(spark, [(r["neighborhood"], k) for k, r in enumerate(kept)], "neighborhood string, place int")
    rows = materialize(sales.join(F.broadcast(levels), "neighborhood").select(
        *[F.col(c).cast("double").alias(c) for c in TERMS], F.col("place").cast("double").alias("place"), "flag"))

    knots, parts, at = [], [], len(kept)
    for name in TERMS:
        q = group_quantiles(rows.select(F.lit(0).alias("all"), name), "all", name, np.linspace(0, 1, KNOTS).tolist()).collect()[0]["q"]
        own = np.unique(q)
        knots.append(own)
        parts.append(slice(at, at + len(own)) if len(own) > 1 else slice(at, at))
        at = parts[-1].stop
    scaled = [(k - k[0]) / (k[-1] - k[0] or 1.0) for k in knots]
    totals = np.zeros(at)

    def design(x: np.ndarray) -> np.ndarray:
        """An indicator per neighbourhood, then the centred splines."""
        out = np.zeros((len(x), at))
        out[np.arange(len(x)), x[:, 2].astype(int)] = 1
        for j, part in enumerate(parts):
            if part.stop > part.start:
                out[:, part] = spline(j, x[:, j])
        return out

    def spline(j: int, values: np.ndarray) -> np.ndarray:
        return logistic.spline_basis((values - knots[j][0]) / (knots[j][-1] - knots[j][0]), scaled[j]) - totals[parts[j]]

    count = sum(r["n"] for r in kept)
    totals = sum_partials(rows, [*TERMS, "place"], lambda x: design(x).sum(axis=0), at) / count
    shares = totals[:len(kept)].copy()
    totals[:len(kept)] = 0
    smooths = [(part, logistic.roughness(own), wanted) for part, own, wanted in zip(parts, scaled, TERMS.values())
               if part.stop > part.start]
    fit = logistic.additive_logit(rows, [*TERMS, "place", "flag"], design, at, smooths)
    values = [rows.select(F.lit(name).alias("term"), F.lit(float(j)).alias("j"), F.col(name).alias("x")).distinct()
              for j, name in enumerate(TERMS)]
    if fit is None:
        none = [F.lit(None).cast("double").alias(c) for c in ("effect", "low", "high", "intercept")]
        text = F.lit(None).cast("string").alias("level")
        smooth = values[0].union(values[1]).select("term", "x", text, *none)
        return smooth.union(levels.select(F.lit("neighborhood"), F.lit(None).cast("double"), "neighborhood", *none))
    beta, covariance = fit
    intercept = float(shares @ beta[:len(kept)])

    def effects(batches):
        for batch in batches:
            x, place = batch.column(2).to_numpy(), batch.column(1).to_numpy()
            effect, error = np.zeros(len(x)), np.zeros(len(x))
            for j, part in enumerate(parts):
                own = np.flatnonzero(place == j)
                if len(own) and part.stop > part.start:
                    b = spline(j, x[own])
                    effect[own] = b @ beta[part]
                    error[own] = np.sqrt(np.einsum("ij,jk,ik->i", b, covariance[part, part], b))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(effect), pa.array(error)],
                                             names=["term", "x", "effect", "error"])

    ship_package(spark)
    smooth = values[0].union(values[1]).mapInArrow(effects, "term string, x double, effect double, error double")
    shift = np.eye(len(kept)) - shares
    error = np.sqrt(np.diag(shift @ covariance[:len(kept), :len(kept)] @ shift.T))
    areas = small_frame(spark, [("neighborhood", r["neighborhood"], float(beta[k] - intercept), float(error[k])) for k, r in enumerate(kept)],
                        "term string, level string, effect double, error double")
    both = smooth.select("term", "x", F.lit(None).cast("string").alias("level"), "effect", "error").union(
        areas.select("term", F.lit(None).cast("double"), "level", "effect", "error"))
    return both.select("term", "x", "level", "effect", (F.col("effect") - 2 * F.col("error")).alias("low"),
                       (F.col("effect") + 2 * F.col("error")).alias("high"), F.lit(intercept).alias("intercept"))


@dataclass
class TunedMargin:
    """A radial margin classifier of the flag, with the rows it was tuned on (sale_id, is_train, fold, flag, predictors)."""

    rows: DataFrame
    names: list[str]
    centre: np.ndarray
    scale: np.ndarray
    only: int | None                      # the training sales' flag if all are equal; then there is no model
    features: Features | None = None
    weights: np.ndarray | None = None
    by_fold: dict[int, np.ndarray] | None = None


def tuned_margin(spark: SparkSession, root: str, names: list[str], seed: int, folds: int = 3, share: float = 0.7) -> TunedMargin:
    """Train on a seeded ``share`` of the sales; cost and width have the best cross-validated accuracy, ties to the first."""
    sales = flagged_sales(spark, root, ["sale_id", *names]).withColumns({"all": F.lit(0), "draw": seeded_uniform(seed, "sale_id")})
    placed = materialize(rank_within(sales, "all", ["draw", "sale_id"], "place"))
    split = placed.withColumn("is_train", F.col("place") < int(share * placed.count())).withColumn("fold", (F.col("place") % folds).cast("int"))
    train = split.where("is_train")
    middle = [group_quantiles(train, "all", c, [0.5]).collect() for c in names]
    middle = [float(m[0]["q"][0]) if m else 0.0 for m in middle]
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(m)) for c, m in zip(names, middle)}
    split = split.select("sale_id", "is_train", "fold", "flag", *[e.alias(c) for c, e in filled.items()])
    train = split.where("is_train")
    found = train.agg(F.min("flag"), F.max("flag"), *[F.avg(c) for c in names], *[F.stddev_pop(c) for c in names]).collect()[0]
    if found[0] is None or found[0] == found[1]:
        return TunedMargin(split, names, np.zeros(len(names)), np.ones(len(names)), int(found[0] or 0))
    centre, scale = np.array(found[2:2 + len(names)]), np.array([s or 1.0 for s in found[2 + len(names):]])
    scaled = materialize(deal_rows(split.select("sale_id", "is_train", "fold", "flag", *[((F.col(c) - F.lit(float(m))) / F.lit(float(s))).alias(c)
                                                                                       for c, m, s in zip(names, centre, scale)]), "sale_id"))
    train = scaled.where("is_train")
    landmarks = np.array([tuple(r) for r in train.orderBy(F.xxhash64("sale_id")).limit(LANDMARKS).select(*names).collect()], float)
    columns = ["fold", "flag", *names]
    problems = [Problem(s, k, 1.0) for s in MARGIN_GRID for k in range(folds)]
    fitted = dict(zip(problems, fit_margins(train, columns, landmarks, problems)))
    signed = fitted | {Problem(p.setting, p.fold, 0.0): -w for p, w in fitted.items()}
    right = held_out(train, columns, landmarks, MARGIN_GRID, signed, [0.0, 1.0], list(range(folds)))
    best = MARGIN_GRID[int(np.argmax(right))]
    weights, = fit_margins(train, columns, landmarks, [Problem(best, None, 1.0)])
    return TunedMargin(scaled, names, centre, scale, None, Features(best.kernel, best.shape, landmarks), weights,
                       {k: fitted[Problem(best, k, 1.0)] for k in range(folds)})


def calibrate(model: TunedMargin, steps: int = 50) -> tuple[float, float]:
    """(a, b) so that 1 / (1 + exp(-(a + b * score))) is the chance of the flag, from training scores by models without the row.

    The flags are drawn a little towards each other, so that scores which separate them have a finite fit too.
    """
    columns = ["fold", "flag", *model.names]
    train = model.rows.where("is_train")
    counts = {r["flag"]: r["count"] for r in train.groupBy("flag").count().collect()}
    high, low = (counts[1.0] + 1) / (counts[1.0] + 2), 1 / (counts[0.0] + 2)
    fit = np.array([np.log(counts[1.0] / counts[0.0]), 0.0])
    features, by_fold = model.features, model.by_fold
    for _ in range(steps):
        def stats(x, fit=fit):
            phi, score = features(x[:, 2:]), np.zeros(len(x))
            for k, w in by_fold.items():
                own = x[:, 0] == k
                score[own] = phi[own] @ w
            b = np.column_stack([np.ones(len(x)), score])
            p = logistic.chance(b @ fit)
            return np.r_[((b * (p * (1 - p))[:, None]).T @ b).ravel(), b.T @ (np.where(x[:, 1] > 0, high, low) - p)]

        sums = sum_partials(train, columns, stats, 6)
        step = np.linalg.solve(sums[:4].reshape(2, 2) + 1e-9 * np.eye(2), sums[4:])
        fit = fit + step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-8:
            return float(fit[0]), float(fit[1])
    raise RuntimeError("the calibration did not settle")


def scored(model: TunedMargin, rows: DataFrame, name: str = "score") -> DataFrame:
    """``rows`` with the model's decision value of its scaled predictors."""
    places, features, weights = [rows.columns.index(c) for c in model.names], model.features, model.weights

    def run(batches):
        for batch in batches:
            x = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in places])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(features(x) @ weights)], names=[*batch.schema.names, name])

    ship_package(rows.sparkSession)
    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField(name, DoubleType())]))


def kernel_svm_classifier(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Test sales with their flag, the class a radial margin classifier gives them, and the chance of a high price.

    If all training flags are equal, class and chance are that flag.
    """
    model = tuned_margin(spark, root, MARGIN_PREDICTORS, seed)
    test, actual = model.rows.where("NOT is_train"), F.col("flag").cast("int").alias("actual")
    if model.only is not None:
        return test.select("sale_id", actual, F.lit(model.only).alias("predicted"), F.lit(float(model.only)).alias("prob"))
    a, b = calibrate(model)
    return scored(model, test).select("sale_id", actual, (F.col("score") > 0).cast("int").alias("predicted"),
                                      (1 / (1 + F.exp(-(F.lit(a) + F.lit(b) * F.col("score"))))).alias("prob"))


def high_price_decision_surface(spark: SparkSession, root: str, steps: int = 75, seed: int = 42) -> DataFrame:
    """The decision value of a radial margin classifier on living area and year built, over an even grid of both.

    Training sales on or inside the margin are written to the shared folder as ``margin-sales``. If all training flags are
    equal, the class is that flag and there is no value.
    """
    names = ["gr_liv_area", "year_built"]
    model = tuned_margin(spark, root, names, seed)
    ends = model.rows.agg(*[f(c) for c in names for f in (F.min, F.max)]).collect()[0]
    step = lambda c: F.col(c).cast("double") - 1
    grid = spark.range(steps * steps).select((F.col("id") / steps + 1).cast("int").alias("area_step"), (F.col("id") % steps + 1).cast("int").alias("year_step"))
    grid = grid.select("*", *[(F.lit(float(low)) + step(s) * F.lit(float(high - low) / (steps - 1))).alias(c)
                              for c, s, low, high in zip(names, ("area_step", "year_step"), ends[::2], ends[1::2])])
    if model.only is None:
        inside = scored(model, model.rows.where("is_train")).where((2 * F.col("flag") - 1) * F.col("score") <= 1)
        inside.select("sale_id", "flag", "score").write.parquet(scratch_path(spark, "margin-sales"))
        grid = scored(model, grid).withColumn("predicted", (F.col("score") > 0).cast("int"))
    else:
        grid = grid.withColumns({"score": F.lit(None).cast("double"), "predicted": F.lit(model.only)})
    original = [(F.col(c) * F.lit(float(s)) + F.lit(float(m))).alias(c) for c, m, s in zip(names, model.centre, model.scale)]
    return grid.select("area_step", "year_step", *original, "score", "predicted")
