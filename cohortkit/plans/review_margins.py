"""Margin models of employees' overall rating, as a class and as a number, with three kernels."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.margins import Problem, Setting, fit_margins, held_out
from cohortkit.operators.stats import small_frame
from cohortkit.plans.common import materialize
from cohortkit.plans.review_models import _split, clean_reviews, fit_recipe, recipe_columns
from cohortkit.sources.tables import read_table

COSTS = (0.01, 0.1, 1.0)
GRIDS = {
    "linear": [Setting("linear", 1, c) for c in COSTS],
    "polynomial": [Setting("polynomial", degree, c) for degree in (2, 3, 4) for c in COSTS],
    "radial": [Setting("radial", width, c) for width in (0.01, 0.05, 0.1, 0.5, 1.0) for c in (0.01, 0.05, 0.1, 0.5, 1.0, 5.0, 10.0)],
}
LANDMARKS = 80


def review_margin_models(spark: SparkSession, root: str, seed: int = 42, folds: int = 3) -> DataFrame:
    """Tuned margin models for each kernel and target, with cross-validated and test scores (accuracy, or RMSE of numbers).

    All settings, folds and classes of a kernel take each step in one pass over the training rows. ``baseline`` is the test
    share of the commonest class, or the standard deviation of the test ratings.
    """
    clean = materialize(_split(clean_reviews(read_table(spark, root, "reviews")), seed))
    design = recipe_columns(fit_recipe(clean.where("is_train")), fill_null=True)
    names = [f"f{i}" for i in range(len(design))]
    rows = materialize(clean.select("review_id", "is_train", F.pmod(F.xxhash64("review_id", F.lit(seed)), F.lit(folds)).cast("int").alias("fold"),
                                    F.col("rating_overall").cast("double").alias("rating"), *[e.alias(n) for n, e in zip(names, design.values())]))
    train, test = rows.where("is_train"), rows.where("NOT is_train")
    landmarks = np.array([tuple(r) for r in train.orderBy(F.xxhash64("review_id")).limit(LANDMARKS).select(*names).collect()], float)
    classes = sorted(r["rating"] for r in train.select("rating").distinct().collect())
    n_train = train.count()
    counts = {r["rating"]: r["count"] for r in test.groupBy("rating").count().collect()}
    n_test = sum(counts.values())
    mean = sum(k * n for k, n in counts.items()) / max(1, n_test)
    baselines = {"class": max(counts.values(), default=0) / max(1, n_test),
                 "number": math.sqrt(sum(n * (k - mean) ** 2 for k, n in counts.items()) / max(1, n_test))}
    targets = {"class": classes, "number": None}
    columns, every = ["fold", "rating", *names], [*classes, None]
    found = []
    for kernel, grid in GRIDS.items():
        problems = [Problem(s, k, c) for s in grid for k in range(folds) for c in every]
        fitted = dict(zip(problems, fit_margins(train, columns, landmarks, problems)))
        tuned = {}
        for target, own in targets.items():
            sums = held_out(train, columns, landmarks, grid, fitted, own, list(range(folds)))
            best = int(np.argmax(sums if own else -sums))
            tuned[target] = grid[best], float(sums[best]) / n_train
        last = [Problem(tuned[t][0], None, c) for t, own in targets.items() for c in own or [None]]
        fitted = dict(zip(last, fit_margins(train, columns, landmarks, last)))
        for target, own in targets.items():
            setting, cv = tuned[target]
            score = float(held_out(test, columns, landmarks, [setting], fitted, own, [None])[0]) / max(1, n_test)
            scores = (cv, score) if own else (math.sqrt(cv), math.sqrt(score))
            found.append((kernel, target, n_train, n_test, *scores, baselines[target]))
    return small_frame(spark, found, "kernel string, target string, n_train bigint, n_test bigint, cv_score double, test_score double, "
                                     "baseline double")
