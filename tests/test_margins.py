"""Margin models against a single-machine fit of the same objective, and the classifiers' laws."""

from __future__ import annotations

import numpy as np
import pytest

from cohortkit.operators.margins import SLACK, Features, Problem, Setting, cross_products, fit_margins
from cohortkit.plans import high_prices as hp
from cohortkit.plans.review_margins import review_margin_models


@pytest.mark.parametrize("setting", [Setting("linear", 1, 0.5), Setting("polynomial", 2, 1.0), Setting("radial", 0.5, 10.0)])
def test_fits_have_the_least_loss(spark, setting):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    y = (x[:, 0] ** 2 + x[:, 1] > 0.7).astype(float)
    rows = spark.createDataFrame([(i % 2, float(y[i]), *map(float, x[i])) for i in range(400)], "fold int, y double, a double, b double, c double")
    landmarks = x[:60]
    problems = [Problem(setting, 1, 1.0), Problem(setting, None, None)]
    phi = Features(setting.kernel, setting.shape, landmarks)(x)
    for problem, w in zip(problems, fit_margins(rows, ["fold", "y", "a", "b", "c"], landmarks, problems)):
        own = np.arange(400) % 2 != 1 if problem.fold else np.ones(400, bool)

        def loss(w):
            f = phi[own] @ w
            short = np.maximum(0, np.abs(y[own] - f) - SLACK) if problem.positive is None else np.maximum(0, 1 - (2 * y[own] - 1) * f)
            return w[:-1] @ w[:-1] / 2 + setting.cost * (short ** 2).sum()

        assert all(loss(w) <= loss(w + 1e-3 * rng.normal(size=len(w))) + 1e-6 for _ in range(200))


class CountedRows(np.ndarray):
    """Rows that count how many of them are multiplied."""

    multiplied = 0

    def __matmul__(self, other):
        CountedRows.multiplied += self.shape[1]
        return np.asarray(self) @ np.asarray(other)


def test_similar_row_sets_share_their_cross_products():
    rng = np.random.default_rng(5)
    phi, first = rng.normal(size=(500, 4)), rng.random(500) < 0.6
    chosen = np.column_stack([first ^ (rng.random(500) < 0.01) for _ in range(20)] + [np.zeros(500, bool), ~first])
    CountedRows.multiplied = 0
    for marked, found in zip(chosen.T, cross_products(phi.view(CountedRows), chosen), strict=True):
        assert np.asarray(found) == pytest.approx(phi[marked].T @ phi[marked], abs=1e-9)
    assert CountedRows.multiplied < chosen.sum() / 5


def test_features_give_back_the_kernel():
    x = np.random.default_rng(0).normal(size=(30, 4))
    phi = Features("radial", 0.3, x)(x)[:, :-1]
    assert phi @ phi.T == pytest.approx(np.exp(-0.3 * ((x[:, None] - x) ** 2).sum(axis=2)), abs=1e-5)


def test_classifier_of_high_prices_keeps_its_laws(spark, sf001):
    rows = hp.kernel_svm_classifier(spark, sf001).toPandas()
    assert len(rows) == 800 - 560
    share = max(rows.actual.mean(), 1 - rows.actual.mean())
    assert (rows.actual == rows.predicted).mean() >= share - 0.02
    assert rows.prob[rows.actual == 1].mean() > rows.prob[rows.actual == 0].mean() + 0.2


def test_decision_surface_keeps_its_laws(spark, sf001):
    grid = hp.high_price_decision_surface(spark, sf001).toPandas()
    assert len(grid) == 5625 and ((grid.score > 0) == (grid.predicted == 1)).all()
    sales = spark.read.parquet(f"{sf001}/house_sales.parquet").toPandas()
    flag = (sales.sale_price > np.percentile(sales.sale_price, 90)).astype(int)
    place = [np.rint((sales[c] - sales[c].min()) / (sales[c].max() - sales[c].min()) * 74).astype(int) + 1 for c in ("gr_liv_area", "year_built")]
    found = grid.set_index(["area_step", "year_step"]).loc[list(zip(*place))]
    assert grid.gr_liv_area.max() == pytest.approx(sales.gr_liv_area.max())
    assert (found.predicted.to_numpy() == flag).mean() >= max(flag.mean(), 1 - flag.mean()) - 0.02
    assert found.score.to_numpy()[flag == 1].mean() > found.score.to_numpy()[flag == 0].mean()


def test_review_margin_models_keep_their_laws(spark, sf001):
    rows = {(r.kernel, r.target): r for r in review_margin_models(spark, sf001).collect()}
    assert len(rows) == 6
    assert all(r.test_score < r.baseline for (_, target), r in rows.items() if target == "number")
    assert rows["radial", "class"].test_score >= rows["radial", "class"].baseline - 0.02
