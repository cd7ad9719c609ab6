"""Models of the high-price flag against row-level NumPy fits and the laws of maximum likelihood."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from cohortkit.operators import logistic
from cohortkit.plans import high_prices as hp


def read_sales(spark, root):
    return spark.read.parquet(f"{root}/house_sales.parquet").toPandas()


def test_logit_equals_a_row_level_fit(spark, sf001):
    sales = read_sales(spark, sf001)
    flag = (sales.sale_price > np.percentile(sales.sale_price, 90)).to_numpy(float)
    x = np.vander((sales.year_built - 1950) / 50, 5)
    beta = np.zeros(5)
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ beta))
        information = (x * (p * (1 - p))[:, None]).T @ x
        beta += np.linalg.solve(information, x.T @ (flag - p))
    rows = hp.high_price_logit(spark, sf001).collect()
    g = np.vander((np.array([r.year for r in rows]) - 1950) / 50, 5)
    error = np.sqrt(np.diag(g @ np.linalg.inv(information) @ g.T))
    for k, name in ((0, "prob"), (-2, "low"), (2, "high")):
        assert [r[name] for r in rows] == pytest.approx((1 / (1 + np.exp(-(g @ beta + k * error)))).tolist(), rel=1e-5, abs=1e-9)
    fitted = {r.year: r.prob for r in rows}
    assert sum(fitted[y] for y in sales.year_built) == pytest.approx(flag.sum())
    assert {(r.prob, r.low, r.high) for r in hp.high_price_logit(spark, sf001, threshold=1e12).collect()} == {(0, 0, 0)}
    top = float(np.sort(sales.sale_price)[-2])
    assert {(r.prob, r.low, r.high) for r in hp.high_price_logit(spark, sf001, threshold=top).collect()} == {(None, None, None)}


@pytest.mark.parametrize("flags, finite", [("0011", False), ("0101", False), ("010101", True), ("m0m1m", False), ("m0m0m0", True), ("0m1", False), ("01010", False), ("mmmmm", True), ("mm0mm", False)])
def test_separated_flags_are_found(flags, finite):
    n = np.full(len(flags), 2.0)
    flagged = np.array([{"0": 0, "1": 2, "m": 1}[f] for f in flags], float)
    assert logistic.has_finite_polynomial(np.arange(len(flags)), n, flagged, 4) == finite


def test_splines_pass_through_their_knots_and_are_smooth():
    knots = np.array([0, 0.1, 0.4, 0.5, 1])
    assert logistic.spline_basis(knots, knots) == pytest.approx(np.eye(5))
    line = 3 - 2 * knots
    x = np.linspace(0, 1, 50)
    assert logistic.spline_basis(x, knots) @ line == pytest.approx(3 - 2 * x)
    assert line @ logistic.roughness(knots) @ line == pytest.approx(0, abs=1e-9)
    f, fine = np.array([0, 1, -1, 2, 0.0]), np.linspace(0, 1, 200_001)
    bend = np.diff(logistic.spline_basis(fine, knots) @ f, 2) / np.diff(fine)[0] ** 2
    assert (bend ** 2).mean() == pytest.approx(f @ logistic.roughness(knots) @ f, rel=1e-3)


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_term_effects_keep_their_laws(spark, request, folder):
    root = request.getfixturevalue(folder)
    sales = read_sales(spark, root)
    sales["flag"] = (sales.sale_price > np.percentile(sales.sale_price, 90)).astype(float)
    means = sales.groupby("neighborhood").flag.transform("mean")
    sales = sales[(means > 0) & (means < 1)]
    rows = hp.high_price_term_effects(spark, root).collect()
    effects = defaultdict(dict)
    for r in rows:
        assert r.low <= r.effect <= r.high
        effects[r.term][r.level if r.x is None else r.x] = r.effect
    assert {t: set(own) for t, own in effects.items()} == {t: set(sales[t]) for t in ("year_built", "gr_liv_area", "neighborhood")}
    parts = [sales[t].map(own) for t, own in effects.items()]
    assert all(abs(p.mean()) < 1e-6 for p in parts)
    sales["p"] = 1 / (1 + np.exp(-(rows[0].intercept + sum(parts))))
    totals = sales.groupby("neighborhood")[["p", "flag"]].sum()
    assert totals.p.tolist() == pytest.approx(totals.flag.tolist(), rel=0.01)


def test_term_effects_of_separated_sales_are_null(spark, tmp_path):
    # Made up: in both places exactly the large houses are dear.
    rows = [(i, 1900.0 + i % 40, 100.0 + i, "ab"[i % 2], 1000.0 if i >= 180 else 10.0 + i % 7) for i in range(200)]
    spark.createDataFrame(rows, "sale_id long, year_built double, gr_liv_area double, neighborhood string, sale_price double").write.parquet(
        str(tmp_path / "house_sales.parquet"))
    found = hp.high_price_term_effects(spark, str(tmp_path), threshold=500.0).collect()
    assert len(found) == 40 + 200 + 2 and all(r.effect is None and r.intercept is None for r in found)
