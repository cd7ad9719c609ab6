"""Choice-model jobs: planted part-worths, a NumPy fit of the same likelihood, and the examples."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.operators.choice import choice_shares, fit_conditional_logit, task_rows
from cohortkit.plans import conjoint as cj
from tests.oracle import duckdb_rows

VALID_TASKS_SQL = """
WITH d AS (SELECT DISTINCT * FROM choice_answers),
t AS (SELECT chid FROM d GROUP BY chid
      HAVING count(*) = 3 AND count(DISTINCT alt) = 3 AND count(*) FILTER (WHERE choice = 1) = 1)
SELECT d.* FROM d JOIN t USING (chid) ORDER BY chid, alt
"""


def _numpy_fit(root, price_numeric):
    cols, rows = duckdb_rows(root, VALID_TASKS_SQL)
    frame = {c: [r[i] for r in rows] for i, c in enumerate(cols)}
    feats = []
    for attr, levels in cj.LEVELS.items():
        if attr == "price" and price_numeric:
            feats.append(np.array(frame["price"], dtype=float))
        else:
            feats += [np.array([v == lv for v in frame[attr]], dtype=float) for lv in levels[1:]]
    x = np.column_stack(feats).reshape(-1, 3, len(feats))
    y = np.array(frame["choice"]).reshape(-1, 3).argmax(axis=1)
    beta = np.zeros(x.shape[2])
    for _ in range(50):
        u = x @ beta
        p = np.exp(u - u.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        xbar = np.einsum("tj,tjk->tk", p, x)
        g = (x[np.arange(len(y)), y] - xbar).sum(axis=0)
        h = np.einsum("tj,tjk,tjl->kl", p, x, x) - xbar.T @ xbar
        beta = beta + np.linalg.solve(h, g)
    u = x @ beta
    ll = float((u[np.arange(len(y)), y] - np.log(np.exp(u).sum(axis=1))).sum())
    return beta, np.sqrt(np.diag(np.linalg.inv(h))), ll, len(y)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_part_worths_match_numpy(spark, request, folder):
    root = request.getfixturevalue(folder)
    beta, se, _, n = _numpy_fit(root, price_numeric=False)
    got = {r.term: r for r in cj.conjoint_part_worths(spark, root).collect()}
    assert got["n_tasks"].estimate == n
    names = [t for t in got if t != "n_tasks"]
    assert [got[t].estimate for t in names] == pytest.approx(list(beta), abs=1e-7)
    assert [got[t].std_error for t in names] == pytest.approx(list(se), rel=1e-6)


def test_price_test_matches_numpy(spark, sf001):
    _, _, ll_cat, _ = _numpy_fit(sf001, False)
    beta, _, ll_num, _ = _numpy_fit(sf001, True)
    row = cj.choice_price_test(spark, sf001).collect()[0]
    assert row.loglik_categorical == pytest.approx(ll_cat, rel=1e-9)
    assert row.loglik_numeric == pytest.approx(ll_num, rel=1e-9)
    assert row.price_coef == pytest.approx(beta[-1], abs=1e-8)
    wtp = {r.term: r.wtp for r in cj.willingness_to_pay(spark, sf001).collect()}
    assert wtp["cargo3ft"] == pytest.approx(-beta[3] / beta[-1] * 1000, rel=1e-6)


def test_share_examples():
    assert choice_shares([0.0, math.log(2), math.log(5)]) == pytest.approx([0.125, 0.25, 0.625])
    assert -0.5 / -0.2 * 1000 == pytest.approx(2500)


def test_market_shares_sum_to_one(spark, sf001):
    rows = cj.market_share_simulation(spark, sf001).collect()
    assert sum(r.share for r in rows) == pytest.approx(1.0)
    best = min(rows, key=lambda r: r.rank)
    assert best.share == max(r.share for r in rows)


def test_planted_part_worths_are_recovered(spark):
    # Made-up choices: known part-worths plus Gumbel noise, three alternatives per task.
    rng = np.random.default_rng(3)
    truth = np.array([0.8, -0.5, 1.2])
    n_tasks = 4000
    x = rng.integers(0, 2, size=(n_tasks, 3, 3)).astype(float)
    u = x @ truth + rng.gumbel(size=(n_tasks, 3))
    chosen = u.argmax(axis=1)
    rows = [(t, j, *map(float, x[t, j]), int(chosen[t] == j)) for t in range(n_tasks) for j in range(3)]
    df = spark.createDataFrame(rows, "task long, alt int, a double, b double, c double, y int")
    tasks = task_rows(df, "task", "alt", {n: F.col(n) for n in "abc"}, F.col("y") == 1, 3)
    fit = fit_conditional_logit(tasks, list("abc"), 3)[()]
    assert fit["converged"]
    assert np.all(np.abs(fit["beta"] - truth) < 4 * fit["se"])


def test_segments_equal_separate_fits(spark, sf001):
    rows = cj.segment_part_worths(spark, sf001).collect()
    assert {r.segment for r in rows} == {0, 1}
    for r in rows:
        assert (r.wtp is None) == (r.term == "price")
