"""PLS jobs against a row-level NumPy PLS fit and their laws."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from cohortkit.operators.moments import poisson_weights, weighted_sums
from cohortkit.plans import loyalty as ly
from cohortkit.plans.common import reference_sql
from tests.oracle import duckdb_rows


def _items(root):
    sql = reference_sql("latest_survey_forms")
    cols = ", ".join(f"nullif({c}, -99) AS {c}" for c in ly.ITEMS)
    _, rows = duckdb_rows(root, f"SELECT {cols} FROM ({sql})")
    x = np.array([[np.nan if v is None else v for v in r] for r in rows], dtype=float)
    means = np.nanmean(x, axis=0)
    return np.where(np.isnan(x), means, x)


def _row_level_pls(x):
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    blocks = {}
    pos = 0
    for c, items in ly.BLOCKS.items():
        blocks[c] = list(range(pos, pos + len(items)))
        pos += len(items)
    w = {c: np.ones(len(ix)) for c, ix in blocks.items()}

    def score(c):
        s = z[:, blocks[c]] @ w[c]
        return s / s.std(ddof=1)

    for _ in range(300):
        y = {c: score(c) for c in blocks}
        new = {}
        for c in blocks:
            inner = np.zeros(len(z))
            preds = [s for s, t in ly.PATHS if t == c]
            if preds:
                xp = np.column_stack([y[p] for p in preds])
                b = np.linalg.lstsq(xp, y[c], rcond=None)[0]
                inner += xp @ b
            for s, t in ly.PATHS:
                if s == c:
                    inner += np.corrcoef(y[c], y[t])[0, 1] * y[t]
            new[c] = z[:, blocks[c]].T @ inner / (len(z) - 1)
        done = all(np.allclose(new[c] / np.linalg.norm(new[c]), w[c] / np.linalg.norm(w[c]), atol=1e-10)
                   for c in blocks)
        w = new
        if done:
            break
    y = {c: score(c) for c in blocks}
    paths = {}
    for t in {t for _, t in ly.PATHS}:
        preds = [s for s, tt in ly.PATHS if tt == t]
        xp = np.column_stack([y[p] for p in preds])
        b = np.linalg.lstsq(xp, y[t], rcond=None)[0]
        paths.update({(p, t): v for p, v in zip(preds, b)})
    return paths


def test_paths_match_row_level_pls(spark, sf001):
    want = _row_level_pls(_items(sf001))
    got = {(r.source, r.target): r.coefficient for r in ly.pls_loyalty_model(spark, sf001).collect()}
    for key, v in want.items():
        assert got[key] == pytest.approx(v, abs=1e-6)


def test_measurement_alpha_matches_numpy(spark, sf001):
    x = _items(sf001)
    got = {r.construct: r for r in ly.pls_measurement_quality(spark, sf001).collect()}
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    pos = 0
    for c, items in ly.BLOCKS.items():
        block = z[:, pos:pos + len(items)]
        pos += len(items)
        k = len(items)
        alpha = k / (k - 1) * (1 - block.var(0, ddof=1).sum() / block.sum(1).var(ddof=1))
        assert got[c].alpha == pytest.approx(alpha, rel=1e-9)
        assert got[c].htmt_ok == (got[c].max_htmt < 0.85)


def test_bootstrap_laws(spark, sf001):
    rows = {r.effect: r for r in ly.pls_bootstrap_paths(spark, sf001, replicates=100).collect()}
    for r in rows.values():
        assert r.ci_low <= r.ci_high
    total = rows["image->loyalty total"].estimate
    assert total == pytest.approx(rows["image->loyalty"].estimate + rows["image->value->loyalty"].estimate)


def test_predict_error_laws(spark, sf001):
    rows = ly.pls_predict_error(spark, sf001).collect()
    assert len(rows) == 6
    for r in rows:
        assert r.mae_pls <= r.rmse_pls and r.mae_lm <= r.rmse_lm


def test_moderation_and_structure(spark, sf001):
    mod = {r.level: r for r in ly.pls_moderation(spark, sf001).collect()}
    assert mod[1].slope - mod[0].slope == pytest.approx(mod[0].interaction_path)
    assert mod[0].r2_with >= mod[0].r2_without - 1e-12
    st = ly.pls_structural_quality(spark, sf001).collect()
    assert all(r.vif >= 1 for r in st)


def test_formative_weights_match_regressions(spark, sf001):
    rows = {r.item: r for r in ly.pls_formative_constructs(spark, sf001, replicates=60).collect()}
    x = _items(sf001)
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    blocks = {c: [ly.ITEMS.index(i) for i in items] for c, items in ly.BLOCKS.items()}
    scores = {c: z[:, ix] @ [rows[ly.ITEMS[i]].weight for i in ix] for c, ix in blocks.items()}
    for c, ix in blocks.items():
        assert scores[c].std(ddof=1) == pytest.approx(1) and np.corrcoef(scores[c], z[:, ix].sum(axis=1))[0, 1] > 0
        assert sum(rows[ly.ITEMS[i]].weight * rows[ly.ITEMS[i]].loading for i in ix) == pytest.approx(1)
    for c in ("image", "expectation", "value"):
        # Each of the three has loyalty as its only neighbour, so its weights are those of a regression of loyalty's score.
        ix = blocks[c]
        w = np.linalg.lstsq(z[:, ix], scores["loyalty"], rcond=None)[0]
        w /= (z[:, ix] @ w).std(ddof=1)
        assert np.allclose(w, [rows[ly.ITEMS[i]].weight for i in ix], atol=1e-5)
        fitted = z[:, ix] @ np.linalg.lstsq(z[:, ix], z[:, ly.ITEMS.index("loy1")], rcond=None)[0]
        assert rows[ly.ITEMS[ix[0]]].redundancy == pytest.approx(np.corrcoef(fitted, z[:, ly.ITEMS.index("loy1")])[0, 1])
        for i in ix:
            others = z[:, [j for j in ix if j != i]]
            left = z[:, i] - others @ np.linalg.lstsq(others, z[:, i], rcond=None)[0]
            assert rows[ly.ITEMS[i]].vif == pytest.approx(1 / (left.var() / z[:, i].var()))
    assert rows["loy1"].redundancy is None and all(r.ci_low <= r.ci_high and r.boot_sd > 0 for r in rows.values())


def test_replicate_sums_hold_few_weights_at_a_time():
    rng = np.random.default_rng(4)
    keys, x = np.arange(10_000), rng.normal(size=(10_000, 5))
    tracemalloc.start()
    n, sums, cross = weighted_sums(keys, x, 1000, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6  # the weights of all rows alone take 80 MB
    w = poisson_weights(keys, 1000, 3)[:, 7]
    assert n[7] == w.sum() and np.allclose(sums[7], w @ x) and np.allclose(cross[7].reshape(5, 5), (x * w[:, None]).T @ x)
