"""Scores under given networks, merged factors and robust errors against independent calculations."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from cohortkit.operators.sem import RamModel, fit_sem
from cohortkit.plans import retention, survey
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_expert_scores_are_sums_of_products(spark, request, folder):
    root = request.getfixturevalue(folder)
    _, answers = duckdb_rows(root, "SELECT resp_id, fuse, plea, atti, comm FROM retention_answers")
    fuse, plea = ({"Low": a, "Med": b, "High": c} for a, b, c in ((0.02, 0.26, 0.72), (0.01, 0.55, 0.44)))
    share = lambda s, *parents: (1 + parents.count(s)) / (3 + len(parents))
    total = lambda known: sum(fuse[f] * plea[p] * share(a, f, p) * share(c, f, p, a) for f, p, a, c in itertools.product(
        *[[k] if k in fuse else list(fuse) for k in known]))
    got = {r.resp_id: r for r in retention.expert_network_scores(spark, root).collect()}
    assert len(got) == len(answers)
    for key, *known in answers:
        n = sum(k in fuse for k in known)
        assert got[key].n_known == n and got[key].log_lik == pytest.approx(math.log(total(known)) if n else 0, abs=1e-9)
        want = total(known) / total([*known[:3], None]) if known[3] in fuse else None
        assert got[key].comm_prob == (None if want is None else pytest.approx(want))


def test_unsound_expert_networks_are_refused(spark, sf0001):
    tables = retention.expert_tables()
    for arcs, change in (([("atti", "comm"), ("comm", "atti")], {}), (None, {"fuse": np.array([0.5, 0.5])}), (None, {"fuse": np.array([0.5, 0.5, 0.5])})):
        with pytest.raises(ValueError):
            retention.expert_network_scores(spark, sf0001, arcs, {**tables, **change})


def test_network_scores_keep_their_laws(spark, sf001):
    networks = {"there": [("fuse", "atti")], "back": [("atti", "fuse")], "learned": None, "independent": []}
    rows = {r.network: r for r in retention.network_score_comparison(spark, sf001, networks).collect()}
    assert rows["learned"].bic >= rows["independent"].bic
    assert tuple(rows["there"])[1:] == pytest.approx(tuple(rows["back"])[1:])
    _, answers = duckdb_rows(sf001, """SELECT fuse, plea, atti, comm FROM retention_answers WHERE cohort = 'train' AND fuse IS NOT NULL
        AND plea IS NOT NULL AND atti IS NOT NULL AND comm IS NOT NULL""")
    one_by_one = 0.0  # the chance of each answer given those before it
    for column in zip(*answers):
        seen = dict.fromkeys(("Low", "Med", "High"), 1 / 3)
        for answer in column:
            one_by_one += math.log(seen[answer] / sum(seen.values()))
            seen[answer] += 1
    assert rows["independent"].bde == pytest.approx(one_by_one) and rows["independent"].n_params == 8


def test_merged_factors_fit_no_better_and_at_their_global_minimum(spark, sf001):
    rows = survey.factor_merge_tests(spark, sf001).collect()
    assert len(rows) == 6 and all(r.chi2_diff >= 0 and r.df_diff == 3 for r in rows)
    turned = {f: own[::-1] for f, own in survey.DEFAULT_FACTORS.items()}
    again = survey.factor_merge_tests(spark, sf001, turned).collect()
    assert [r.chi2_diff for r in again] == pytest.approx([r.chi2_diff for r in rows], rel=1e-4, abs=1e-3)
    items = [i for own in survey.DEFAULT_FACTORS.values() for i in own]
    n, _, cov = survey.covariance_matrix(survey.load_forms(spark, sf001), items)
    rng, full = np.random.default_rng(0), fit_sem(RamModel(survey.DEFAULT_FACTORS), cov, n).chi_square()[0]
    for row in rows[:1]:
        factors = {f: own for f, own in survey.DEFAULT_FACTORS.items() if f not in (row.factor_a, row.factor_b)}
        model = RamModel({"both": survey.DEFAULT_FACTORS[row.factor_a] + survey.DEFAULT_FACTORS[row.factor_b], **factors})
        order = [items.index(i) for i in model.observed]
        for _ in range(8):
            start = model.start(cov[np.ix_(order, order)])
            loads = [k for k, p in enumerate(model.free) if p.op == "=~"]
            start[loads] = rng.normal(size=len(loads))
            assert fit_sem(model, cov[np.ix_(order, order)], n, max_iter=150, start=start).chi_square()[0] - full >= row.chi2_diff - 1e-2


def test_robust_errors_equal_a_sandwich_of_row_scores(spark, sf001):
    rows = survey.sem_robust_errors(spark, sf001).collect()
    model = survey.satisfaction_model()
    x = survey.load_forms(spark, sf001).select(*model.observed).dropna().toPandas().to_numpy(float)
    x = x - x.mean(axis=0)
    theta, n = np.array([r.estimate for r in rows]), len(x)
    weight = np.linalg.inv(model.implied(theta)[0])
    slopes = []
    for k in range(len(theta)):  # numeric derivatives of the fitted covariance
        step = np.zeros(len(theta))
        step[k] = 1e-5
        slopes.append((model.implied(theta + step)[0] - model.implied(theta - step)[0]) / 2e-5)
    scores = np.array([np.einsum("ni,ij,nj->n", x, weight @ d @ weight, x) / 2 for d in slopes]).T
    scores -= scores.mean(axis=0)
    bread = np.linalg.inv([[np.trace(weight @ a @ weight @ b) / 2 for a in slopes] for b in slopes])
    assert [r.normal_se for r in rows] == pytest.approx(np.sqrt(np.diag(bread) / n).tolist(), rel=1e-4)
    assert [r.robust_se for r in rows] == pytest.approx(np.sqrt(np.diag(bread @ (scores.T @ scores / n) @ bread) / n).tolist(), rel=1e-4)
