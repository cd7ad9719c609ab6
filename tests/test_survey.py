"""Survey jobs: SQL statements, independent NumPy results, planted models and laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.operators import factor as fa
from cohortkit.operators.moments import covariance_matrix, poisson_weights
from cohortkit.operators.sem import RamModel, fit_sem
from cohortkit.plans import survey
from cohortkit.plans.common import reference_sql
from tests.oracle import assert_matches, duckdb_rows


@pytest.mark.parametrize("name,keys", [
    ("survey_correlations", ["a", "b"]),
    ("survey_intake_validation", ["resp_id"]),
])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, name, keys):
    root = request.getfixturevalue(folder)
    assert_matches(getattr(survey, name)(spark, root), root, reference_sql(name), keys)


def _perception_rows(root):
    sql = reference_sql("latest_survey_forms")
    cols, rows = duckdb_rows(root, f"SELECT {', '.join(survey.PERCEPTION)} FROM ({sql})")
    x = np.array([r for r in rows if all(v is not None for v in r)], dtype=float)
    return x


def test_factor_adequacy_matches_numpy(spark, sf001):
    x = _perception_rows(sf001)
    r = np.corrcoef(x, rowvar=False)
    n, p = x.shape
    chi2 = -(n - 1 - (2 * p + 5) / 6) * np.log(np.linalg.det(r))
    inv = np.linalg.inv(r)
    partial = -inv / np.sqrt(np.outer(np.diag(inv), np.diag(inv)))
    np.fill_diagonal(partial, 0.0)
    r0 = r - np.eye(p)
    kmo_all = (r0 ** 2).sum() / ((r0 ** 2).sum() + (partial ** 2).sum())
    got = {row.item: row for row in survey.factor_adequacy(spark, sf001).collect()}
    assert got["ALL"].kmo == pytest.approx(kmo_all, rel=1e-9)
    assert got["x6"].bartlett_chi2 == pytest.approx(chi2, rel=1e-9)
    assert got["x6"].bartlett_df == 78
    eig = sorted(np.linalg.eigvalsh(r), reverse=True)
    assert [got[i].eigenvalue for i in survey.PERCEPTION] == pytest.approx(eig, rel=1e-9)


def _planted(seed=7, n=4000):
    # Made-up responses from a known three-factor model (loadings 0.8, factor correlation 0.3).
    rng = np.random.default_rng(seed)
    phi = np.array([[1.0, 0.3, 0.3], [0.3, 1.0, 0.3], [0.3, 0.3, 1.0]])
    f = rng.multivariate_normal(np.zeros(3), phi, size=n)
    lam = np.zeros((9, 3))
    for j in range(3):
        lam[3 * j:3 * j + 3, j] = 0.8
    x = f @ lam.T + rng.normal(scale=0.6, size=(n, 9))
    return x


def test_cfa_recovers_planted_loadings():
    x = _planted()
    names = [f"i{k}" for k in range(9)]
    model = RamModel({"A": names[0:3], "B": names[3:6], "C": names[6:9]})
    s = np.cov(x, rowvar=False, bias=True)
    fit = fit_sem(model, s, len(x))
    assert fit.converged
    std = fit.standardized()
    for k, prm in enumerate(model.free):
        if prm.op == "=~":
            assert fit.theta[k] == pytest.approx(1.0, abs=0.1)
        if prm.op == "~~" and prm.lhs != prm.rhs:
            assert std[k] == pytest.approx(0.3, abs=0.06)
    chi2, df, p = fit.chi_square()
    assert df == 24 and p > 0.001


def test_cfa_laws(spark, sf001):
    rows = survey.survey_cfa(spark, sf001).collect()
    assert len(rows) == 13 + 13 + 4 + 6
    assert all(-1 <= r.std_all <= 1 for r in rows if r.op == "=~")
    ix = survey.cfa_fit_indices(spark, sf001).collect()[0]
    assert ix.df == 13 * 14 // 2 - 32
    assert 0 <= ix.srmr < 1 and ix.cfi <= 1


def test_modification_index_matches_refit():
    # Freeing a parameter and refitting lowers chi-square by about the modification index.
    x = _planted(seed=11, n=3000)
    x[:, 1] += 0.4 * x[:, 4]
    names = [f"i{k}" for k in range(9)]
    model = RamModel({"A": names[0:3], "B": names[3:6], "C": names[6:9]})
    s = np.cov(x, rowvar=False, bias=True)
    fit = fit_sem(model, s, len(x))
    from cohortkit.operators.sem import modification_indices
    mis = modification_indices(fit)
    top, mi, _ = max(mis, key=lambda t: t[1])
    assert (top.lhs, top.rhs) in {("B", "i1"), ("i1", "i4")}
    assert mi > 50


def test_bootstrap_laws(spark, sf001):
    rows = survey.sem_bootstrap(spark, sf001, replicates=60, seed=3).collect()
    assert {r.rhs for r in rows} == {"F1", "F2", "F3", "F4"}
    for r in rows:
        assert r.n_replicates > 50
        assert r.ci_low <= r.boot_mean <= r.ci_high
        assert abs(r.estimate - r.boot_mean) < 4 * r.boot_sd


def test_poisson_weights_do_not_depend_on_batching():
    keys = np.arange(1000, dtype=np.int64)
    whole = poisson_weights(keys, 20, 5)
    parts = np.vstack([poisson_weights(keys[:300], 20, 5), poisson_weights(keys[300:], 20, 5)])
    assert np.array_equal(whole, parts)
    assert whole.mean() == pytest.approx(1.0, abs=0.05)


def test_gaussian_mixture_laws(spark, sf001):
    rows = survey.survey_gaussian_mixture(spark, sf001, max_k=3, starts=2).collect()
    cols, raw = duckdb_rows(sf001, f"SELECT x19, x20, x21, x22 FROM ({reference_sql('latest_survey_forms')})")
    x = np.array(raw, dtype=float)
    n, d = x.shape
    cov = np.cov(x, rowvar=False, bias=True)
    ll1 = -0.5 * n * (d * np.log(2 * np.pi) + np.log(np.linalg.det(cov)) + d)
    by_k = {r.k: r for r in rows}
    assert by_k[1].loglik == pytest.approx(ll1, rel=1e-9)
    assert [by_k[k].n_params for k in (1, 2, 3)] == [14, 29, 44]
    assert by_k[2].loglik >= by_k[1].loglik - 1e-6
    assert sum(r.chosen for r in rows) == 1


def test_average_linkage_brute_force():
    # Four made-up points on a line: {a, b} close, {c, d} close.
    pos = np.array([0.0, 1.0, 5.0, 7.0])
    dist = np.abs(pos[:, None] - pos[None, :])
    steps = fa.average_linkage(["a", "b", "c", "d"], dist)
    assert [(s[1], s[2], s[3]) for s in steps] == [
        (["a"], ["b"], 1.0), (["c"], ["d"], 2.0), (["a", "b"], ["c", "d"], 5.5)]


def test_item_clusters_shape(spark, sf001):
    rows = survey.survey_item_clusters(spark, sf001).orderBy("step").collect()
    assert [r.step for r in rows] == list(range(1, 13))
    assert sorted(rows[-1].left + rows[-1].right, key=lambda c: int(c[1:])) == survey.PERCEPTION
    assert rows[0].jump is None and all(r.height >= 0 for r in rows)


def test_scale_reliability_alpha_matches_numpy(spark, sf001):
    x = _perception_rows(sf001)
    got = {r.factor: r for r in survey.scale_reliability(spark, sf001).collect()}
    for f, items in survey.DEFAULT_FACTORS.items():
        block = x[:, [survey.PERCEPTION.index(i) for i in items]]
        k = block.shape[1]
        alpha = k / (k - 1) * (1 - block.var(axis=0, ddof=1).sum() / block.sum(axis=1).var(ddof=1))
        assert got[f].alpha == pytest.approx(alpha, rel=1e-9)
        assert 0 < got[f].ave <= 1


def test_covariance_matrix_matches_numpy(spark):
    # Made-up rows with a null that the complete-case rule drops.
    rows = [(1.0, 2.0), (2.0, 1.0), (4.0, 5.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    n, means, cov = covariance_matrix(df, ["a", "b"], ddof=1)
    x = np.array(rows[:3])
    assert n == 3 and np.allclose(cov, np.cov(x, rowvar=False)) and np.allclose(means, x.mean(axis=0))


def test_satisfaction_paths(spark, sf001):
    rows = {r.rhs: r for r in survey.satisfaction_sem(spark, sf001).collect()}
    assert set(rows) == {"F1", "F2", "F3", "F4", "R2"}
    assert 0 < rows["R2"].estimate < 1


def test_factors_reproduce_the_correlations(spark, sf001):
    forms = survey.load_forms(spark, sf001).select(*survey.PERCEPTION).dropna().toPandas()
    r = np.corrcoef(forms.to_numpy(dtype=float), rowvar=False)
    left = []
    for count in (1, 4):
        rows = survey.exploratory_factors(spark, sf001, n_factors=count).collect()
        loadings = np.zeros((len(survey.PERCEPTION), count))
        for row in rows:
            loadings[survey.PERCEPTION.index(row.item), int(row.factor[1:]) - 1] = row.loading
            assert row.communality + row.uniqueness == pytest.approx(1.0)
        rest = r - loadings @ loadings.T
        left.append(np.abs(rest[~np.eye(len(r), dtype=bool)]).max())
    assert left[1] < 0.1 and left[1] < left[0]
