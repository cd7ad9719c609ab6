"""Bayesian-network jobs: brute-force counts, planted structure and laws."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from cohortkit.operators import bayesnet as bn
from cohortkit.plans import retention as rt
from tests.oracle import duckdb_rows


def _train_frame(root, cohort="train"):
    where = f"AND cohort = '{cohort}'" if cohort else ""
    cols, rows = duckdb_rows(root, f"SELECT resp_id, fuse, plea, atti, comm FROM retention_answers "
                                   f"WHERE fuse IS NOT NULL AND plea IS NOT NULL AND atti IS NOT NULL "
                                   f"AND comm IS NOT NULL {where}")
    return pd.DataFrame(rows, columns=cols)


def _g2(df, x, y, given):
    keys = [x, y] + given
    n_xyz = df.groupby(keys).size()
    g2 = 0.0
    for idx, n in n_xyz.items():
        idx = idx if isinstance(idx, tuple) else (idx,)
        z = idx[2:]
        sel = np.ones(len(df), dtype=bool)
        for g, v in zip(given, z):
            sel &= (df[g] == v).to_numpy()
        sub = df[sel]
        n_z = len(sub)
        n_xz = (sub[x] == idx[0]).sum()
        n_yz = (sub[y] == idx[1]).sum()
        g2 += 2 * n * math.log(n * n_z / (n_xz * n_yz))
    return g2


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_ci_tests_match_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    df = _train_frame(root)
    got = {(r.x, r.y, tuple(r.given)): r for r in rt.conditional_independence_tests(spark, root).collect()}
    assert len(got) == 6 * 4
    for (x, y, given), r in list(got.items())[::5]:
        assert r.g2 == pytest.approx(_g2(df, x, y, list(given)), rel=1e-9, abs=1e-9)
        assert r.independent == (r.p_value > 0.05)


def test_parameters_sum_to_one_and_match_counts(spark, sf001):
    df = _train_frame(sf001)
    rows = rt.network_parameters(spark, sf001).collect()
    sums = {}
    for r in rows:
        sums[(r.node, tuple(sorted(r.parents.items())))] = sums.get((r.node, tuple(sorted(r.parents.items()))), 0) + r.prob
    assert all(v == pytest.approx(1.0) for v in sums.values())
    comm = {(r.parents["atti"], r.state): r.n for r in rows if r.node == "comm"}
    brute = df.groupby(["atti", "comm"]).size()
    for (a, c), n in brute.items():
        assert comm[(a, c)] == n
    n = len(df)
    ll = sum(r.n * math.log(r.prob) for r in rows if r.n > 0)
    d = 2 + 2 + 2 * 9 + 2 * 3
    assert rows[0].bic == pytest.approx(ll - d / 2 * math.log(n), rel=1e-9)


def test_posteriors_sum_to_one(spark, sf001):
    rows = rt.network_posterior_queries(spark, sf001).collect()
    assert len(rows) == 54
    sums = {}
    for r in rows:
        sums[(r.fuse, r.plea, r.target)] = sums.get((r.fuse, r.plea, r.target), 0.0) + r.posterior
    assert all(v == pytest.approx(1.0) for v in sums.values())


def test_cross_validation_matches_brute_force(spark, sf001):
    df = _train_frame(sf001, cohort=None).sort_values("resp_id").reset_index(drop=True)
    df["fold"] = np.arange(len(df)) % 5
    got = {r.fold: r for r in rt.network_cross_validation(spark, sf001).collect()}
    total_err = 0
    for fold in range(5):
        train, test = df[df.fold != fold], df[df.fold == fold]
        errors = 0
        for _, row in test.iterrows():
            counts = train[train.atti == row.atti].comm.value_counts()
            pred = max(rt.STATES, key=lambda s: (counts.get(s, 0), -rt.STATES.index(s)))
            errors += pred != row.comm
        assert got[fold].n_test == len(test) and got[fold].errors == errors
        total_err += errors
    assert got[-1].errors == total_err and got[-1].n_test == len(df)


def test_hill_climb_arcs_are_worth_keeping(spark, sf001):
    rows = rt.network_hill_climb(spark, sf001).collect()
    assert rows and all(r.bic_gain_on_removal > 0 for r in rows)


def _planted_collider(n=20000, seed=5):
    # Made-up categorical data: a -> c <- b, c -> d, three levels each.
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 3, n)
    b = rng.integers(0, 3, n)
    c = np.where(rng.random(n) < 0.8, np.maximum(a, b), rng.integers(0, 3, n))
    d = np.where(rng.random(n) < 0.8, c, rng.integers(0, 3, n))
    counts = np.zeros((3, 3, 3, 3))
    np.add.at(counts, (a, b, c, d), 1)
    return bn.CountTable(["a", "b", "c", "d"], ["L", "M", "H"], counts)


def test_constraint_learning_recovers_planted_collider():
    edges = bn.constraint_skeleton(_planted_collider(), alpha=0.01)
    assert edges == [("a", "c", True), ("b", "c", True), ("c", "d", True)]


def test_joint_posterior_matches_enumeration():
    table = _planted_collider(n=3000)
    parents = {"a": [], "b": [], "c": ["a", "b"], "d": ["c"]}
    joint = bn.joint_distribution(table, parents)
    cpt = bn.cpt_arrays(table, parents)
    for a, b, c, d in itertools.product(range(3), repeat=4):
        want = cpt["a"][a] * cpt["b"][b] * cpt["c"][a, b, c] * cpt["d"][c, d]
        assert joint[a, b, c, d] == pytest.approx(want)
    assert joint.sum() == pytest.approx(1.0)


def test_retention_network_laws(spark, sf001):
    rows = rt.retention_network(spark, sf001).collect()
    test = _train_frame(sf001, cohort="test")
    assert len(rows) == len(test)
    for r in rows:
        assert r.p_low + r.p_med + r.p_high == pytest.approx(1.0)
    accuracy = np.mean([r.actual == r.predicted for r in rows])
    share = _train_frame(sf001).comm.value_counts(normalize=True).max()
    assert accuracy >= share - 0.02


def test_commitment_auc_equals_comparing_all_pairs(spark, sf001):
    rows = rt.load_answers(spark, sf001, cohort=None).collect()
    train, test = [r for r in rows if r.cohort == "train"], [r for r in rows if r.cohort == "test"]
    for got in rt.commitment_prediction_auc(spark, sf001).collect():
        chance = {a: sum(r.comm == got.state for r in train if r.atti == a) / sum(r.atti == a for r in train) for a in rt.STATES}
        first, second = ([chance[r.atti] for r in test if r.comm == c] for c in (got.class_a, got.class_b))
        share = sum((x > y) + 0.5 * (x == y) for x in first for y in second) / (len(first) * len(second))
        assert abs(got.auc - max(share, 1 - share)) < 1e-12 and (got.n_a, got.n_b) == (len(first), len(second))


def test_arc_strength_equals_counting(spark, sf001):
    df = _train_frame(sf001)
    rows = rt.network_arc_strength(spark, sf001).collect()
    assert {(r.src, r.dst) for r in rows} == set(rt.DEFAULT_ARCS)
    for r in rows:
        others = [a for a, b in rt.DEFAULT_ARCS if b == r.dst and a != r.src]
        assert r.g2 == pytest.approx(_g2(df, r.src, r.dst, others))
        lost = -r.g2 / 2 + 2 * 2 * 3 ** len(others) / 2 * math.log(len(df))
        assert r.bic_change == pytest.approx(lost)


def test_constraint_skeleton_agrees_with_the_tests_it_rests_on(spark, sf001):
    arcs = {frozenset((r.a, r.b)) for r in rt.network_constraint_learning(spark, sf001).collect()}
    tests = rt.conditional_independence_tests(spark, sf001).collect()
    for pair in map(frozenset, itertools.combinations(rt.VARIABLES, 2)):
        own = [t for t in tests if {t.x, t.y} == pair]
        if pair in arcs:
            assert not any(t.independent for t in own if not t.given)
        else:
            assert any(t.independent for t in own)
