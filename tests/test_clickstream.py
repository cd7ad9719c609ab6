"""Clickstream jobs: sessions, chains and propensities against SQL and NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.operators.clickstream import absorption_to, build_sessions
from cohortkit.plans import clickstream as cs
from cohortkit.sources.tables import read_table


def test_sessions_survive_repartition(spark, sf001):
    events = read_table(spark, sf001, "page_events")
    a = build_sessions(events).orderBy("session_key").collect()
    b = build_sessions(events.repartition(13, "event_id")).orderBy("session_key").collect()
    assert a == b


def test_absorption_matches_fundamental_matrix():
    rows = [("A", "B", 2.0), ("A", "Buy", 1.0), ("A", "Defer", 1.0), ("B", "A", 1.0), ("B", "Buy", 3.0)]
    got = absorption_to(rows, "Buy")
    q = np.array([[0, 0.5], [0.25, 0]])
    r = np.array([0.25, 0.75])
    expected = np.linalg.solve(np.eye(2) - q, r)
    assert got["A"] == pytest.approx(expected[0])
    assert got["B"] == pytest.approx(expected[1])
    assert got["Buy"] == 1.0 and got["Defer"] == 0.0


def test_markov_probabilities_sum_to_one(spark, sf001):
    out = cs.clickstream_markov(spark, sf001)
    sums = out.groupBy("from_state").agg(F.sum("prob").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 for r in sums)
    assert out.filter(F.col("to_state") == "Buy").select(F.min("absorb_buy")).first()[0] == 1.0


def test_propensity_example(spark):
    # Made-up chain for the test: two pages, each leading to Buy or Defer only.
    rows = [("P1", "Buy", 3.0), ("P1", "Defer", 2.0), ("P2", "Buy", 3.0), ("P2", "Defer", 1.0)]
    absorb = absorption_to(rows, "Buy")
    score_buy = 0.5 * absorb["P1"] * absorb["P2"]
    score_defer = 0.5 * (1 - absorb["P1"]) * (1 - absorb["P2"])
    assert score_buy / (score_buy + score_defer) == pytest.approx(9 / 11)


def test_propensity_in_unit_interval(spark, sf001):
    out = cs.session_purchase_propensity(spark, sf001)
    stats = out.agg(F.min("p_buy"), F.max("p_buy"), F.count("*")).first()
    assert stats[2] > 0 and 0 <= stats[0] <= stats[1] <= 1


def test_transition_shares_are_sparse(spark):
    # Made-up sessions.
    a, b, c = cs.CANONICAL_STATES[:3]
    sessions = spark.createDataFrame([([a, b, a, b, c],), ([b, b],), ([c],)], "pages array<string>")
    found = {tuple(r.pages): r.features for r in cs.transition_shares(sessions).collect()}
    n = len(cs.CANONICAL_STATES)
    assert {p: (v.size, dict(zip(v.indices.tolist(), v.values.tolist()))) for p, v in found.items()} == {
        (a, b, a, b, c): (n * n, {1: 0.5, n: 0.25, n + 2: 0.25}), (b, b): (n * n, {n + 1: 1.0})}


def test_lag_weights_on_simplex(spark, sf001):
    w = cs.markov_lag_mixture(spark, sf001).select("lag", "weight").distinct().collect()
    assert abs(sum(r["weight"] for r in w) - 1) < 1e-9 and all(r["weight"] >= 0 for r in w)
