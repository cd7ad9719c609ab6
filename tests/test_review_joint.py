"""The network with two outputs: its gradient, and both outputs against their baselines."""

from __future__ import annotations

import numpy as np
import pytest

from cohortkit.operators.joint_network import JointNetwork, pack_rows, unpack_rows
from cohortkit.plans.review_joint import review_multi_output_model


def test_gradient_is_the_slope_of_the_losses():
    rng = np.random.default_rng(3)
    net = JointNetwork([["a", "b"], ["c", "d", "e"]], hidden=4, shared=5)
    # Made-up rows: role, number, answer (unknown in every fourth row) and five features.
    rows = np.column_stack([np.zeros(40), rng.normal(size=40), np.where(np.arange(40) % 4 == 0, np.nan, rng.integers(0, 2, 40)), rng.normal(size=(40, 5))])
    found, at, step = net.gradient(rows), 0, 1e-6

    def loss():
        squared, _, log_loss, _ = net.losses(rows)
        return squared / 2 + log_loss

    for w in net.weights:
        flat = w.reshape(-1)
        for i in range(0, len(flat), 3):
            kept = flat[i]
            flat[i] = kept + step
            high = loss()
            flat[i] = kept - step
            low = loss()
            flat[i] = kept
            assert found[at + i] == pytest.approx((high - low) / (2 * step), rel=1e-4, abs=1e-5)
        at += len(flat)


def test_packed_rows_are_whole_and_small(spark):
    rng = np.random.default_rng(6)
    x = np.column_stack([rng.normal(size=50), np.where(np.arange(50) % 3 == 0, np.nan, 1.0), rng.integers(0, 2, (50, 60))])
    rows = spark.createDataFrame(x.tolist(), [f"c{i}" for i in range(62)]).coalesce(1)
    batch = pack_rows(rows, rows.columns).toArrow().combine_chunks().to_batches()[0]
    assert np.array_equal(unpack_rows(batch, 62), x, equal_nan=True)
    assert batch.nbytes < x.nbytes / 8


def test_both_outputs_beat_their_baselines(spark, sf001):
    rating, recommend = review_multi_output_model(spark, sf001).collect()
    assert (rating.head, rating.metric, rating.n_test) == ("rating", "mae", 320)
    assert rating.value < rating.baseline
    assert (recommend.head, recommend.metric) == ("recommend", "accuracy") and recommend.n_test < 320
    assert recommend.value > recommend.baseline
