"""Row numbers against plain Python, with ties, a missing group and one group that holds most rows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from cohortkit.operators import keys
from cohortkit.operators.keys import dense_index, group_quantiles, number_rows, rank_index, rank_within

ROWS = [(None if i % 50 == 0 else "big" if i % 5 else f"g{i % 3}", (i * 37) % 101, i) for i in range(400)]


def test_positions_follow_the_order_within_each_group(spark):
    table = spark.createDataFrame(ROWS, "g string, v int, id int").repartition(7)
    groups = defaultdict(list)
    for g, v, i in sorted(ROWS, key=lambda r: (r[1], r[2])):
        groups[g].append(i)
    want = {i: k for ids in groups.values() for k, i in enumerate(ids)}
    assert {r.id: r["rank"] for r in rank_within(table, "g", ["v", "id"]).collect()} == want


def test_no_task_holds_a_whole_group(spark, monkeypatch):
    monkeypatch.setattr(keys, "BLOCK", 20)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        ranked = rank_within(spark.createDataFrame([(1, i) for i in range(400)], "g int, id int"), "g", ["id"])
        sizes = [len(part) for part in ranked.rdd.glom().collect()]
        assert sorted(r["rank"] for r in ranked.collect()) == list(range(400))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert max(sizes) < 200


def test_distinct_values_are_numbered_without_gaps(spark):
    table = spark.createDataFrame(ROWS, "g string, v int, id int").repartition(7)
    values = sorted({v for _, v, _ in ROWS})
    assert {r.v: r["rank"] for r in rank_index(table, "v").collect()} == {v: k for k, v in enumerate(values)}
    assert sorted(r.idx for r in dense_index(table, "v").collect()) == list(range(len(values)))
    assert number_rows(table.where("id < 0"), "n").count() == 0


def test_quantiles_equal_numpy(spark):
    table = spark.createDataFrame([*ROWS, ("empty", None, 999), ("big", None, 998)], "g string, v int, id int").repartition(5)
    chances = [0.0, 0.1, 0.5, 0.75, 1.0]
    found = {r.g: r.q for r in group_quantiles(table, "g", "v", chances).collect()}
    assert set(found) == {g for g, _, _ in ROWS}
    for g, q in found.items():
        assert q == pytest.approx(np.quantile([v for h, v, _ in ROWS if h == g], chances))
