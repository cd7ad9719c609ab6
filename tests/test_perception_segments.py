"""Respondent segments: separation of the brand segments, and tests between segments of perceptions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.operators.centres import best_centres, nearest_centre


def test_few_different_rows_give_fewer_centres(spark):
    rows = spark.createDataFrame([(i, float(i % 2)) for i in range(9)], "id long, v double")
    centres = best_centres(rows, "id", ["v"], 4, 3, seed=1)
    assert centres.ravel().tolist() == [0.0, 1.0]
    assert {(r.v, r.s) for r in rows.select("v", nearest_centre(centres, ["v"]).alias("s")).collect()} == {(0.0, 1), (1.0, 2)}
    assert len(best_centres(rows.where(F.lit(False)), "id", ["v"], 4, 3, seed=1)) == 0
