"""Segments of respondents by what they think of the supplier, and tests of how the segments differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.centres import best_centres, nearest_centre
from cohortkit.operators.stats import contingency, oneway_anova, pearson_chi_square, small_frame
from cohortkit.plans.common import materialize
from cohortkit.plans.survey import OUTCOMES, load_forms
from cohortkit.session import scratch_path

SEGMENTED = ["x6", "x8", "x12", "x15", "x18"]
TENURE = "x1"


def perception_segment_tests(spark: SparkSession, root: str, k: int = 4, starts: int = 25, seed: int = 42) -> DataFrame:
    """Means of perceptions and outcomes, and shares of tenure labels, in each segment, with a test of equal segments.

    Numbers are tested by one-way analysis of variance, tenure by Pearson's chi-square. Forms without one of the five
    perceptions are left out. Each respondent's segment is written to the shared folder as a side table.
    """
    forms = materialize(load_forms(spark, root).dropna(subset=SEGMENTED).select(
        "resp_id", TENURE, *[F.col(c).cast("double").alias(c) for c in SEGMENTED + OUTCOMES]))
    centres = best_centres(forms, "resp_id", SEGMENTED, k, starts, seed)
    schema = "variable string, level string, segment int, n bigint, value double, statistic double, df1 int, df2 bigint, p_value double"
    if not len(centres):
        return small_frame(spark, [], schema)
    path = scratch_path(spark, "perception-segments")
    forms.select("resp_id", nearest_centre(centres, SEGMENTED).alias("segment")).write.parquet(path)
    members = materialize(forms.join(spark.read.parquet(path), "resp_id"))
    sizes = {r["segment"]: r["count"] for r in members.groupBy("segment").count().collect()}
    long = members.unpivot(["segment"], SEGMENTED + OUTCOMES, "variable", "value")
    rows = []
    for test in oneway_anova(long, "segment", "value", by=["variable"]):
        rows += [(test["variable"], None, s, n, test["group_means"].get(s), test["f"], test["k"] - 1, test["n"] - test["k"], test["p_value"])
                 for s, n in sizes.items()]
    cells = contingency(members.where(F.col(TENURE).isNotNull()), TENURE, "segment")
    if cells:
        test = pearson_chi_square(cells)
        rows += [(TENURE, level, s, sizes[s], n / sizes[s], test["chi_square"], test["df"], None, test["p_value"]) for level, s, n in cells]
    return small_frame(spark, rows, schema)
