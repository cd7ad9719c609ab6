"""Streaming jobs: the final tables equal the batch statements over the whole table."""

from __future__ import annotations

from cohortkit.plans.common import reference_sql
from cohortkit.streaming import clickstream as cs
from tests.oracle import assert_matches


def test_traffic_matches_sql(spark, sf001):
    assert_matches(cs.page_traffic_windows(spark, sf001), sf001, reference_sql("page_traffic_windows"),
                   ["hour", "page"])


def test_session_ingest_matches_sql(spark, odd_dir):
    assert_matches(cs.clickstream_session_ingest(spark, odd_dir), odd_dir,
                   reference_sql("clickstream_session_ingest"), ["session_key"])
