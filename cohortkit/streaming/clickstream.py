"""Streaming clickstream jobs: the clean session table and hourly page traffic, both kept incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.clickstream import sessions_from_events
from cohortkit.session import scratch_path
from cohortkit.streaming.ingest import (EventStore, overwrite_partitions, record_drops, run_stream,
                                        table_stream)


def session_ingest(spark: SparkSession, stream: DataFrame, folder: str, buckets: int = 64) -> DataFrame:
    """Fold a page-event stream into ``{folder}/sessions`` (one row per session) and return that table.

    Sessions live in hash buckets of session_key; each micro-batch rebuilds
    only the buckets it touched from the event store. Drop counts per batch
    and reason are in ``{folder}/drops``. Calling again with the same folder
    resumes from the checkpoint.
    """
    store = EventStore(spark, f"{folder}/events",
                       lambda: F.pmod(F.xxhash64("session_key"), F.lit(buckets)).cast("int"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched, drops = store.add(batch, batch_id)
        record_drops(spark, f"{folder}/drops", batch_id, drops)
        if touched:
            events = store.read(touched)
            sessions = sessions_from_events(events.drop("batch_id")) \
                .withColumn("part", F.pmod(F.xxhash64("session_key"), F.lit(buckets)).cast("int"))
            overwrite_partitions(sessions, f"{folder}/sessions", "session_key")

    run_stream(stream, handle, f"{folder}/checkpoint", "session-ingest")
    return spark.read.parquet(f"{folder}/sessions").drop("part")


def hourly_traffic(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Fold a page-event stream into ``{folder}/traffic``: views, distinct sessions and buys per (hour, page).

    Events are stored by event day; each micro-batch recomputes the days it
    touched, so late rows update their hour and distinct sessions stay exact.
    """
    store = EventStore(spark, f"{folder}/events", lambda: F.date_format("event_ts", "yyyyMMdd").cast("int"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched, drops = store.add(batch, batch_id)
        record_drops(spark, f"{folder}/drops", batch_id, drops)
        if touched:
            events = store.read(touched)
            traffic = events.groupBy("part", F.date_trunc("hour", "event_ts").alias("hour"), "page").agg(
                F.count(F.lit(1)).alias("views"), F.count_distinct("session_key").alias("sessions"),
                F.count_if(F.col("page") == "Buy").alias("buys"))
            overwrite_partitions(traffic, f"{folder}/traffic", "page")

    run_stream(stream, handle, f"{folder}/checkpoint", "hourly-traffic")
    return spark.read.parquet(f"{folder}/traffic").select("hour", "page", "views", "sessions", "buys")


def clickstream_session_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the page_events table into the clean session table (a fresh folder per run)."""
    stream = table_stream(spark, root, "page_events")
    return session_ingest(spark, stream, scratch_path(spark, "session-ingest"))


def page_traffic_windows(spark: SparkSession, root: str) -> DataFrame:
    """Stream the page_events table into hourly page traffic (a fresh folder per run)."""
    stream = table_stream(spark, root, "page_events")
    return hourly_traffic(spark, stream, scratch_path(spark, "page-traffic"))
