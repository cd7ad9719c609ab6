"""Incremental ingest of page events with Structured Streaming.

Each micro-batch goes through ``foreachBatch`` into an event store keyed by
event_id: rows already stored (or repeated in the batch) are dropped, the
rest are appended to the store, partitioned by a derived key (a hash bucket
of the session, or the event day). Derived tables are then recomputed only for
the partitions the batch touched and overwritten partition by partition, so a
late row updates its session or hour, and a replayed batch after a restart
finds its rows already stored and changes nothing. Progress lives in the
stream checkpoint; all folders are under the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import canonical_page

EVENT_COLUMNS = ["event_id", "session_key", "visitor_id", "pos", "page", "event_ts"]


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet table ``name`` under ``root`` (a file or a folder of files).

    The path is given as a one-name glob so that a single-file table, which a
    file stream cannot take as its base path, streams as well as a folder.
    """
    path = f"{root.rstrip('/')}/{name}.parque[t]"
    schema = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


class EventStore:
    """Append-only store of distinct events, partitioned by ``part`` (a bounded number of values per batch)."""

    def __init__(self, spark: SparkSession, path: str, part: Callable[[], Column]):
        self.spark, self.path, self.part = spark, path, part

    def add(self, batch: DataFrame, batch_id: int) -> tuple[list, dict]:
        """Store the batch's new events; returns (touched partitions, drop counts by reason).

        Events are stored with the id of the batch that brought them. A replay
        of the same batch after a failure treats its own stored rows as new
        (so the drop counts repeat exactly) and does not append them twice.
        """
        raw = batch.select(*EVENT_COLUMNS).withColumn("event_ts", F.col("event_ts").cast("timestamp")).persist()
        canon = raw.withColumn("page", canonical_page(F.col("page")))
        counts = raw.agg(F.count(F.lit(1)).alias("rows"),
                         F.count_if(F.col("page").isNull()).alias("null_page"),
                         F.count_if(F.col("page").isNotNull() & canonical_page(F.col("page")).isNull())
                         .alias("unknown_page")).first()
        kept = canon.filter(F.col("page").isNotNull()).dropDuplicates(["event_id"]) \
            .withColumn("part", self.part()).withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        touched = [r["part"] for r in kept.select("part").distinct().collect()]
        if touched and _exists(self.spark, self.path):
            stored = self.spark.read.parquet(self.path).filter(F.col("part").isin(touched)) \
                .select("part", "event_id", F.col("batch_id").alias("stored_batch"))
            earlier = stored.filter(F.col("stored_batch") != batch_id).select("part", "event_id")
            fresh = kept.join(earlier, ["part", "event_id"], "left_anti").persist()
            mine = stored.filter(F.col("stored_batch") == batch_id).select("part", "event_id")
            to_append = fresh.join(mine, ["part", "event_id"], "left_anti")
        else:
            fresh = kept.persist()
            to_append = fresh
        n_fresh = fresh.count()
        by_part(to_append, "event_id").write.mode("append").partitionBy("part").parquet(self.path)
        kept_rows = counts["rows"] - counts["null_page"] - counts["unknown_page"]
        drops = {"duplicate": kept_rows - n_fresh, "null_page": counts["null_page"],
                 "unknown_page": counts["unknown_page"]}
        fresh.unpersist()
        raw.unpersist()
        return touched, drops

    def read(self, parts: list) -> DataFrame:
        return self.spark.read.parquet(self.path).filter(F.col("part").isin(parts))


def by_part(df: DataFrame, key: str, files: int = 4) -> DataFrame:
    """Rows clustered so that each ``part`` is written as at most ``files`` files, by a hash of ``key``."""
    return df.repartition("part", F.pmod(F.xxhash64(key), F.lit(files)))


def overwrite_partitions(df: DataFrame, path: str, key: str) -> None:
    """Replace exactly the ``part`` partitions present in ``df`` (dynamic partition overwrite)."""
    by_part(df, key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)


def record_drops(spark: SparkSession, path: str, batch_id: int, drops: dict) -> None:
    """Drop counts of one micro-batch, stored under its batch id so a replay overwrites, not adds."""
    rows = [(int(batch_id), reason, int(n)) for reason, n in drops.items()]
    frame = spark.createDataFrame(rows, "batch_id bigint, reason string, n_rows bigint")
    frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               query_name: str) -> None:
    """Process everything available now in micro-batches, then stop (resumable from ``checkpoint``)."""
    query = (stream.writeStream.queryName(query_name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
