"""Training-history jobs: restart resolution, learning curves, per-run reports, console-log parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortkit.sources.tables import read_table

METRICS = ["loss", "accuracy", "val_loss", "val_accuracy"]


def resolve_restarts(history: DataFrame) -> DataFrame:
    """One row per (run_id, epoch): the latest logged row wins (a restart supersedes earlier logs)."""
    latest = F.max(F.struct("logged_at", *METRICS, "lr")).alias("w")
    return history.groupBy("run_id", "epoch").agg(latest).select(
        "run_id", "epoch", *[F.col(f"w.{m}").alias(m) for m in METRICS], F.col("w.lr").alias("lr"),
        F.col("w.logged_at").alias("logged_at"))


def learning_curves(spark: SparkSession, root: str, skip: int = 10) -> DataFrame:
    """Mean training and validation metrics per epoch across runs, after the first ``skip`` epochs."""
    clean = resolve_restarts(read_table(spark, root, "epoch_history"))
    return clean.filter(F.col("epoch") > skip).groupBy("epoch").agg(
        F.count(F.lit(1)).alias("n_runs"),
        *[F.avg(m).alias(f"mean_{m}") for m in METRICS])


def training_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run: epochs, last epoch, best epoch by validation loss, patience used and learning-rate changes."""
    clean = resolve_restarts(read_table(spark, root, "epoch_history"))
    prev_lr = F.lag("lr").over(Window.partitionBy("run_id").orderBy("epoch"))
    marked = clean.withColumn("lr_changed", (prev_lr.isNotNull() & (F.col("lr") != prev_lr)).cast("int"))
    best = F.min(F.when(F.col("val_loss").isNotNull(), F.struct("val_loss", "epoch", "val_accuracy")))
    agg = marked.groupBy("run_id").agg(
        F.count_distinct("epoch").alias("n_epochs"), F.max("epoch").alias("last_epoch"), best.alias("b"),
        F.sum("lr_changed").cast("bigint").alias("n_lr_changes"))
    return agg.select("run_id", "n_epochs", "last_epoch", F.col("b.epoch").alias("best_epoch"),
                      F.col("b.val_loss").alias("best_val_loss"), F.col("b.val_accuracy").alias("best_val_accuracy"),
                      (F.col("last_epoch") - F.col("b.epoch")).cast("int").alias("patience_used"), "n_lr_changes")
