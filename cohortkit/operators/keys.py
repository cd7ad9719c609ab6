"""Row numbers over large tables: dense indices, global ranks, positions within groups, and the quantiles they give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.stats import small_frame
from cohortkit.plans.common import materialize

BLOCK = 10_000  # rows of a group that are looked up together


def number_rows(ordered: DataFrame, index_name: str) -> DataFrame:
    """``ordered`` with ``index_name`` = 0..n-1 in the order of its partitions and the rows in them.

    Each partition numbers its own rows; the number of rows in earlier partitions is added from a table with one row a
    partition. The numbered rows are checkpointed, so that a repeated task can't number them differently.
    """
    placed = materialize(ordered.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)
    offsets, total = [], 0
    for row in sorted(placed.groupBy(part.alias("part")).count().collect()):
        offsets.append((row["part"], total))
        total += row["count"]
    starts = small_frame(ordered.sparkSession, offsets, "_part bigint, _offset bigint")
    own = F.col("_place") - F.shiftleft(part, 33)
    return placed.join(F.broadcast(starts), part == F.col("_part")).select(
        *ordered.columns, (own + F.col("_offset")).alias(index_name))


def deal_rows(df: DataFrame, key: str) -> DataFrame:
    """``df`` with its rows dealt to all tasks by their ``key``.

    For rows that many passes go over: work on them costs far more than their bytes suggest, by which Spark would leave a
    small table to one task. They are in the order of ``key``, so that draws by a row's place can be repeated.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key).sortWithinPartitions(key)


def dense_index(df: DataFrame, column: str, index_name: str = "idx") -> DataFrame:
    """(column, idx) with idx = 0..n-1 over the distinct values of ``column``, for models that need 32-bit ids."""
    return number_rows(df.select(column).distinct(), index_name).withColumn(index_name, F.col(index_name).cast("int"))


def rank_index(df: DataFrame, column: str, index_name: str = "rank") -> DataFrame:
    """(column, rank) with rank = 0..n-1 in ascending order of the distinct values of ``column`` (null first)."""
    return number_rows(df.select(column).distinct().orderBy(column), index_name)


def rank_within(df: DataFrame, group: str, order: list, index_name: str = "rank") -> DataFrame:
    """``df`` with ``index_name`` = 0-based position of each row within its ``group`` by ``order``.

    Rows are numbered in one global sort by (group, order), and each group's first number is taken off. Rows and first
    numbers meet by group and block of numbers, so no window or task ever holds a whole group, and a group with a third of
    all rows, or with all of them, is fine. Rows without a group are one group.
    """
    numbered = number_rows(df.orderBy(group, *order), "_global").withColumn("_block", F.expr(f"_global div {BLOCK}"))
    firsts = numbered.groupBy(F.col(group).alias("_group")).agg(F.min("_global").alias("_first"), F.max("_block").alias("_last")).select(
        "_group", "_first", F.explode(F.sequence(F.expr(f"_first div {BLOCK}"), "_last")).alias("_part"))
    return numbered.join(firsts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_part"))).select(
        *df.columns, (F.col("_global") - F.col("_first")).alias(index_name))


def group_quantiles(df: DataFrame, group: str, value: str, chances: list[float], name: str = "q") -> DataFrame:
    """(group, name) with the exact quantiles of ``value`` in each group, interpolated between neighbouring values.

    They are read off at the values' positions, so no task holds all values of a group. Null values don't count; a
    group without any others has no row.
    """
    ranked = rank_within(df.select(group, value).where(F.col(value).isNotNull()), group, [value], "_rank")
    last = ranked.groupBy(F.col(group).alias("_of")).agg(F.max("_rank").alias("_last"))
    parts = []
    for chance in chances:
        share = 1 - F.abs(F.col("_rank") - F.col("_last") * F.lit(chance))
        parts.append(F.sum(F.when(share > 0, F.col(value) * share)))
    return ranked.join(last, F.col(group).eqNullSafe(F.col("_of"))).groupBy(group).agg(F.array(*parts).alias(name))
