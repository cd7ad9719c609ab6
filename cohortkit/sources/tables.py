"""Reading the analytic tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``{root}/{name}.parquet``; zone-less timestamps become UTC timestamps.

    Selecting ``columns`` here lets the scan prune everything else.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if columns:
        df = df.select(*columns)
    casts = [F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, TimestampNTZType)
             else F.col(f.name) for f in df.schema.fields]
    return df.select(*casts)
