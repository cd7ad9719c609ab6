"""Small helpers shared by the job modules."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohortkit.session import shared_dir

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what job ``name`` returns (``plans/<name>.sql``).

    A line ``-- @include other`` is replaced by the statement in ``other.sql``.
    """
    lines = []
    for line in (SQL_DIR / f"{name}.sql").read_text().splitlines():
        if line.strip().startswith("-- @include "):
            lines.append(reference_sql(line.strip().split()[-1]).rstrip().rstrip(";"))
        else:
            lines.append(line)
    return "\n".join(lines)


def scalar_row(agg: DataFrame) -> Row:
    """Collect a one-row aggregate (a few numbers) to the driver."""
    return agg.collect()[0]


def with_scalars(df: DataFrame, values: dict) -> DataFrame:
    """Attach driver-side scalars as literal columns."""
    cols = []
    for k, v in values.items():
        if isinstance(v, bool) or not isinstance(v, int):
            cols.append(F.lit(v).cast("double").alias(k) if v is None or isinstance(v, float) else F.lit(v).alias(k))
        else:
            cols.append(F.lit(v).cast("bigint").alias(k))
    return df.select("*", *cols)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used for intermediates that several later jobs read, so they are computed
    once and survive the loss of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
