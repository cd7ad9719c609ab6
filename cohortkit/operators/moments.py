"""Covariance moments as distributed aggregates.

Latent-variable and factor models need only the item means and covariance
matrix of their rows. These helpers compute them in one Spark pass and hand
the driver a p x p matrix, whatever the row count. Bootstrap replicates are
drawn inside each Arrow batch as Poisson(1) weights that depend only on the
row key, the replicate number and the seed, so they do not change with the
partitioning; each partition emits one partial moment vector per replicate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHED = 500  # rows whose weights for all replicates are held at a time


def covariance_matrix(df: DataFrame, cols: list[str], ddof: int = 0) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, means, covariance) of complete rows of ``cols``; ``ddof`` 0 divides by n, 1 by n - 1.

    One aggregate pass: Spark's covariance aggregates are single-pass and
    numerically stable, and their partial states merge across partitions.
    """
    complete = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    p = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}"))
    row = complete.agg(*aggs).collect()[0]
    n = int(row["n"])
    means = np.array([row[f"m{i}"] or 0.0 for i in range(p)])
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    if ddof and n > ddof:
        cov = cov * n / (n - ddof)
    return n, means, cov


def pairwise_correlations(df: DataFrame, cols: list[str]) -> list[tuple[str, str, int, float | None]]:
    """(a, b, n, r) for every unordered pair, each on the rows where both are non-null."""
    aggs = []
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            a, b = cols[i], cols[j]
            aggs.append(F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()).alias(f"n{i}_{j}"))
            aggs.append(F.corr(a, b).alias(f"r{i}_{j}"))
    row = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).agg(*aggs).collect()[0]
    out = []
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            out.append((cols[i], cols[j], int(row[f"n{i}_{j}"]), row[f"r{i}_{j}"]))
    return out


def _mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on uint64 values (a stateless, well-spread hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# Cumulative Poisson(1) probabilities P(K <= k) for k = 0..19; the tail beyond is below 1e-18.
_POISSON1_CDF = np.cumsum([np.exp(-1.0) / float(np.prod(np.arange(1, k + 1))) for k in range(20)])


def poisson_weights(keys: np.ndarray, replicates: int, seed: int) -> np.ndarray:
    """(rows x replicates) Poisson(1) counts from a hash of (key, replicate, seed)."""
    with np.errstate(over="ignore"):
        base = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed & 0xFFFFFFFF)
        reps = np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        h = _mix64(_mix64(base[:, None] ^ reps[None, :]))
    u = (h >> np.uint64(11)).astype(np.float64) / float(1 << 53)
    return np.searchsorted(_POISSON1_CDF, u, side="right").astype(np.float64)


def weighted_sums(keys: np.ndarray, x: np.ndarray, replicates: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each replicate's sums of weights, weighted rows ``x`` and weighted products of their columns (flat)."""
    p = x.shape[1]
    n, sums, cross = np.zeros(replicates), np.zeros((replicates, p)), np.zeros((replicates, p * p))
    for low in range(0, len(x), WEIGHED):
        part = x[low:low + WEIGHED]
        w = poisson_weights(keys[low:low + WEIGHED], replicates, seed)
        n += w.sum(axis=0)
        sums += w.T @ part
        cross += w.T @ (part[:, :, None] * part[:, None, :]).reshape(len(part), p * p)
    return n, sums, cross


def replicate_moments(df: DataFrame, key: str, cols: list[str], replicates: int, seed: int,
                      centre: np.ndarray) -> DataFrame:
    """Weighted moments of complete rows for each bootstrap replicate.

    Returns (replicate int, n double, sums array<double>, cross array<double>)
    with one row per replicate: n = sum of weights, sums = weighted sums of
    (x - centre), cross = weighted sums of (x - centre)(x - centre)^T
    flattened. Each partition emits ``replicates`` partial rows; the final
    sum runs in a grouped aggregate over those small rows.
    """
    p = len(cols)
    c = np.asarray(centre, dtype=np.float64)
    schema = "replicate int, n double, sums array<double>, cross array<double>"

    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(replicates)
        sums = np.zeros((replicates, p))
        cross = np.zeros((replicates, p * p))
        for batch in batches:
            frame = batch.to_pandas()
            if frame.empty:
                continue
            found = weighted_sums(frame[key].to_numpy(dtype=np.int64), frame[cols].to_numpy(dtype=np.float64) - c, replicates, seed)
            n, sums, cross = n + found[0], sums + found[1], cross + found[2]
        out = pd.DataFrame({"replicate": np.arange(replicates, dtype=np.int32), "n": n,
                            "sums": list(sums), "cross": list(cross)})
        yield pa.RecordBatch.from_pandas(out, preserve_index=False)

    complete = df.select(F.col(key).cast("long").alias(key), *[F.col(x).cast("double").alias(x) for x in cols]).dropna()
    parts = complete.mapInArrow(partials, schema)
    return parts.groupBy("replicate").agg(
        F.sum("n").alias("n"),
        *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(p)],
        *[F.sum(F.col("cross")[k]).alias(f"c{k}") for k in range(p * p)]) \
        .select("replicate", "n", F.array(*[F.col(f"s{i}") for i in range(p)]).alias("sums"),
                F.array(*[F.col(f"c{k}") for k in range(p * p)]).alias("cross"))


def covariance_from_replicate(n: float, sums: np.ndarray, cross: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(means, n-divisor covariance) from one replicate's weighted moments."""
    p = len(centre)
    m = np.asarray(sums) / n
    cov = np.asarray(cross).reshape(p, p) / n - np.outer(m, m)
    return m + centre, cov
