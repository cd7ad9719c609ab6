"""Near-duplicate vectors by graph search: robust-pruned neighbour graphs over overlapping clusters.

Vectors of one label are dealt to the OVERLAP nearest of a set of centres. Every cluster gives each member a few
diverse neighbours: the closest, then those not much closer to a chosen neighbour than to the member itself. The
neighbour lists that a vector gets in its clusters are united into one flat graph. It is searched with every vector: a
greedy walk from the cluster's medoid and from the vector itself, then an expansion over everything within range.
Whatever it finds is verified by its cosine in double precision, so no link below the threshold is made.

The links found join vectors into groups across cluster borders. A group may be far larger than a cluster, so its links are
counted in blocks: every vector of a group is compared with all others of it. ``audit_recall`` measures how many links are
found.

Equal vectors are searched once and weighted by their number. Tasks return counts and component roots, never pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.components import connected_components
from cohortkit.llm.text_blocks import arrow_map
from cohortkit.plans.common import materialize
from cohortkit.session import ship_package

CLUSTER_VECTORS, OVERLAP = 400, 3
FAN, TASK_VECTORS = 1_000, 10_000
REGION_MASK = 2**63 - 1  # cluster numbers are not negative
CANDIDATES, DEGREE, ALPHA, STEPS = 64, 24, 1.2, 12
VISITED = 200_000  # neighbours looked at together, which bounds a task's memory
RETURNED = 8  # so many of a vector's first neighbours also point back to it, so that every vector can be reached


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, unit) with the unit vector as packed doubles; null where a vector can't be compared."""

    def run(batch):
        out = []
        for value in batch.column(2):
            x = None
            if value.is_valid and len(value.values) and not value.values.null_count:
                x = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
                largest = np.abs(x).max()
                x = x / largest if np.isfinite(largest) and largest > 0 else None
            out.append(None if x is None else (x / np.sqrt(x @ x)).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.binary())],
                                         names=["vec_id", "label", "unit"])

    return arrow_map(vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding"), run,
                     "vec_id long, label string, unit binary")


def matrix(column) -> np.ndarray:
    """Packed vectors of one length as the rows of a matrix."""
    data = column.to_pylist()
    return np.frombuffer(b"".join(data), np.float64).reshape(len(data), -1)


def nearest_centres(distinct: DataFrame) -> DataFrame:
    """(key, clusters) of every row of ``distinct`` (key, label, unit): its OVERLAP nearest centres.

    One in CLUSTER_VECTORS vectors is a centre. The nearest are sought from the top down. At first a region holds all
    vectors of one label and length. About FAN of a region's centres are drawn, and each vector moves on to the regions of
    those nearest to it, until no region has more centres than that (or regions stop shrinking). A task compares TASK_VECTORS vectors with the
    drawn centres of one region, so no table of centres is ever held whole.
    """

    def compare(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        keys, drawn = part.column("key").to_numpy(), part.column("drawn").to_numpy()
        own, centres = np.flatnonzero(~drawn), np.flatnonzero(drawn)
        x, count = matrix(part.column("unit")), min(OVERLAP, len(centres))
        if not count:
            return pa.table({"key": keys, "cluster": part.column("region"), "near": np.zeros(len(keys))})
        near, best = np.empty((len(own), count)), np.empty((len(own), count), np.int64)
        for low in range(0, len(own), 1000):
            cosines = x[own[low:low + 1000]] @ x[centres].T
            best[low:low + 1000] = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
            near[low:low + 1000] = np.take_along_axis(cosines, best[low:low + 1000], 1)
        return pa.table({"key": np.repeat(keys[own], count), "cluster": keys[centres[best.ravel()]] & REGION_MASK,
                         "near": near.ravel()})

    is_centre = F.pmod("key", F.lit(CLUSTER_VECTORS)) == 0
    placed = distinct.select("key", "unit", F.xxhash64("label", F.octet_length("unit")).bitwiseAND(F.lit(REGION_MASK)).alias("region"))
    level, before = 0, None
    while True:
        regions = materialize(placed.groupBy("region").agg(
            F.ceil(F.count(F.lit(1)) / F.lit(TASK_VECTORS)).alias("tasks"),
            F.greatest(F.lit(1), F.ceil(F.count_if(is_centre) / F.lit(FAN))).alias("step")))
        sized = placed.join(regions, "region")
        asked = sized.select("region", F.pmod("key", "tasks").alias("task"), "key", "unit", F.lit(False).alias("drawn"))
        drawn = sized.where(is_centre & (F.pmod(F.xxhash64("key", F.lit(level)), "step") == 0)).select(
            "region", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("task"), "key", "unit",
            F.lit(True).alias("drawn"))
        found = asked.union(drawn).groupBy("region", "task").applyInArrow(compare, "key long, cluster long, near double")
        ranked = found.groupBy("key", "cluster").agg(F.max("near").alias("near")).groupBy("key").agg(
            F.sort_array(F.collect_list(F.struct("near", "cluster")), asc=False).alias("ranked"))
        clusters = materialize(ranked.select("key", F.slice("ranked.cluster", 1, OVERLAP).alias("clusters")))
        largest = regions.agg(F.max("step")).collect()[0][0] or 1
        if largest == 1 or largest == before:
            return clusters
        placed = distinct.select("key", "unit").join(clusters, "key").select("key", "unit", F.explode("clusters").alias("region"))
        level, before = level + 1, largest


def pruned_neighbours(x: np.ndarray) -> np.ndarray:
    """Up to DEGREE neighbours of each row of ``x`` (unit vectors); -1 fills the rest."""
    n = len(x)
    count = min(CANDIDATES, n - 1)
    out = np.full((n, DEGREE), -1)
    for low in range(0, n if count > 0 else 0, 256):
        own = np.arange(low, min(n, low + 256))
        near = x[own] @ x.T
        near[np.arange(len(own)), own] = -np.inf
        picked = np.argpartition(-near, count - 1, axis=1)[:, :count]
        distance = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(near, picked, 1)))
        between = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("qad,qbd->qab", x[picked], x[picked], optimize=True)))
        left = distance.copy()
        for k in range(DEGREE):
            best = left.argmin(axis=1)
            alive = np.isfinite(left[np.arange(len(own)), best])
            out[own[alive], k] = picked[alive, best[alive]]
            covered = ALPHA * between[np.arange(len(own)), best] <= distance
            left[covered] = np.inf
            left[np.arange(len(own)), best] = np.inf
            if not alive.any():
                break
    return out


def search_range(x: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, least: float) -> np.ndarray:
    """For each query row, the rows found with a cosine of ``least`` or more (a boolean matrix), itself excluded."""
    q, n = len(queries), len(x)
    near = np.full((q, n), -np.inf)
    opened = np.zeros((q, n), bool)
    medoid = int((x @ x.mean(axis=0)).argmax())
    rows = np.arange(q)

    def visit(who: np.ndarray, where: np.ndarray) -> None:
        opened[who, where] = True
        size = max(1, VISITED // neighbours.shape[1])
        for low in range(0, len(who), size):
            a, b = np.repeat(who[low:low + size], neighbours.shape[1]), neighbours[where[low:low + size]].ravel()
            fresh = b >= 0
            fresh[fresh] = near[a[fresh], b[fresh]] == -np.inf
            code = np.unique(a[fresh] * n + b[fresh])
            a, b = code // n, code % n
            near[a, b] = np.einsum("ij,ij->i", x[queries[a]], x[b])

    near[rows, medoid] = x[queries] @ x[medoid]
    near[rows, queries] = 1.0
    for _ in range(STEPS):
        waiting = np.where(opened, -np.inf, near)
        best = waiting.argmax(axis=1)
        alive = np.isfinite(waiting[rows, best])
        visit(rows[alive], best[alive])
    while True:
        who, where = np.nonzero((near >= least) & ~opened)
        if not len(who):
            break
        visit(who, where)
    near[rows, queries] = -np.inf
    return near >= least


def count_links(groups: DataFrame, least: float) -> DataFrame:
    """(key, links) of the rows of ``groups`` (root, key, unit, copies): copies of the group's other vectors within range.

    Groups are dealt to tasks. A group of over TASK_VECTORS vectors is cut into blocks, and each pair of blocks is a task
    of its own, so that no group has to fit into one.
    """
    spark = groups.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-groups.count() // TASK_VECTORS))
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("n")).select("root", F.when(
        F.col("n") > TASK_VECTORS, F.ceil(F.col("n") / F.lit(TASK_VECTORS / 2))).otherwise(1).cast("int").alias("cuts"))
    dealt = (groups.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("key"), F.col("cuts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
             .withColumn("task", F.when(F.col("cuts") == 1, F.pmod(F.xxhash64("root"), F.lit(tasks)))
                         .otherwise(F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other"))))
             .select("task", "root", "key", "unit", "copies", (F.col("block") < F.col("other")).alias("first"),
                     (F.col("block") > F.col("other")).alias("second")))

    def compare(part: pa.Table) -> pa.Table:
        part = part.sort_by("root").combine_chunks()
        roots, copies = part.column("root").to_numpy(), part.column("copies").to_numpy()
        first, second = part.column("first").to_numpy(), part.column("second").to_numpy()
        links = np.zeros(len(roots), np.int64)
        edges = np.r_[0, np.flatnonzero(roots[1:] != roots[:-1]) + 1, len(roots)]
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            x = matrix(part.column("unit").slice(a, b - a))
            within = ~(first[a:b] | second[a:b])
            for own, others in ((within, within), (first[a:b], second[a:b]), (second[a:b], first[a:b])):
                own, others = np.flatnonzero(own), np.flatnonzero(others)
                for low in range(0, len(own) if len(others) else 0, 256):
                    rows = own[low:low + 256]
                    near = (x[rows] @ x[others].T >= least) & (rows[:, None] != others)
                    links[a + rows] += near @ copies[a + others]
        return pa.table({"key": part.column("key"), "links": links})

    return dealt.groupBy("task").applyInArrow(compare, "key long, links long").groupBy("key").agg(F.sum("links").alias("links"))


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links between vectors of equal, non-null labels with a cosine of ``least`` or more.

    Returns for each row of ``vectors`` (vec_id, embedding, label): vec_id, n_links (other rows linked to it),
    component_id (smallest vec_id reachable) and kept (it is that one). Vectors that are null, empty, zero, or hold a
    null or non-finite component, and those without a label, are linked with nothing. Vectors of different lengths
    are never compared. Repeated rows are vectors of their own.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    table = materialize(unit_vectors(vectors).withColumn(
        "key", F.when(F.col("label").isNotNull() & F.col("unit").isNotNull(), F.xxhash64("label", "unit"))))
    distinct = materialize(table.where("key IS NOT NULL").groupBy("key").agg(
        F.first("label").alias("label"), F.first("unit").alias("unit"), F.count(F.lit(1)).alias("copies")))

    members = materialize(distinct.join(nearest_centres(distinct), "key").select(
        "key", "unit", F.explode("clusters").alias("cluster")))

    def build(part: pa.Table) -> pa.Table:
        keys = part.column("key").to_numpy()
        found = pruned_neighbours(matrix(part.column("unit")))
        lists = [f[f >= 0].tolist() for f in found]
        for i, closest in enumerate(found[:, :RETURNED].tolist()):
            for j in closest:
                if j >= 0:
                    lists[j].append(i)
        return pa.table({"key": keys, "near": pa.array([keys[f] for f in lists], pa.list_(pa.int64()))})

    graph = members.groupBy("cluster").applyInArrow(build, "key long, near array<long>").groupBy("key").agg(
        F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    def search(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        keys, x, n = part.column("key").to_numpy(), matrix(part.column("unit")), part.num_rows
        order = np.argsort(keys)
        lists = part.column("near").to_pylist()
        neighbours = np.full((n, max(1, max(map(len, lists)))), -1)
        for i, near in enumerate(lists):
            at = order[np.minimum(np.searchsorted(keys, near, sorter=order), n - 1)]
            at = at[keys[at] == near]
            neighbours[i, :len(at)] = at
        root = np.arange(n)
        for low in range(0, n, 256):
            if (root == root[0]).all() and n > 1:
                break  # nothing is left to join
            queries = np.arange(low, min(n, low + 256))
            linked = search_range(x, neighbours, queries, least)
            for i in np.flatnonzero(linked.any(axis=1)).tolist():
                roots = np.unique(root[np.r_[queries[i], np.flatnonzero(linked[i])]])
                if len(roots) > 1:
                    root[np.isin(root, roots)] = roots[0]
        return pa.table({"key": keys, "head": keys[root]})

    found = members.join(graph, "key").groupBy("cluster").applyInArrow(search, "key long, head long")
    roots = connected_components(found.where("key != head")).withColumnRenamed("node", "key")
    groups = materialize(distinct.drop("label").join(roots, "key"))
    per_key = (distinct.select("key", "copies").join(groups.select("key", "root"), "key", "left")
               .join(count_links(groups, least), "key", "left")
               .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("root", "key").alias("root")))
    joined = materialize(table.select("vec_id", "key").join(per_key, "key", "left"))
    heads = joined.where("root IS NOT NULL").groupBy("root").agg(F.min("vec_id").alias("smallest"))
    smallest = F.coalesce("smallest", "vec_id")
    return joined.join(heads, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), smallest.alias("component_id"),
        F.coalesce(F.col("vec_id") == smallest, F.lit(True)).alias("kept"))


def audit_recall(vectors: DataFrame, result: DataFrame, every: int = 100, least: float = 0.93) -> float:
    """Share of the true links of every ``every``-th vec_id that ``result`` counts, by comparing them with all rows."""
    units = unit_vectors(vectors).where("label IS NOT NULL AND unit IS NOT NULL")
    asked = units.where(F.pmod("vec_id", F.lit(every)) == 0).collect()
    queries: dict[tuple, list] = {}
    for r in asked:
        queries.setdefault((r["label"], len(r["unit"])), []).append((r["vec_id"], np.frombuffer(bytes(r["unit"]), np.float64)))

    def count(batch):
        for label, unit in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            found = [v for v, y in queries.get((label, len(unit)), []) if np.frombuffer(unit, np.float64) @ y >= least]
            if found:
                yield pa.RecordBatch.from_pydict({"vec_id": pa.array(found, pa.int64())})

    true = arrow_map(units, count, "vec_id long").groupBy("vec_id").agg((F.count(F.lit(1)) - 1).alias("true"))
    row = true.join(result, "vec_id").agg(F.sum(F.least("true", "n_links")), F.sum("true")).collect()[0]
    return row[0] / row[1] if row[1] else 1.0
