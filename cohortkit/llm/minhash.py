"""Near-duplicate documents by fast similarity sketches, banding and exact comparison of whole shingle sets.

A sketch has SLOTS coordinates. In each round every shingle of the set is thrown into one hashed slot, and a slot keeps
the least value of the first round that reached it; last rounds that serve one slot each guarantee that all fill.
About SLOTS * ln(SLOTS) throws are enough for any set, and the share of equal slots of two sketches is concentrated
around the sets' similarity as tightly as for independent hash functions. Bands are as wide as they can be while two sets
of just the wanted similarity share none with a probability below 1e-4: 8 slots for 0.85, 6 for 0.80.

Bands only propose groups. In every group the full sets are compared, so no link below the threshold is made.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.components import connected_components
from cohortkit.llm.text_blocks import ODD, Block, arrow_map, blocks, mix, run_hashes
from cohortkit.plans.common import materialize

SLOTS = 240
GROUP_SETS = 2_000


def sketch(values: np.ndarray) -> np.ndarray:
    """The SLOTS coordinates of a non-empty set of distinct 64-bit hashes."""
    out = np.full(SLOTS, np.iinfo(np.uint64).max)
    slots = np.arange(SLOTS, dtype=np.uint64) << np.uint64(40)
    step, first = max(1, -(-8 * SLOTS // len(values))), 0
    while first < SLOTS:
        rounds = np.arange(first, min(SLOTS, first + step), dtype=np.uint64)[:, None]
        thrown = mix(values + ODD * (rounds + np.uint64(1)))
        slot = (thrown >> np.uint64(32)) * np.uint64(SLOTS) >> np.uint64(32)
        packed = np.sort(((slot << np.uint64(40)) | (rounds << np.uint64(32)) | (thrown & np.uint64(0xFFFFFFFF))).ravel())
        found = packed[np.minimum(np.searchsorted(packed, slots), len(packed) - 1)]
        filled = (found >> np.uint64(40) == slots >> np.uint64(40)) & (out == np.iinfo(np.uint64).max)
        out[filled] = found[filled]
        first += step
        if (out != np.iinfo(np.uint64).max).all():
            return out
    for slot in np.flatnonzero(out == np.iinfo(np.uint64).max):
        own = np.array([SLOTS + slot + 1], np.uint64) * ODD
        out[slot] = mix(values + own).min() >> np.uint64(1)
    return out


def shingle_sets(block: Block, size: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``size`` words, A-Z lower-cased, as sorted hashes; a shorter text is one run."""
    words = block.hashes("case")
    runs = run_hashes(words, size)
    out = []
    for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        else:
            out.append(mix(run_hashes(words[a:b], b - a) + np.uint64(b - a)) if b > a else words[:0])
    return out


def band_width(percent: int) -> int:
    """Slots in a band, for links from a similarity of ``percent`` on."""
    missed = lambda width: (1 - (percent / 100) ** width) ** (SLOTS // width)
    return max((w for w in range(1, SLOTS + 1) if SLOTS % w == 0 and missed(w) < 1e-4), default=1)


def set_table(docs: DataFrame, size: int = 5, percent: int = 85) -> DataFrame:
    """doc_id, text_key, n_shingles, set_key (equal for equal sets; null for empty ones) and the bands of each row."""
    width = band_width(percent)

    def run(batch):
        for block in blocks(batch.column(2)):
            sets = shingle_sets(block, size)
            keys = [int(mix(s).sum().view(np.int64)) if len(s) else None for s in sets]
            rows = np.array([sketch(s) for s in sets if len(s)], np.uint64).reshape(-1, SLOTS // width, width)
            bands = np.tile(np.arange(SLOTS // width, dtype=np.uint64), (len(rows), 1))
            for k in range(width):
                bands = mix(bands * ODD + rows[:, :, k])
            found = iter(bands.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*(c.slice(block.first, block.rows) for c in batch.columns[:2]), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(keys, pa.int64()), pa.array([next(found) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "n_shingles", "set_key", "bands"])

    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))
    return arrow_map(keyed, run, "doc_id long, text_key long, n_shingles long, set_key long, bands array<long>")


def forest(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, a set of its component; linked are sets with 100 * intersection >= percent * union."""
    parent = np.arange(len(sets))
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        parent[1] = 0 if 100 * both >= percent * (len(sets[0]) + len(sets[1]) - both) else 1
        return parent
    sizes = np.array([len(s) for s in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[codes] > 1
    # A set's similarity to any other is at most the share of its shingles that others have.
    left = np.flatnonzero(100 * np.bincount(owner[shared], minlength=len(sets)) >= percent * sizes)
    keep = shared & np.isin(owner, left)
    codes, owner = codes[keep], owner[keep]
    starts = np.searchsorted(owner, np.arange(len(sets) + 1))
    waiting = np.zeros(len(sets), bool)
    waiting[left] = True
    marks = np.zeros(len(counts), np.int64)
    for root in left.tolist():
        if not waiting[root]:
            continue
        waiting[root], queue = False, [root]
        while queue:
            at = queue.pop()
            rest = waiting[owner]
            if not rest.any():
                break
            if 2 * rest.sum() < len(owner):
                mine = codes[starts[at]:starts[at + 1]]
                kept = rest | np.isin(owner, queue) | (owner == at)
                codes, owner = codes[kept], owner[kept]
                starts = np.searchsorted(owner, np.arange(len(sets) + 1))
            else:
                mine = codes[starts[at]:starts[at + 1]]
            marks[mine] = 1
            both = np.bincount(owner, marks[codes], len(sets)).astype(np.int64)
            marks[mine] = 0
            linked = np.flatnonzero(waiting & (100 * both >= percent * (sizes + sizes[at] - both)))
            waiting[linked] = False
            parent[linked] = root
            queue += linked.tolist()
    return parent


def confirmed_links(members: DataFrame, tasks: int, size: int, percent: int) -> DataFrame:
    """(set_key, head) links that join the truly similar sets among ``members`` (root, set_key, text).

    Groups are dealt to ``tasks`` tasks. A group of over GROUP_SETS sets is cut into blocks, and each pair of blocks
    is a task of its own, so that no group has to fit into one.
    """
    sizes = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / F.lit(GROUP_SETS / 2)).cast("int").alias("cuts"))
    block = F.pmod(F.xxhash64("set_key"), F.col("cuts")).cast("int")
    other = F.when(F.col("cuts") <= 2, F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), F.col("cuts") - 1))
    dealt = (members.join(sizes, "root").withColumn("block", block).withColumn("other", F.explode(other))
             .withColumn("task", F.when(F.col("other") < 0, F.pmod(F.xxhash64("root"), F.lit(tasks)))
                         .otherwise(F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other"))))
             .select("task", "root", "set_key", "text"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("root").combine_chunks()
        roots, keys = table.column("root").to_numpy(), table.column("set_key").to_numpy()
        links: list[tuple[int, int]] = []
        sets: list[np.ndarray] = []
        texts = table.column("text").combine_chunks()
        stops = np.flatnonzero(np.r_[roots[1:] != roots[:-1], True]) + 1
        first = 0
        for block in blocks(texts):
            sets += shingle_sets(block, size)
            while first < len(roots) and (stop := int(stops[np.searchsorted(stops, first, "right")])) - first <= len(sets):
                parent = forest(sets[:stop - first], percent)
                own = keys[first:stop]
                links += [(own[i], own[p]) for i, p in enumerate(parent.tolist()) if i != p]
                sets, first = sets[stop - first:], stop
        return pa.table({"set_key": pa.array([a for a, _ in links], pa.int64()),
                         "head": pa.array([b for _, b in links], pa.int64())})

    return dealt.groupBy("task").applyInArrow(compare, "set_key long, head long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 85, extra: list[str] | None = None) -> DataFrame:
    """Groups of documents linked by 100 * intersection >= percent * union of their shingle sets.

    Returns a row for each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links), kept (it is that document) and group_key (equal within a component). A text without words
    has an empty set, is linked with nothing and is kept. Rows that share a doc_id are linked only if their texts are.
    ``extra`` may name "text_key", the text's hash.
    """
    table = materialize(set_table(docs, size, percent))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = table.where("set_key IS NOT NULL").groupBy("set_key").agg(F.first("bands").alias("bands"),
                                                                    F.min("text_key").alias("text_key"))
    banded = sets.select("set_key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_key").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    proposed = connected_components(banded.join(shared, "band").select("set_key", "head"))

    members = materialize(sets.select("set_key", "text_key").join(proposed.withColumnRenamed("node", "set_key"), "set_key"))
    texts = docs.select(F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))
    with_text = (texts.join(members.select("text_key").distinct(), "text_key", "left_semi").groupBy("text_key")
                 .agg(F.first("text").alias("text")).join(members, "text_key"))
    links = connected_components(confirmed_links(with_text.select("root", "set_key", "text"), tasks, size, percent))

    grouped = materialize(table.drop("bands").join(links.withColumnRenamed("node", "set_key"), "set_key", "left")
                          .withColumn("group_key", F.coalesce("root", "set_key")).drop("root", "set_key"))
    # Written out, so that the join below meets plain shuffles on both sides and can split a group of very many copies.
    heads = materialize(grouped.where("group_key IS NOT NULL").groupBy("group_key").agg(
        F.min("doc_id").alias("smallest"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return grouped.join(heads, "group_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("smallest", "doc_id"), F.lit(True)).alias("kept"), "group_key", *(extra or []))


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 85) -> DataFrame:
    """``docs`` with one row of each group of near copies: that of the smallest doc_id, or any of several such rows.

    Rows whose text has no words are copies of nothing and all stay.
    """
    groups = near_duplicates(docs, size, percent, extra=["text_key"]).where("kept").select(
        F.col("text_key").alias("_text_key"), F.col("doc_id").alias("_doc_id"), F.col("group_key").alias("_group")).distinct()
    one = groups.where("_group IS NULL").union(groups.where("_group IS NOT NULL").groupBy("_group").agg(
        F.min(F.struct("_doc_id", "_text_key")).alias("one")).select("one._text_key", "one._doc_id", "_group"))
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    found = keyed.join(one.withColumnRenamed("_text_key", "_key").select("_key", "_doc_id", "_group"),
                       (F.col("_text_key") == F.col("_key")) & F.col("doc_id").cast("long").eqNullSafe(F.col("_doc_id")))
    wordless = found.where("_group IS NULL").select(*docs.columns)
    return wordless.unionByName(found.where("_group IS NOT NULL").dropDuplicates(["_group"]).select(*docs.columns))
