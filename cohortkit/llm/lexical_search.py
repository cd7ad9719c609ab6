"""Ranked search for the terms of given passages in all documents, with bit-sliced signatures that leave most texts unread.

Documents of about equal length share a signature block: a matrix of bits with a column for each document. A term sets
HASHES bits of its document's column, and does so again, by other hashes, if it occurs twice, four and eight times. Where
all of a term's rows have a bit, the document may hold the term so often; never are there fewer bits than occurrences. Sums
of the rows, weighted by what a term can add to a score, are therefore upper bounds for a whole block at once.

The documents with the highest bounds are scored exactly. Then every document whose bound reaches the tenth of these
scores is scored exactly too; all others are provably not among the first ten.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.text_blocks import ODD, arrow_map, blocks, mix
from cohortkit.plans.common import materialize
from cohortkit.session import ship_package

TIMES = (1, 2, 4, 8)
HASHES, BITS_PER_ENTRY = 8, 16
BLOCK_DOCS, BLOCK_BITS = 256, 1 << 25
BUFFER_ENTRIES = 4_000_000
ITEM_CELLS = 4_000_000
BROADCAST_KEYS = 1_000_000

# Bytes outside letters, digits and characters beyond ASCII separate terms; only A-Z are folded.
FOLD = np.full(256, 32, np.uint8)
FOLD[128:] = np.arange(128, 256)
for low, high, to in ((48, 58, 48), (97, 123, 97), (65, 91, 97)):
    FOLD[low:high] = np.arange(to, to + high - low)


def term_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, its distinct terms as sorted hashes, and how often each occurs."""
    for block in blocks(texts, fold=FOLD):
        hashes = block.hashes()
        for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
            yield np.unique(hashes[a:b], return_counts=True)


def entry_rows(entries: np.ndarray, rows: int) -> np.ndarray:
    """The HASHES signature rows of each entry (entries x HASHES)."""
    steps = np.arange(1, HASHES + 1, dtype=np.uint64) * ODD
    return ((mix(entries[:, None] + steps) >> np.uint64(32)) * np.uint64(rows) >> np.uint64(32)).astype(np.int64)


def entries_of(terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash for each term and each of TIMES that it reaches."""
    return np.concatenate([mix(terms[counts >= times] + np.uint64(times)) for times in TIMES])


def norms(lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """The length norm of documents, 100 for one of average length."""
    return np.array([25 + 75 * n * documents // terms for n in lengths.tolist()], np.int64)


def gain(counts, norm):
    """What one unit of a term's weight adds to the score of a document that holds the term ``counts`` times."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * norm)


@dataclass
class Items:
    """Some of the passages: their ids, and the weights of all their terms (terms x items)."""

    ids: list
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(cls, rows: list) -> Items:
        terms = np.unique(np.concatenate([np.array(r["terms"], np.int64) for r in rows]).view(np.uint64))
        weights = np.zeros((len(terms), len(rows)), np.int64)
        for k, row in enumerate(rows):
            weights[np.searchsorted(terms, np.array(row["terms"], np.int64).view(np.uint64)), k] = row["counts"]
        return cls([r["item_id"] for r in rows], terms, weights)


class Best:
    """The ``size`` highest values of each item, equal ones by ascending key."""

    def __init__(self, items: int, size: int):
        self.size = size
        self.values, self.keys = np.zeros((items, 0), np.int64), np.zeros((items, 0), np.int64)

    def add(self, values: np.ndarray, keys: np.ndarray) -> None:
        """``values`` (items x documents) of the documents ``keys``; only values above 0 count."""
        least = self.values[:, -1:] if self.values.shape[1] == self.size else np.zeros((len(values), 1), np.int64)
        some = (values >= np.maximum(least, 1)).any(axis=0)
        values = np.concatenate([self.values, values[:, some]], axis=1)
        keys = np.concatenate([self.keys, np.broadcast_to(keys[some], (len(values), int(some.sum())))], axis=1)
        order = np.lexsort((keys, -values), axis=1)[:, :self.size]
        self.values, self.keys = np.take_along_axis(values, order, 1), np.take_along_axis(keys, order, 1)

    def batches(self, names: list[str]) -> Iterator[pa.RecordBatch]:
        item, place = np.nonzero(self.values > 0)
        if len(item):
            yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(self.keys[item, place]), pa.array(self.values[item, place])],
                                             names=names)


def signatures(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Signature blocks of ``docs`` (key, text), and for each of ``terms`` how many documents of a task hold it.

    Block rows: keys, lengths (terms of each document), bit rows and bits; one row a task has ``held`` instead.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    schema = pa.schema([("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("documents", pa.int64()),
                        ("terms", pa.int64()), ("rows", pa.int64()), ("bits", pa.binary()), ("held", pa.list_(pa.int64()))])

    def write(found: list[tuple]) -> Iterator[pa.RecordBatch]:
        found.sort(key=lambda x: len(x[2]))
        low = 0
        while low < len(found):
            stop = min(len(found), low + BLOCK_DOCS)
            while (rows := BITS_PER_ENTRY * len(found[stop - 1][2])) * (stop - low) > BLOCK_BITS and stop > low + 1:
                stop = (low + stop) // 2
            part = found[low:stop]
            bits = np.zeros((rows, -(-len(part) // 8) * 8), np.uint8)
            for column, (_, _, entries) in enumerate(part):
                bits[entry_rows(entries, rows), column] = 1
            lengths = [n for _, n, _ in part]
            yield pa.RecordBatch.from_pylist([{
                "keys": [k for k, _, _ in part], "lengths": lengths, "documents": len(part), "terms": sum(lengths),
                "rows": rows, "bits": np.packbits(bits, axis=1).tobytes()}], schema)
            low = stop

    def run(batches):
        wanted, found, size = shared.value, [], 0
        held = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for key, (terms, counts) in zip(batch.column(0).to_pylist(), term_counts(batch.column(1))):
                if not len(terms):
                    continue
                place = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
                held[place[wanted[place] == terms]] += 1
                found.append((key, int(counts.sum()), entries_of(terms, counts)))
                size += len(found[-1][2])
                if size > BUFFER_ENTRIES:
                    yield from write(found)
                    found, size = [], 0
        yield from write(found)
        yield pa.RecordBatch.from_pylist([{"held": held.tolist(), "documents": 0, "terms": 0}], schema)

    return docs.mapInArrow(run, "keys array<long>, lengths array<long>, documents long, terms long, rows long, bits binary, "
                                "held array<long>")


def upper_bounds(items: Items, rows: int, bits: bytes, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """For each item and each document of a signature block, a value that its score can't exceed."""
    table = np.frombuffer(bits, np.uint8).reshape(rows, -1)
    norm = norms(lengths, documents, terms)
    exact = np.float32 if items.weights.sum(axis=0).max(initial=0) < 1 << 24 else np.float64
    place, before = np.arange(len(items.terms)), np.full((len(items.terms), table.shape[1]), 255, np.uint8)
    out, last = np.zeros((items.weights.shape[1], len(lengths))), np.zeros(len(lengths), np.int64)
    for times in TIMES:
        own = entry_rows(mix(items.terms[place] + np.uint64(times)), rows)
        before = before & np.bitwise_and.reduce(table[own], axis=1)
        some = before.any(axis=1)
        place, before = place[some], before[some]
        present = np.unpackbits(before, axis=1, count=len(lengths)).astype(exact)
        most = gain(2 * times - 1, norm) if times < TIMES[-1] else np.full(len(lengths), 1_000_000)
        out += (items.weights[place].T.astype(exact) @ present) * (most - last).astype(float)
        last = most
    return out.astype(np.int64)


def exact_scores(docs: DataFrame, shared, documents: int, terms: int, size: int) -> DataFrame:
    """(item, doc_id, score): each item's ``size`` best rows of ``docs`` (doc_id, text)."""
    def run(batches):
        items = shared.value
        best = Best(len(items.ids), size)
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for low in range(0, batch.num_rows, 512):
                part = batch.column(1).slice(low, 512)
                scores = np.zeros((len(items.ids), len(part)), np.int64)
                for column, (found, counts) in enumerate(term_counts(part)):
                    place = np.minimum(np.searchsorted(items.terms, found), len(items.terms) - 1)
                    known = items.terms[place] == found
                    if known.any():
                        each = gain(counts[known].astype(np.int64), norms(counts.sum(keepdims=True), documents, terms))
                        scores[:, column] = each @ items.weights[place[known]]
                best.add(scores, keys[low:low + 512])
        yield from best.batches(["item", "doc_id", "score"])

    part = docs.mapInArrow(run, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return part.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def with_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is in ``keys``, which are broadcast if they are few."""
    return docs.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, "key", "left_semi")


def search_some(docs: DataFrame, items: Items, size: int) -> DataFrame:
    """The results of as many items as fit into one broadcast."""
    spark = docs.sparkSession
    blocks_ = materialize(signatures(docs.select("key", "text"), items.terms))
    documents, terms = blocks_.agg(F.sum("documents"), F.sum("terms")).collect()[0]
    if not terms:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    held = blocks_.where("held IS NOT NULL").select(F.posexplode("held")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
    for row in held:
        items.weights[row["pos"]] *= math.floor(1000 * math.log((2 * documents + 2) / (2 * row["n"] + 1)))
    shared = spark.sparkContext.broadcast(items)
    index = blocks_.where("bits IS NOT NULL").select("keys", "lengths", "rows", "bits")

    def bounds(batch):
        for keys, lengths, rows, bits in zip(*(batch.column(c) for c in range(4))):
            lengths = np.array(lengths.as_py(), np.int64)
            yield np.array(keys.as_py(), np.int64), upper_bounds(shared.value, rows.as_py(), bits.as_buffer(), lengths, documents, terms)

    def highest(batches):
        best = Best(len(shared.value.ids), size)
        for batch in batches:
            for keys, values in bounds(batch):
                best.add(values, keys)
        yield from best.batches(["item", "key", "bound"])

    order = Window.partitionBy("item").orderBy(F.desc("bound"), "key")
    likely = materialize(index.mapInArrow(highest, "item long, key long, bound long").withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= size).select("key").distinct())
    scored = exact_scores(with_keys(docs, likely).select("doc_id", "text"), shared, documents, terms, size)
    least = np.ones(len(items.ids), np.int64)
    for row in scored.where(F.col("rank") == size).collect():
        least[row["item"]] = row["score"]

    def possible(batch):
        for keys, values in bounds(batch):
            yield pa.RecordBatch.from_arrays([pa.array(keys[(values >= least[:, None]).any(axis=0)])], names=["key"])

    left = materialize(arrow_map(index, possible, "key long").distinct())
    found = exact_scores(with_keys(docs, left).select("doc_id", "text"), shared, documents, terms, size)
    ids = spark.createDataFrame(list(enumerate(items.ids)), "item long, item_id long")
    return found.join(F.broadcast(ids), "item").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


NO_ID = (1 << 63) - 1


def search(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` documents that match each item's terms best: item_id, rank (from 1), doc_id and score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. Each occurrence of a term in the
    item (item_id, text) adds the term's rarity among ``docs`` (doc_id, text), scaled by how often a document holds it for
    its length. Equal scores go by ascending doc_id, null last. Every row counts as a document and as an item of its own,
    repeated ones too. Null and empty texts have no terms: they are never found, and find nothing. A document without a
    common term isn't listed. Other columns are ignored.
    """
    def parse(batch):
        for low in range(0, batch.num_rows, 512):
            part = batch.slice(low, 512)
            found = list(term_counts(part.column(1)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([t.view(np.int64) for t, _ in found], pa.list_(pa.int64())),
                 pa.array([c for _, c in found], pa.list_(pa.int64()))], names=["item_id", "terms", "counts"])

    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        F.col("text").cast("string"))
    parsed = arrow_map(items.select(F.col("item_id").cast("long"), F.col("text").cast("string")), parse,
                       "item_id long, terms array<long>, counts array<long>").where("size(terms) > 0")
    results, rows, cells = [], [], 0
    for row in parsed.toLocalIterator():
        if rows and (len(rows) + 1) * (cells + len(row["terms"])) > ITEM_CELLS:
            results.append(search_some(keyed, Items.build(rows), size))
            rows, cells = [], 0
        rows.append(row)
        cells += len(row["terms"])
    if rows:
        results.append(search_some(keyed, Items.build(rows), size))
    out = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in results:
        out = out.union(part)
    return out
