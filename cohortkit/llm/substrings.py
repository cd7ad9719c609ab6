"""Removal of long word sequences that occur more than once in a corpus, by full-text indexes over shards.

An index over random documents would have to be searched with every other document. Here a shard holds everything that
can match: each window of ``window`` words belongs to its anchor, the run of ANCHOR words in it with the least hash, so
equal windows share an anchor. Consecutive windows with one anchor form a segment. Segments whose anchor occurs once in
the corpus can't repeat and go no further. Of the others, each distinct segment is kept once with its count and sent to
the shard of its anchor, which indexes them and streams them past the index (see ``fm_index``).

A very frequent anchor (over HOT_ANCHOR segments) is dealt out by the first and last words of its windows, so that the
many different surroundings of a popular passage spread over all shards. Distinct texts are treated once: copies of a
text only mark it as repeated throughout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cohortkit.llm.fm_index import FMIndex, repeated_ranges
from cohortkit.llm.text_blocks import Block, arrow_map, blocks, mix, run_hashes
from cohortkit.plans.common import materialize
from cohortkit.session import scratch_path

ANCHOR = 6
WORD_BYTES = 5
HOT_ANCHOR = 10_000
SHARD_SEGMENTS = 25_000


def segments(block: Block, words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, first window, number of windows) of each segment; windows are named by their first word."""
    count = len(words) - window + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = run_hashes(words, ANCHOR)
    place, width, target = np.arange(len(least)), 1, window - ANCHOR + 1
    while width < target:
        step = min(width, target - width)
        right = least[step:] < least[:-step]
        place = np.where(right, place[step:], place[:-step])
        least = np.where(right, least[step:], least[:-step])
        width += step
    owners = block.owners()
    inside = owners[window - 1:] == owners[:count]
    starts = np.flatnonzero(inside & np.r_[True, (place[1:] != place[:-1]) | ~inside[:-1] | (owners[1:count] != owners[:count - 1])])
    stops = np.flatnonzero(inside & np.r_[(place[1:] != place[:-1]) | ~inside[1:] | (owners[1:count] != owners[:count - 1]), True]) + 1
    return least[starts], starts, stops - starts


def anchor_table(docs: DataFrame, window: int) -> DataFrame:
    """(text_key, anchors) of every row, one entry a segment."""

    def run(batch):
        for block in blocks(batch.column(1)):
            anchors, starts, _ = segments(block, block.hashes(), window)
            cuts = np.searchsorted(starts, block.bounds).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(anchors.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), lists], names=["text_key", "anchors"])

    return arrow_map(docs.select("text_key", "text"), run, "text_key long, anchors array<long>")


def candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """(text_key, start, shard_key, words) of the segments of each text whose anchors are in its ``anchors``.

    Anchors in ``hot`` give a segment for every window.
    """

    def run(batch):
        anchors_of, hot_of = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        for block in blocks(batch.column(1)):
            words = block.hashes()
            anchors, starts, counts = segments(block, words, window)
            rows = np.searchsorted(block.bounds, starts, "right") - 1
            edges = np.searchsorted(rows, np.arange(block.rows + 1))
            repeated, hot = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
            for i in range(block.rows):
                own = slice(edges[i], edges[i + 1])
                repeated[own] = np.isin(anchors[own], np.array(anchors_of[block.first + i], np.int64).view(np.uint64))
                if hot_of[block.first + i]:
                    hot[own] = np.isin(anchors[own], np.array(hot_of[block.first + i], np.int64).view(np.uint64))
            single = repeated & hot
            each = np.repeat(starts[single], counts[single])
            each += np.arange(len(each)) - np.repeat(np.cumsum(counts[single]) - counts[single], counts[single])
            keys = mix(np.repeat(anchors[single], counts[single]) + mix(words[each]) + words[each + window - 1])
            plain = repeated & ~hot
            keys = np.r_[anchors[plain], keys]
            first = np.r_[starts[plain], each]
            length = np.r_[counts[plain], np.ones(len(each), np.int64)] + window - 1
            rows = np.searchsorted(block.bounds, first, "right") - 1
            data = words.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES].tobytes()
            pieces = [data[a:b] for a, b in zip((WORD_BYTES * first).tolist(), (WORD_BYTES * (first + length)).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows + block.first)), pa.array((first - block.bounds[rows]).astype(np.int32)),
                 pa.array(keys.view(np.int64)), pa.array(pieces, pa.binary())], names=["text_key", "start", "shard_key", "words"])

    return arrow_map(texts.select("text_key", "text", "anchors", "hot"), run,
                     "text_key long, start int, shard_key long, words binary")


def search_shard(shard_keys: np.ndarray, words: list[bytes], copies: np.ndarray, window: int) -> list[list[int]]:
    """Repeated ranges of words (begin, end, begin, end, ...) of each distinct segment of a shard."""
    lengths = np.array([len(w) for w in words]) // WORD_BYTES
    raw = np.zeros((int(lengths.sum()), 8), np.uint8)
    raw[:, :WORD_BYTES] = np.frombuffer(b"".join(words), np.uint8).reshape(-1, WORD_BYTES)
    _, codes = np.unique(raw.view(np.uint64).ravel(), return_inverse=True)
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    text = np.zeros(int(ends[-1]) + 1, np.int64)  # code 0 closes each segment
    text[np.arange(len(codes)) + np.repeat(np.arange(len(words)), lengths)] = codes + 1
    out = [[0, n] if c > 1 else [] for n, c in zip(lengths.tolist(), copies.tolist())]
    single = np.flatnonzero(copies == 1)
    who, begin, end = repeated_ranges(FMIndex(text, 2 * window - ANCHOR), text, starts[single], ends[single], window)
    for i, a, b in zip(single[who].tolist(), begin.tolist(), end.tolist()):
        out[i] += [a, b]
    return out


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """(text_key, copies, spans) of texts (text_key, text) with repeated windows; spans hold start and ranges."""
    per_text = materialize(anchor_table(docs, window).groupBy("text_key").agg(
        F.first("anchors").alias("anchors"), F.count(F.lit(1)).alias("copies")))
    each = per_text.select("text_key", F.explode("anchors").alias("anchor"))
    frequent = each.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    wanted = materialize(each.join(frequent, "anchor").groupBy("text_key").agg(
        F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("n") > HOT_ANCHOR, F.col("anchor"))).alias("hot")))
    total = wanted.agg(F.sum(F.size("anchors"))).collect()[0][0] or 0
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARD_SEGMENTS))

    texts = docs.join(wanted, "text_key").dropDuplicates(["text_key"])
    found = candidate_segments(texts, window).withColumn("segment", F.xxhash64("words"))
    # Neighbouring segments of a text overlap, so a compressed table is a third of a checkpoint's size.
    path = scratch_path(docs.sparkSession, "segments")
    found.write.option("compression", "zstd").parquet(path)
    found = docs.sparkSession.read.parquet(path)
    distinct = found.groupBy("shard_key", "segment").agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("n"))

    def search(table: pa.Table) -> pa.Table:
        ranges = search_shard(table.column("shard_key").to_numpy(), table.column("words").to_pylist(),
                              table.column("n").to_numpy(), window)
        out = pa.table({"shard_key": table.column("shard_key"), "segment": table.column("segment"),
                        "ranges": pa.array(ranges, pa.list_(pa.int32()))})
        return out.filter(pa.array([bool(r) for r in ranges]))

    repeated = distinct.withColumn("shard", F.pmod(F.xxhash64("shard_key"), F.lit(shards))).groupBy("shard").applyInArrow(
        search, "shard_key long, segment long, ranges array<int>")
    spans = found.select("text_key", "start", "shard_key", "segment").join(repeated, ["shard_key", "segment"]).groupBy(
        "text_key").agg(F.collect_list(F.struct("start", "ranges")).alias("spans"))
    return per_text.where("copies > 1").select("text_key", "copies").join(spans, "text_key", "full")


def remove_repeats(docs: DataFrame, window: int = 35, words_only: bool = False) -> DataFrame:
    """``docs`` without every word that lies in a window of ``window`` words found elsewhere in the corpus.

    Occurrences within one document count too, the first occurrence is removed like the others, and all windows are
    judged on the input. Adds n_words and n_removed (columns of these names are replaced); ``text`` keeps its white
    space, or is the kept words joined by one space with ``words_only``. Null texts have no words and become empty with
    ``words_only``. Repeated rows repeat each other. n_chars, if there, is renewed.
    """
    docs = docs.drop("n_words", "n_removed")
    columns, at = docs.columns, docs.columns.index("text")
    numbered = [f"c{i}" for i in range(len(columns))]  # so that no name of the input meets one of those below
    keyed = docs.toDF(*numbered).withColumn("text_key", F.xxhash64(numbered[at]))
    spans = repeated_spans(keyed.select("text_key", F.col(numbered[at]).cast("string").alias("text")), window)
    joined = keyed.join(spans, "text_key", "left").select(*numbered, "copies", "spans")

    def run(batch):
        copies, spans = batch.column(len(columns)).to_pylist(), batch.column(len(columns) + 1).to_pylist()
        for block in blocks(batch.column(at)):
            texts, removed = [], []
            for i in range(block.rows):
                row, a, b = block.first + i, int(block.bounds[i]), int(block.bounds[i + 1])
                gone = np.full(b - a, bool(copies[row]) and b - a >= window)
                for span in spans[row] or []:
                    for low, high in zip(span["ranges"][::2], span["ranges"][1::2]):
                        gone[span["start"] + low:span["start"] + high] = True
                removed.append(int(gone.sum()))
                texts.append(kept_text(block, i, gone, words_only))
            part = batch.slice(block.first, block.rows)
            arrays = list(part.columns[:len(columns)])
            arrays[at] = pa.array(texts, pa.string()) if words_only else pa.array(texts, pa.string(), mask=arrays[at].is_null().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(np.diff(block.bounds)), pa.array(removed, pa.int64())],
                                             names=[*columns, "n_words", "n_removed"])

    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    out = arrow_map(joined, run, schema)
    return out.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType)) if "n_chars" in columns else out


def kept_text(block: Block, i: int, gone: np.ndarray, words_only: bool) -> str:
    """Text i of a block without the words marked ``gone`` (and the white space after each)."""
    data = block.data[block.offsets[i]:block.offsets[i + 1]]
    a, b = block.bounds[i], block.bounds[i + 1]
    starts, ends = block.starts[a:b] - block.offsets[i], block.ends[a:b] - block.offsets[i]
    if words_only:
        raw = data.tobytes()
        return b" ".join(raw[s:e] for s, e in zip(starts[~gone].tolist(), ends[~gone].tolist())).decode()
    if not gone.any():
        return data.tobytes().decode()
    keep = np.r_[np.ones(starts[0], bool), np.repeat(~gone, np.diff(np.r_[starts, len(data)]))]
    return data[keep].tobytes().decode()
