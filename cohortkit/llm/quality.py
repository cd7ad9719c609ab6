"""Quality rules for documents: length and repetition, and lines that many documents of a host share.

A line is boilerplate if more than ``max_documents`` different documents of its host contain it. Lines are compared by
a hash of their words with case and digits folded. Copies of one document, edited ones included, don't make its lines
boilerplate: a document only counts if it has a line of its own. That is one which few documents of the host hold and
which shares no run of three words with the widely held lines, as an edited copy's lines do. Documents with the same own
line count once. Boilerplate lines are removed, and a document of which they were most is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.text_blocks import Block, arrow_map, blocks, mix, run_hashes, scan, text_column
from cohortkit.plans.common import materialize

SYMBOLS = b"#*$%&|<>"
LINE_RUNS = 6  # kept for each line: the least hashes of its three-word runs
OWN_LINES = 3  # looked at for each document: its longest lines that few others hold
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive bounds."""
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][bounds])


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(equal to an earlier key, occurs twice or more), for each key."""
    if not len(keys):
        return np.zeros(0, bool), np.zeros(0, bool)
    order = np.argsort(keys, kind="stable")
    same = np.r_[False, keys[order[1:]] == keys[order[:-1]]]
    later, any_other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order] = same
    any_other[order] = same | np.r_[same[1:], False]
    return later, any_other


def least_runs(words: np.ndarray, line_of: np.ndarray, lines: int) -> np.ndarray:
    """For each line, the LINE_RUNS least 32-bit hashes of its three-word runs (lines x LINE_RUNS); 0 fills up."""
    out = np.zeros((lines, LINE_RUNS), np.uint32)
    if len(words) > 2:
        inside = np.flatnonzero(line_of[2:] == line_of[:-2])
        keys = np.sort((line_of[inside].astype(np.uint64) << np.uint64(32)) | (run_hashes(words, 3)[inside] >> np.uint64(32)))
        keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
        owner = (keys >> np.uint64(32)).astype(np.int64)
        place = np.arange(len(keys)) - np.searchsorted(owner, owner)
        kept = place < LINE_RUNS
        out[owner[kept], place[kept]] = keys[kept].astype(np.uint32)
    return out


def measure(block: Block) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """Base measures of each text of a block; hashes, word counts and runs of its lines that hold a word."""
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True
    owners, words = block.owners(), block.hashes()
    lengths = block.ends - block.starts
    letters = np.r_[0, np.cumsum((block.data & 0xC0) != 0x80, dtype=np.int64)]
    chars = np.bincount(owners, letters[block.ends] - letters[block.starts], block.rows).astype(np.int64)

    covered = np.zeros(len(words), bool)
    if len(words) > 2:
        inside = np.flatnonzero(owners[2:] == owners[:-2])
        _, again = _repeated(mix(run_hashes(words, 3)[inside] + owners[inside].astype(np.uint64)))
        for k in range(3):
            covered[inside[again] + k] = True

    lines = scan(0, block.data, block.offsets, newline=True)
    line_of = np.searchsorted(lines.starts, block.starts, "right") - 1
    n_words = np.bincount(line_of, minlength=len(lines.starts))
    full = np.flatnonzero(n_words)
    line_owner = lines.owners()[full]
    duplicate, _ = _repeated(mix(lines.hashes()[full] + line_owner.astype(np.uint64)))
    folded = block.hashes("loose")
    place = (np.arange(len(words)) - np.searchsorted(line_of, line_of)).astype(np.uint64) if len(words) else lengths
    loose = np.add.reduceat(mix(folded + place), np.searchsorted(line_of, full)) if len(full) else np.zeros(0, np.uint64)

    bounds = np.searchsorted(line_owner, np.arange(block.rows + 1))
    base = [np.diff(block.bounds), chars, _per_text(is_symbol[block.data], block.offsets),
            _per_text(duplicate, bounds), _per_text(covered, block.bounds)]
    cut = lambda values: [values[a:b] for a, b in zip(bounds, bounds[1:])]
    return base, cut(loose.view(np.int64)), cut(n_words[full].astype(np.int32)), cut(least_runs(folded, line_of, len(lines.starts))[full])


def profile(docs: DataFrame) -> DataFrame:
    """Measures and lines of every row: doc_id, row_key (equal for equal rows only), host_key, the base measures, and
    lines (distinct hashes) with their words and runs."""

    def run(batch):
        for block in blocks(batch.column(3)):
            base, lines, words, runs = measure(block)
            columns = [c.slice(block.first, block.rows) for c in batch.columns[:3]] + [pa.array(x.astype(np.int64)) for x in base]
            distinct = [np.unique(x, return_index=True, return_inverse=True) for x in lines]
            counts = [np.bincount(i, w, len(u)).astype(np.int64) for (u, _, i), w in zip(distinct, words)]
            columns += [pa.array([u for u, _, _ in distinct], pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64())),
                        pa.array([r[first].tobytes() for (_, first, _), r in zip(distinct, runs)], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row_key", "host_key", *MEASURES, "lines", "line_words", "line_runs"])

    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "source", "text").alias("row_key"),
                        F.xxhash64("source").alias("host_key"), F.col("text").cast("string"))
    return arrow_map(keyed, run, "doc_id long, row_key long, host_key long, " + ", ".join(f"{m} long" for m in MEASURES)
                     + ", lines array<long>, line_words array<long>, line_runs binary")


def own_lines(holders: DataFrame) -> DataFrame:
    """(row_key, own_line) of the documents with lines of their own; the least of these stands for the document.

    ``holders`` are rows of a profile with ``common``, the widely held lines among theirs.
    """
    def run(batch):
        shared, rows = set(), []
        for key, host, lines, words, runs, common in zip(*(batch.column(c).to_pylist() for c in range(6))):
            lines, runs = np.array(lines, np.int64), np.frombuffer(runs, np.uint32).reshape(-1, LINE_RUNS)
            wide = np.isin(lines, common)
            shared.update((host, r) for r in runs[wide].ravel().tolist() if r)
            few = np.flatnonzero(~wide)
            longest = few[np.argsort(-np.array(words)[few], kind="stable")[:OWN_LINES]]
            rows += [(key, host, line, r) for line, own in zip(lines[longest].tolist(), runs[longest].tolist()) for r in own if r or own[0] == 0]
        rows += [(None, host, None, r) for host, r in shared]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 4,
                                         names=["row_key", "host_key", "line", "run"])

    runs = materialize(arrow_map(holders, run, "row_key long, host_key long, line long, run long"))
    shared = runs.where("row_key IS NULL").select("host_key", "run").distinct().withColumn("shared", F.lit(1))
    return (runs.where("row_key IS NOT NULL").join(shared, ["host_key", "run"], "left").groupBy("row_key", "line")
            .agg(F.max("shared").alias("shared")).where("shared IS NULL").groupBy("row_key").agg(F.min("line").alias("own_line")))


def boilerplate(profiles: DataFrame, max_documents: int) -> DataFrame:
    """(row_key, removed_words, removed_lines) of rows that hold lines shared too widely within their host."""
    rows = profiles.dropDuplicates(["row_key"])
    lines = rows.select("row_key", "host_key", F.explode(F.arrays_zip("lines", "line_words")).alias("line")).select(
        "row_key", F.xxhash64("host_key", "line.lines").alias("line_key"), F.col("line.lines").alias("line"),
        F.col("line.line_words").alias("words"))
    repeated = lines.groupBy("line_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_documents).select("line_key")
    held = materialize(lines.join(repeated, "line_key"))
    holders = held.groupBy("row_key").agg(F.collect_list("line").alias("common")).join(
        rows.select("row_key", "host_key", "lines", "line_words", "line_runs"), "row_key")
    own = own_lines(holders.select("row_key", "host_key", "lines", "line_words", "line_runs", "common"))
    frequent = (held.join(own, "row_key").select("line_key", "own_line").distinct().groupBy("line_key")
                .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_documents).select("line_key"))
    return held.join(frequent, "line_key").groupBy("row_key").agg(
        F.sum("words").alias("removed_words"), F.collect_list("line").alias("removed_lines"))


def judge(docs: DataFrame, max_documents: int = 50, max_removed: float = 0.7, min_words: int = 50,
          max_repeat: float = 0.5) -> DataFrame:
    """A verdict for every row of ``docs`` (doc_id, text, source).

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat`` of them in repeated three-word runs.
    ``kept``: not failed, and at most ``max_removed`` of the words in boilerplate lines. Null and empty texts have no
    words and fail. Documents without a source count as one host. Equal rows get equal verdicts.
    """
    profiles = materialize(profile(docs))
    found = profiles.join(boilerplate(profiles, max_documents), "row_key", "left")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat * F.col("n_words"))
    depleted = F.coalesce(F.col("removed_words"), F.lit(0)) > max_removed * F.col("n_words")
    return found.select("doc_id", "row_key", *MEASURES, failed.alias("base_failed"), (~failed & ~depleted).alias("kept"),
                        "removed_lines")


def clean(docs: DataFrame, **rules) -> DataFrame:
    """The rows of ``docs`` that pass, without their boilerplate lines; columns as before, n_chars (if any) renewed.

    Null and empty texts have no words and are rejected; of repeated rows all pass or none; columns of any name are kept; an
    empty table stays empty.
    """
    columns = docs.columns
    verdicts = judge(docs, **rules).where("kept").dropDuplicates(["row_key"]).select(
        F.col("row_key").alias("_row_key"), F.col("removed_lines").alias("_removed"))
    joined = docs.withColumn("_row_key", F.xxhash64("doc_id", "source", "text")).join(verdicts, "_row_key")
    schema = joined.drop("_row_key", "_removed").schema
    at = columns.index("text")

    def run(batch):
        batch = batch.select([*columns, "_removed"])
        texts = []
        for text, removed in zip(batch.column(at).to_pylist(), batch.column(len(columns)).to_pylist()):
            texts.append(drop_lines(text, removed) if removed else text)
        arrays = list(batch.columns[:len(columns)])
        arrays[at] = pa.array(texts, pa.string())
        yield pa.RecordBatch.from_arrays(arrays, names=columns)

    out = arrow_map(joined.drop("_row_key"), run, schema)
    return out.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType)) if "n_chars" in columns else out


def drop_lines(text: str, removed: list[int]) -> str:
    """``text`` without the lines whose folded hash is in ``removed``."""
    lines = text.split("\n")
    full = [i for i, line in enumerate(lines) if line.strip(" \t\n\v\f\r")]
    data, offsets = text_column(pa.array([text]))
    _, hashes, _, _ = measure(scan(0, data[offsets[0]:offsets[1]], offsets - offsets[0]))
    gone = {i for i, h in zip(full, hashes[0].tolist()) if h in set(removed)}
    return "\n".join(line for i, line in enumerate(lines) if i not in gone)
