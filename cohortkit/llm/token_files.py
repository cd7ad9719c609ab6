"""Token-id files: one concatenated id array per file, with document boundaries in Elias-Fano form.

File layout (little-endian): the ids as 16- or 32-bit integers, then the non-decreasing boundaries (ids before each
document, and the total), then the sorted document ids, both as Elias-Fano sequences, then a fixed-size footer. An
Elias-Fano sequence of n values below u keeps the low floor(log2(u/n)) bits of each value packed and the high parts
as a unary bit vector, about 2 + log2(u/n) bits a value; position i is read with a select on the bit vector. Readers keep
this form and a count for every ``SAMPLE`` bytes of the bit vector, and expand the boundaries of one run of documents at a time.
"""

from __future__ import annotations

import struct
import zlib
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.storage import create, fresh_name, open_input
from cohortkit.llm.text_blocks import arrow_map
from cohortkit.llm.word_tokens import loaded, slices, tokenizer_file

FOOTER = struct.Struct("<8sQQQQQ")  # magic, bytes an id, ids, documents, documents without an id, bytes of boundaries
MAGIC = b"EFTOKENS"
SAMPLE = 256


def footer(width: int, ids: int, docs: int, nulls: int, bound_bytes: int) -> bytes:
    return FOOTER.pack(MAGIC, width, ids, docs, nulls, bound_bytes)


class EliasFano:
    """A non-decreasing sequence of integers with constant-time access by position."""

    HEAD = struct.Struct("<QQqQ")  # values, low bits, least value, bytes of the high part

    def __init__(self, count: int, low_bits: int, base: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits, self.base, self.low, self.high = count, low_bits, base, low, high
        ones = [np.bitwise_count(high[at:at + SAMPLE]).sum(dtype=np.int64) for at in range(0, len(high), SAMPLE)]
        self.before = np.cumsum([0, *ones])  # set bits before each block of SAMPLE bytes of the high part

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        base = int(values[0]) if n else 0
        rest = values.astype(np.int64).view(np.uint64) - np.int64(base).view(np.uint64) if n else np.zeros(0, np.uint64)
        low_bits = max(0, (int(rest[-1]) // n).bit_length() - 1) if n else 0
        marks = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(marks[-1]) + 1 if n else 0, np.uint8)
        high[marks] = 1
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = ((rest[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
        return cls(n, low_bits, base, np.packbits(low.ravel()), np.packbits(high))

    def to_bytes(self) -> bytes:
        return self.HEAD.pack(self.count, self.low_bits, self.base, len(self.high)) + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, base, size = cls.HEAD.unpack_from(data)
        at = cls.HEAD.size
        return cls(count, low_bits, base, np.frombuffer(data, np.uint8, offset=at + size),
                   np.frombuffer(data, np.uint8, size, at))

    def select(self, i: int) -> int:
        """The position of set bit i in the high part."""
        block = int(np.searchsorted(self.before, i, "right")) - 1
        bits = np.unpackbits(self.high[block * SAMPLE:(block + 1) * SAMPLE])
        return 8 * block * SAMPLE + int(np.flatnonzero(bits)[i - self.before[block]])

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> int:
        return int(self.span(i, i + 1)[0])

    def span(self, start: int, stop: int) -> np.ndarray:
        """The values at positions ``start`` to ``stop`` - 1."""
        if start >= stop:
            return np.zeros(0, np.int64)
        first, last = self.select(start), self.select(stop - 1)
        marks = np.flatnonzero(np.unpackbits(self.high[first // 8:last // 8 + 1])) + first // 8 * 8
        marks = marks[np.searchsorted(marks, first):][:stop - start]
        out = (marks - np.arange(start, stop)).astype(np.int64) << self.low_bits
        at, end = start * self.low_bits, stop * self.low_bits
        bits = np.unpackbits(self.low[at // 8:(end + 7) // 8])[at % 8:at % 8 + end - at].reshape(stop - start, self.low_bits)
        for k in range(self.low_bits):
            out += bits[:, k].astype(np.int64) << k
        return out + self.base


def write_token_files(docs: DataFrame, folder: str, files: int | None = None, end_id: int = 1,
                      tokenizer_dir: str | None = None, tokenizer: str = "word_bpe_49k.json") -> list[dict]:
    """Encode every text once and write its ids, and ``end_id`` after each, in ascending order of doc_id.

    Returns one entry a file, in order: path, docs, ids, and first (ids in earlier files). Files hold ranges of
    doc_id with about equal numbers of documents; null ids come first, and rows with one id are ordered by their
    token ids. A null text counts as empty. An empty table gives no files.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    files = files or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = docs.select("doc_id").stat.approxQuantile("doc_id", [k / files for k in range(1, files)], 0.2 / files) if files > 1 else []
    cuts = np.array(sorted(set(cuts)), np.float64)
    shared = spark.sparkContext.broadcast(open(tokenizer_file(tokenizer_dir, tokenizer)).read())
    wide = loaded(shared.value).closes.size > 1 << 16
    kind, final = ("<u4" if wide else "<u2"), end_id

    def encode(batch):
        model = loaded(shared.value)
        keys = batch.column(0)
        places = np.searchsorted(cuts, keys.fill_null(0).to_numpy().astype(np.float64), "right")
        places[keys.is_null().to_numpy(zero_copy_only=False)] = 0
        for row, texts in slices(batch.column(1)):
            ids = [np.append(np.frombuffer(x, "<u4"), final).astype(kind).tobytes() for x in model.encode(texts)]
            yield pa.RecordBatch.from_arrays([keys.slice(row, len(texts)), pa.array(ids, pa.binary()),
                                              pa.array(places[row:row + len(texts)], pa.int32())],
                                             names=["doc_id", "ids", "place"])

    def write(batches):
        stream, lengths, keys, nulls, place = None, [], [], 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if stream is None:
                place = batch.column(2)[0].as_py()
                path = fresh_name(folder, f"tokens-{place:06d}", ".ids")
                stream = create(path)
            for ids in batch.column(1):
                stream.write(ids.as_buffer())
            lengths.append(np.array([len(x.as_buffer()) for x in batch.column(1)], np.int64) // np.dtype(kind).itemsize)
            nulls += batch.column(0).null_count
            keys.append(batch.column(0).drop_null().to_numpy())
        if stream is None:
            return
        ends = np.cumsum(np.concatenate(lengths))
        bounds = EliasFano.build(np.r_[0, ends]).to_bytes()
        stream.write(bounds)
        stream.write(EliasFano.build(np.concatenate(keys)).to_bytes())
        stream.write(footer(np.dtype(kind).itemsize, int(ends[-1]), len(ends), nulls, len(bounds)))
        stream.close()
        yield pa.RecordBatch.from_pylist([{"place": place, "path": path, "docs": len(ends), "ids": int(ends[-1])}])

    encoded = arrow_map(docs, encode, "doc_id long, ids binary, place int")
    ordered = encoded.repartitionById(len(cuts) + 1, F.col("place")).sortWithinPartitions("doc_id", "ids")
    written = ordered.mapInArrow(write, "place long, path string, docs long, ids long").collect()
    manifest, first = [], 0
    for r in sorted(written, key=lambda r: r["place"]):
        manifest.append({"path": r["path"], "docs": r["docs"], "ids": r["ids"], "first": first})
        first += r["ids"]
    return manifest


def read_file(path: str, group: int = 4 << 20):
    """(doc_ids, starts, ids) of runs of about ``group`` ids of a token file; a missing doc_id is None."""
    with open_input(path) as f:
        size = f.size()
        magic, width, total, count, nulls, bound_bytes = FOOTER.unpack(f.read_at(FOOTER.size, size - FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"not a token file: {path}")
        at = width * total
        starts = EliasFano.from_bytes(f.read_at(bound_bytes, at))
        keys = EliasFano.from_bytes(f.read_at(size - FOOTER.size - at - bound_bytes, at + bound_bytes))
        row, first = 0, 0
        while row < count:
            stop = max(row + 1, bisect_right(starts, first + group, lo=row) - 1)
            bounds = starts.span(row, stop + 1)
            data = f.read_at(int(width * (bounds[-1] - first)), width * first)
            missing = min(max(nulls - row, 0), stop - row)
            yield [None] * missing + keys.span(row + missing - nulls, stop - nulls).tolist(), bounds, np.frombuffer(data, f"<u{width}")
            row, first = stop, int(bounds[-1])


def read_token_files(spark: SparkSession, manifest: list[dict], with_ids: bool = True) -> DataFrame:
    """The documents of written files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of the ids
    as little-endian 32-bit integers) and, unless left out, the ids in that form."""
    def read(batch):
        for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for keys, starts, ids in read_file(path):
                data = memoryview(ids.astype("<u4").tobytes())
                cut = (4 * (starts - starts[0])).tolist()
                parts = [data[a:b] for a, b in zip(cut, cut[1:])]
                columns = {"doc_id": pa.array(keys, pa.int64()), "start": pa.array(starts[:-1] + first),
                           "n_tokens": pa.array(np.diff(starts)), "ids_crc32": pa.array([zlib.crc32(p) for p in parts])}
                if with_ids:
                    columns["ids"] = pa.array([bytes(p) for p in parts], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    files = spark.createDataFrame([(m["path"], m["first"]) for m in manifest], "path string, first long")
    return arrow_map(files.repartition(max(1, len(manifest))), read,
                     "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids)
