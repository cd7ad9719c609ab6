"""Token ids of texts whose words can be encoded one at a time, by a shuffled dictionary of the corpus' distinct words.

Documents travel in compressed chunks. Every chunk lists its distinct words by hash bucket, one task per bucket encodes
each distinct word of the corpus once, the ids go back to the chunks in the order in which they asked, and each chunk
puts them in place by position. A frequent word therefore costs one entry a chunk, however often it occurs, and no task
sees all words.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.text_blocks import arrow_map
from cohortkit.llm.word_tokens import slices
from cohortkit.session import ship_package

CHUNK_BYTES = 6 << 20
BUCKET_TEXT_BYTES = 256 << 20


def word_shares(texts: pa.Array, split: Callable[[str], list[str]], buckets: int) -> list[list[str]]:
    """The distinct words of texts by hash bucket, each bucket's in order of first appearance."""
    words: dict[str, None] = {}
    for _, some in slices(texts):
        words.update(dict.fromkeys(chain.from_iterable(split(t) for t in some if t)))
    shares: list[list[str]] = [[] for _ in range(buckets)]
    for word in words:
        shares[zlib.crc32(word.encode()) % buckets].append(word)
    return shares


def _packed(**columns: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_pydict(columns)
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def encode_by_words(docs: DataFrame, split: Callable[[str], list[str]], encoder: Callable[[], Callable[[list[str]], list[bytes]]],
                    buckets: int | None = None) -> DataFrame:
    """(doc_id, ids) of every row of ``docs`` (doc_id, text): the packed ids of its words, one after another.

    ``split`` gives a non-empty text's words in order, and ``encoder()`` a function from distinct words to their packed
    ids; both run in tasks. A null or empty text has no ids; repeated rows and repeated doc_ids each keep their own row;
    an empty table gives an empty result. ``buckets`` is the number of word buckets; by default it grows with the texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if buckets is None:
        size = docs.agg(F.sum(F.octet_length("text").cast("long"))).collect()[0][0] or 0
        buckets = max(parts, -(-size // BUCKET_TEXT_BYTES))

    def pack(batches):
        task, count, keys, texts, size = TaskContext.get().partitionId() << 32, 0, [], [], 0

        def chunk():
            payload = _packed(doc_id=pa.array(keys, pa.int64()), text=pa.array(texts, pa.large_string()))
            return pa.RecordBatch.from_pydict({"chunk": pa.array([task + count]), "payload": pa.array([payload], pa.binary())})

        for batch in batches:
            own = batch.column(0).to_pylist()
            for row, some in slices(batch.column(1), 2 << 20):
                keys += own[row:row + len(some)]
                texts += some
                size += sum(map(len, filter(None, some)))
                if size > CHUNK_BYTES:
                    yield chunk()
                    count, keys, texts, size = count + 1, [], [], 0
        if keys:
            yield chunk()

    def list_words(batch):
        for chunk, payload in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for bucket, share in enumerate(word_shares(_unpacked(payload).column("text"), split, buckets)):
                if share:
                    yield pa.RecordBatch.from_pydict({
                        "bucket": pa.array([bucket], pa.int32()), "chunk": pa.array([chunk]),
                        "words": pa.array([_packed(word=pa.array(share))], pa.binary())})

    def encode_bucket(_: tuple[pa.Scalar, ...], asked: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known = encoder(), {}
        for batch in asked:
            for bucket, chunk, words in zip(*(batch.column(c).to_pylist() for c in ("bucket", "chunk", "words"))):
                share = _unpacked(words).column(0).to_pylist()
                new = list(set(share).difference(known))
                known.update(zip(new, encode(new), strict=True))
                answer = _packed(ids=pa.array([known[w] for w in share], pa.binary()))
                yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk]), "bucket": pa.array([bucket], pa.int32()),
                                                  "answer": pa.array([answer], pa.binary())})

    def assemble(_, chunks: pa.Table, answers: pa.Table) -> pa.Table:
        part = _unpacked(chunks.column("payload")[0].as_py())
        shares, ids = word_shares(part.column(1), split, buckets), {}
        for bucket, answer in zip(answers.column("bucket").to_pylist(), answers.column("answer")):
            ids.update(zip(shares[bucket], _unpacked(answer.as_py()).column(0).to_pylist(), strict=True))
            shares[bucket] = []
        out = []
        for _, some in slices(part.column(1)):
            out += [b"".join(map(ids.__getitem__, split(t))) if t else b"" for t in some]
        return pa.table({"doc_id": part.column(0), "ids": pa.array(out, pa.binary())})

    chunks = docs.mapInArrow(pack, "chunk long, payload binary").repartition(parts, "chunk")
    asked = arrow_map(chunks, list_words, "bucket int, chunk long, words binary")
    answers = asked.groupBy("bucket").applyInArrow(encode_bucket, "chunk long, bucket int, answer binary")
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(assemble, "doc_id long, ids binary")
