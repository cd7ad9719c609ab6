"""Byte-level BPE encoding by a shuffle of distinct words, and decoding by a table of token bytes.

Texts are cut where a space follows a non-space; the split pattern of such vocabularies always breaks there, so each
piece (a word with its leading space) can be encoded by itself.
"""

from __future__ import annotations

import base64
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

from cohortkit.llm.text_blocks import arrow_map
from cohortkit.llm.word_dictionary import encode_by_words
from cohortkit.llm.word_tokens import tokenizer_file

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_RUNS = re.compile(r"(?<=[^\s])(?= )")
# White space before a space: there the pattern may take both as one token.
_DOUBLE = [chr(c) + " " for c in (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                                  0x202F, 0x205F, 0x3000)]
_ENCODINGS: dict = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def words_of(text: str) -> list[str]:
    """The pieces of a text in order; joined they are the text."""
    if any(pair in text for pair in _DOUBLE):
        return _RUNS.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + w for w in rest]] if first else [" " + w for w in rest]


def encoding(ranks: dict[bytes, int], pattern: str):
    """The worker's encoder, made once per Python worker."""
    import tiktoken

    key = (len(ranks), zlib.crc32(b"".join(ranks)), pattern)
    if key not in _ENCODINGS:
        _ENCODINGS.clear()
        _ENCODINGS[key] = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    return _ENCODINGS[key]


def encode(docs: DataFrame, tokenizer_dir: str | None = None, ranks: str = "byte_bpe_50k.tiktoken",
           pattern: str = SPLIT, buckets: int | None = None) -> DataFrame:
    """(doc_id, ids) of every row: its token ids as packed little-endian 32-bit integers.

    A null or empty text has no ids; repeated rows and repeated doc_ids each keep their own row; an empty table
    gives an empty result. ``buckets`` is the number of word buckets; by default it grows with the texts.
    """
    table = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_file(tokenizer_dir, ranks)))

    def encoder():
        model = encoding(table.value, pattern)
        return lambda words: [np.array(model.encode_ordinary(w), "<u4").tobytes() for w in words]

    return encode_by_words(docs, words_of, encoder, buckets)


def decode(tokens: DataFrame, tokenizer_dir: str | None = None, ranks: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """``tokens`` with a binary column ``decoded``: the bytes of each row's packed ids, by the token-byte table."""
    table = {rank: token for token, rank in read_ranks(tokenizer_file(tokenizer_dir, ranks)).items()}
    shared = tokens.sparkSession.sparkContext.broadcast([table.get(i, b"") for i in range(max(table) + 1)])
    tokens = tokens.drop("decoded")
    where = tokens.columns.index("ids")

    def look_up(batch):
        find = shared.value.__getitem__
        for low in range(0, batch.num_rows, 512):
            part = batch.slice(low, 512)
            out = [b"".join(map(find, np.frombuffer(x.as_buffer(), "<u4").tolist())) if x.is_valid else None
                   for x in part.column(where)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(out, pa.binary())], names=[*part.schema.names, "decoded"])

    return arrow_map(tokens, look_up, StructType(list(tokens.schema.fields)).add("decoded", BinaryType()))
