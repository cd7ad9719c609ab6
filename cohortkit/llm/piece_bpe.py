"""Encoding and decoding by a saved sentence-piece model, with each distinct word of the corpus segmented once.

Such a model turns spaces into markers. Where no piece of its vocabulary holds a marker after another character, no merge
can cross from a word to the next marker: a text's ids are those of its marked words, one after another. A model with
other pieces, or one that rewrites texts before it splits them, is refused.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cohortkit.llm.text_blocks import arrow_map
from cohortkit.llm.word_dictionary import encode_by_words
from cohortkit.llm.word_tokens import tokenizer_file

MARKER = "▁"
_MARKED = re.compile(f"{MARKER}+[^{MARKER}]*")
_MODELS: dict = {}


def loaded(definition: bytes):
    """The worker's model, read once per Python worker."""
    from sentencepiece import SentencePieceProcessor

    key = hash(definition)
    if key not in _MODELS:
        _MODELS.clear()
        _MODELS[key] = SentencePieceProcessor(model_proto=definition)
    return _MODELS[key]


def check_words_are_apart(model) -> None:
    """Raise an error unless every text's ids are those of its marked words."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    crossing = next((p for p in pieces if re.search(f"[^{MARKER}]{MARKER}", p)), None)
    if crossing is not None:
        raise ValueError(f"a piece crosses a word's end: {crossing!r}")
    if model.normalize("  ﬁ　 A ") != f"{MARKER * 3}ﬁ　{MARKER}A{MARKER}":
        raise ValueError("the model rewrites texts before it splits them")


def words_of(text: str) -> list[str]:
    """The marked words of a non-empty text in order, each without its first marker."""
    if "  " not in text and MARKER not in text and text[0] != " ":
        return text.split(" ")
    return [word[1:] for word in _MARKED.findall(MARKER + text.replace(" ", MARKER))]


def encode(docs: DataFrame, tokenizer_dir: str | None = None, model: str = "piece_bpe_32k.model",
           ends: bool = True, buckets: int | None = None) -> DataFrame:
    """(doc_id, ids) of every row of ``docs`` (doc_id, text): its token ids as packed little-endian 32-bit integers.

    With ``ends``, the model's begin and end ids stand around them. A null text counts as empty and has no other ids;
    repeated rows and repeated doc_ids each keep their own row; further columns are left out; an empty table gives an
    empty result.
    """
    with open(tokenizer_file(tokenizer_dir, model), "rb") as f:
        definition = f.read()
    own = loaded(definition)
    check_words_are_apart(own)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encoder():
        model = loaded(shared.value)
        alone = np.array([model.piece_to_id(MARKER)], "<u4").tobytes()
        return lambda words: [np.array(ids, "<u4").tobytes() if word else alone
                              for word, ids in zip(words, model.encode(words, num_threads=1))]

    found = encode_by_words(docs, words_of, encoder, buckets)
    if not ends:
        return found
    edge = lambda i: F.lit(np.array([i], "<u4").tobytes())
    return found.select("doc_id", F.concat(edge(own.bos_id()), "ids", edge(own.eos_id())).alias("ids"))


def decode(tokens: DataFrame, tokenizer_dir: str | None = None, model: str = "piece_bpe_32k.model") -> DataFrame:
    """``tokens`` with a string column ``decoded``: the text of each row's packed ids; null where these are null.

    Begin and end ids leave no text. A column ``decoded`` of the input is replaced.
    """
    with open(tokenizer_file(tokenizer_dir, model), "rb") as f:
        shared = tokens.sparkSession.sparkContext.broadcast(f.read())
    tokens = tokens.drop("decoded")
    where = tokens.columns.index("ids")

    def read(batch):
        model = loaded(shared.value)
        for low in range(0, batch.num_rows, 512):
            part = batch.slice(low, 512)
            out = [model.decode(np.frombuffer(x.as_buffer(), "<u4").tolist()) if x.is_valid else None for x in part.column(where)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(out, pa.string())], names=[*part.schema.names, "decoded"])

    return arrow_map(tokens, read, StructType(list(tokens.schema.fields)).add("decoded", StringType()))
