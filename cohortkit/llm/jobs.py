"""Whole jobs on the text, page, chat and vector tables: each is ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import (byte_bpe, chat, conversation_trie, lexical_search, main_text, minhash, packing, piece_bpe, quality,
                           substrings, token_files, vector_graph, warc)
from cohortkit.session import scratch_path
from cohortkit.sources.tables import read_table


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document tokenized, cut at 4096 tokens and packed into as few 4096-token sequences as found.

    One row a piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return packing.pack(packing.token_pieces(docs), ["doc_id", "piece"], expected=docs.count())


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again: token count and digests of ids and bytes."""
    ids = byte_bpe.encode(read_table(spark, root, "documents", ["doc_id", "text"]))
    return byte_bpe.decode(ids).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded by the sentence-piece model and decoded again: token count and digests of ids and text."""
    ids = piece_bpe.encode(read_table(spark, root, "documents", ["doc_id", "text"]))
    return piece_bpe.decode(ids).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document's ids written to token files in doc_id order and read back: start, length and checksum."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    manifest = token_files.write_token_files(docs, scratch_path(spark, "token-files"))

    return token_files.read_token_files(spark, manifest, with_ids=False)


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "source"])
    return quality.judge(docs).drop("row_key", "removed_lines")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies (five-word shingle sets with a similarity of 0.85 or more)."""
    return minhash.near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"])).drop("group_key")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many lie in repeated 35-word windows, and a digest of the others."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return substrings.remove_repeats(docs, words_only=True).select(
        F.col("doc_id").cast("long"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back: size, digest, record type and the page it repeats."""
    folder = scratch_path(spark, "warc")
    files = warc.write_warc(read_table(spark, root, "pages", ["page_id", "url", "html"]), folder)
    columns = ["record_type", "record_id", "refers_to", "payload_digest", "payload_bytes"]
    page = lambda name: F.nullif(F.substring_index(name, ":", -1), F.lit("")).cast("long")
    return warc.read_warc(spark, folder, columns, files, check=True).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """All conversations of ``turns`` formatted for training, and per conversation what the formatted text holds."""
    return chat.summarize(chat.format_chats(turns))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = main_text.extract(read_table(spark, root, "pages", ["page_id", "url", "html"]))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's near copies with the same label (cosine of 0.93 or more): their number and group."""
    return vector_graph.near_vectors(read_table(spark, root, "embeddings", ["vec_id", "embedding", "label"]))


def passage_sources(spark: SparkSession, root: str) -> DataFrame:
    """For every benchmark passage, the ten documents that match its terms best."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return lexical_search.search(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))


def conversation_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, how many share it and how many words that saves."""
    return conversation_trie.prefix_trie(turns, conversations)
