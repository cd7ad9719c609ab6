"""A corpus pipeline: quality rules, near-copy removal, removal of repeated passages, packing into sequences.

Every stage is ``stage(spark, docs, root) -> DataFrame`` and works on all that the one before kept. ``run`` writes each
stage's rows to the shared working folder and reads them back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import minhash, packing, quality, substrings
from cohortkit.session import scratch_path
from cohortkit.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the length and repetition rules, without the lines that many documents of a host share."""
    return quality.clean(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: those whose five-word shingle sets have a similarity of 0.8 or more."""
    return minhash.without_near_duplicates(docs, percent=80)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the word sequences that they share with others; those left without words are dropped."""
    return substrings.remove_repeats(docs).where("n_words > n_removed").drop("n_words", "n_removed")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenized pieces of the documents with their places in 4096-token sequences."""
    return packing.pack(packing.token_pieces(docs), ["doc_id", "piece"], expected=docs.count())


STAGES = [
    ("quality rules", quality_rules),
    ("near-copy removal", drop_near_copies),
    ("repeated-passage removal", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
