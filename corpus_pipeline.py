"""From raw documents to token ids: the corpus operations in the order a training run needs them.

Every stage is a function of (spark, docs, tables_dir). Stages before the last return documents
with their columns unchanged, so any of them can be left out. ``run`` writes each stage's result
to shared storage and reads it again, so a lost executor repeats one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.llm import byte_bpe, exact_dedup, mixing, near_dedup, tables, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects; it learns from the labelled ones."""
    return toxicity.drop_toxic(docs, tables.read(spark, tables_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take from every source what its weight asks for, repeating documents where needed."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the bytes that they decode to."""
    return byte_bpe.encode_and_decode(docs, byte_bpe.ranks_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = tables.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = tables.written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
