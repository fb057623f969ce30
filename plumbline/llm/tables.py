"""Reading corpus tables and writing intermediate ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.workspace import shared_root

FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "documents")


def texts(docs: DataFrame) -> DataFrame:
    """Only the id and the text of documents; a null text counts as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to a fresh folder of the shared storage and read back.

    What follows then starts from files that every executor can read, so losing an executor
    repeats none of the work before. The shuffle files of that work are freed once it is written.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/corpus/{name}-{uuid.uuid4().hex[:12]}"
    before = spark.conf.get(FREE_SHUFFLE_FILES, None)
    spark.conf.set(FREE_SHUFFLE_FILES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.unset(FREE_SHUFFLE_FILES) if before is None else spark.conf.set(FREE_SHUFFLE_FILES, before)
    return spark.read.schema(df.schema).parquet(path)
