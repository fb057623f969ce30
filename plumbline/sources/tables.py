"""Reading the workload's tables with their declared schemas.

Every table is one Parquet dataset named ``<table>.parquet`` inside a caller-given folder.
Reading with the declared schema makes a column of another type fail at scan time. A column that
a file lacks reads as nulls, so checks of the columns themselves use ``file_schema``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plumbline.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet") if "://" not in tables_dir else f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; tables with a declared schema are read with it."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def file_schema(spark: SparkSession, tables_dir: str, name: str) -> T.StructType:
    """The schema that the table's files have, whatever is declared."""
    return spark.read.parquet(table_path(tables_dir, name)).schema


def require_columns(spark: SparkSession, tables_dir: str, name: str) -> None:
    """Fail with the names of all declared columns that the table's files lack."""
    missing = [c for c in TABLE_SCHEMAS[name].fieldNames() if c not in file_schema(spark, tables_dir, name).names]
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")


def require_one_label(spark: SparkSession, tables_dir: str) -> None:
    """Fail if the label table has other columns than its key, its time and one label."""
    more = [c for c in file_schema(spark, tables_dir, "census_labels").names if c not in TABLE_SCHEMAS["census_labels"].fieldNames()]
    if more:
        raise ValueError(f"census_labels has more than one label column: {', '.join(['income', *more])}")


def table_files(tables_dir: str, name: str) -> str:
    """A table as a source of a stream: a pattern, since a path must not be a single file there."""
    return table_path(tables_dir, name).removesuffix("parquet") + "[p]arquet"


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "census_records")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "census_labels")


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_predictions")


def metric_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_reports")


def feature_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_contract")


def model_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_catalog")
