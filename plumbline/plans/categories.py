"""One spelling for every category, so that an encoder gives each category one code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline import functions as fx
from plumbline.operators.clean import side_by_side
from plumbline.operators.features import BROADCAST_LOOKUP_ROWS
from plumbline.plans.sql import WS_CLASS
from plumbline.schema import STRING_FEATURES
from plumbline.sources import tables
from plumbline.workspace import run_dir


def spellings(records: DataFrame) -> DataFrame:
    """Every distinct value of the string features, its rows and the standard spelling of its category.

    Values are one category if they differ only in case and outer white space. The spelling that most
    rows have, white space aside, is elected, the smallest of equals; '?' and blanks have none.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in STRING_FEATURES])
    counts = records.select(F.inline(cells)).filter("raw IS NOT NULL").groupBy("column_name", "raw").agg(F.count("*").alias("n_records"))
    counts = counts.withColumns({"key": fx.category_key("raw"), "spelling": fx.stripped("raw")})
    votes = counts.filter("key IS NOT NULL").groupBy("column_name", "key", "spelling").agg(F.sum("n_records").alias("n"))
    elected = votes.groupBy("column_name", "key").agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("standard"))
    return counts.join(elected, ["column_name", "key"], "left").select("column_name", "raw", "n_records", "standard")


def standardized(records: DataFrame, found: DataFrame) -> DataFrame:
    """The records with each string feature in its standard spelling; all other columns stay."""
    small = found.count() <= BROADCAST_LOOKUP_ROWS
    out = records
    for c in STRING_FEATURES:
        of_column = found.filter(F.col("column_name") == c).select(F.col("raw").alias(c), F.col("standard").alias("_standard"))
        out = out.join(F.broadcast(of_column) if small else of_column, c, "left").withColumn(c, F.col("_standard")).drop("_standard")
    return out.select(records.columns)


def standardize_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elect the spellings of all categories and write the distinct records with them.

    The distinct records are written once as they are, for both steps to read.
    """
    root = run_dir(spark, "standardize_categories", tables_dir)
    side_by_side(tables.records(spark, tables_dir), ["record_id"]).distinct().write.parquet(f"{root}/distinct")
    records = spark.read.parquet(f"{root}/distinct")
    spellings(records).write.parquet(f"{root}/spellings")
    found = spark.read.parquet(f"{root}/spellings")
    standardized(records, found).write.parquet(f"{root}/records")
    return found


_STRIPPED = f"regexp_replace(raw, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"
STANDARDIZE_CATEGORIES_SQL = f"""
WITH cells AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS raw FROM (SELECT DISTINCT * FROM census_records)" for c in STRING_FEATURES)}),
counts AS (
  SELECT column_name, raw, count(*) AS n_records, {_STRIPPED} AS spelling, lower({_STRIPPED}) AS key FROM cells WHERE raw IS NOT NULL GROUP BY ALL),
votes AS (SELECT column_name, key, spelling, sum(n_records) AS n FROM counts WHERE key NOT IN ('', '?') GROUP BY ALL),
elected AS (SELECT column_name, key, spelling AS standard FROM votes QUALIFY row_number() OVER (PARTITION BY column_name, key ORDER BY n DESC, spelling) = 1)
SELECT column_name, raw, n_records, standard FROM counts LEFT JOIN elected USING (column_name, key)"""
