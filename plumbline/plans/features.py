"""Feature jobs: fit the transform on train rows, encode both splits, persist and reload it.

``preprocess_splits`` is the main job: it fits on the train rows of the written split table,
saves the fitted statistics, reloads them (so encoding always runs from the saved state and
the lineage is cut) and writes the 12 encoded doubles for train and test partitioned by split.
The other jobs expose one step each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.operators.features import FeatureSpec, FittedTransform, fit_transform
from plumbline.plans import prepare
from plumbline.plans.sql import SPLIT_CTES
from plumbline.schema import ENCODED, LABEL, LOGGED, ORDINAL, SCALED, STRING_FEATURES, TARGET_ENCODED
from plumbline.workspace import files_fingerprint, fingerprint, job_dir, reuse_or_run, write_by_split

NUMERIC_FILLED = ["age", "hours_per_week", "capital_gain", "capital_loss"]
MODE_FILLED = ORDINAL + TARGET_ENCODED


@dataclass
class EncodedTables:
    transform_path: str
    encoded_path: str
    split_path: str


def fit_on_train(split: DataFrame, spec: FeatureSpec | None = None) -> FittedTransform:
    train = split.filter(F.col("split") == "train")
    return fit_transform(train, spec)


def write_encoded(spark: SparkSession, split_path: str, root: str) -> EncodedTables:
    """Fit on train, save the transform, reload it and write the encoded splits with their labels."""
    split = prepare.read_split_table(spark, split_path)
    transform_path = f"{root}/transform"
    fit_on_train(split).save(transform_path)
    fitted = FittedTransform.load(spark, transform_path)
    encoded_path = f"{root}/encoded"
    write_by_split(fitted.transform(split, keep=["record_id", "split", LABEL]), encoded_path)
    return EncodedTables(transform_path, encoded_path, split_path)


def encoded_tables(spark: SparkSession, tables_dir: str) -> EncodedTables:
    """The written transform and encoded splits, rerun only when the split table changed."""
    loc = prepare.prepared(spark, tables_dir)
    key = fingerprint("preprocess_splits", files_fingerprint(spark, loc.processed))
    root = reuse_or_run(
        spark, job_dir(spark, "preprocess_splits", tables_dir), key, lambda out: write_encoded(spark, loc.processed, out)
    )
    return EncodedTables(f"{root}/transform", f"{root}/encoded", loc.processed)


def read_encoded(spark: SparkSession, path: str) -> DataFrame:
    return read_labelled(spark, path).drop(LABEL)


def read_labelled(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("record_id", "split", *ENCODED, LABEL)


def preprocess_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded train and test rows (12 doubles), fitted on train only."""
    return read_encoded(spark, encoded_tables(spark, tables_dir).encoded_path)


def reload_fitted_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the saved transform, reloaded from storage, to the split rows."""
    enc = encoded_tables(spark, tables_dir)
    fitted = FittedTransform.load(spark, enc.transform_path)
    return fitted.transform(prepare.read_split_table(spark, enc.split_path))


def _split_and_fit(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, FittedTransform]:
    """The split rows and the saved transform fitted on their train rows."""
    enc = encoded_tables(spark, tables_dir)
    return prepare.read_split_table(spark, enc.split_path), FittedTransform.load(spark, enc.transform_path)


def fitted_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fitted statistic as rows: means, deviations, modes, codes, target rates, prior."""
    enc = encoded_tables(spark, tables_dir)
    return spark.read.parquet(f"{enc.transform_path}/params")


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    split, fitted = _split_and_fit(spark, tables_dir)
    return split.select("record_id", "split", *[fitted.filled_numeric(c).alias(c) for c in NUMERIC_FILLED])


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    split, fitted = _split_and_fit(spark, tables_dir)
    return split.select("record_id", "split", *[fitted.filled_category(c).alias(c) for c in MODE_FILLED])


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    split, fitted = _split_and_fit(spark, tables_dir)
    return split.select("record_id", "split", *[fitted.scaled(c).alias(c) for c in SCALED])


def log1p_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    split, fitted = _split_and_fit(spark, tables_dir)
    return split.select("record_id", "split", *[fitted.logged(c).alias(c) for c in LOGGED])


def ordinal_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    split, fitted = _split_and_fit(spark, tables_dir)
    enc = fitted.transform(split)
    return enc.select("record_id", "split", *[F.col(c).cast("bigint").alias(c) for c in ORDINAL])


def target_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    split, fitted = _split_and_fit(spark, tables_dir)
    return fitted.transform(split).select("record_id", "split", *TARGET_ENCODED)


def category_positive_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per string feature value (null its own category): clean labelled rows and positive share."""
    split = prepare.split_table(spark, tables_dir)
    pos = (F.col(LABEL) == F.lit(">50K")).cast("long")
    long = split.select(
        pos.alias("_p"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in STRING_FEATURES])),
    )
    out = long.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("n"), F.sum("_p").alias("n_positive"))
    return out.select(
        "column_name",
        "category",
        F.col("n").cast("bigint"),
        F.col("n_positive").cast("bigint"),
        (F.col("n_positive") / F.col("n")).alias("rate"),
    )


# ------------------------------------------------------------------------- reference SQL

_TRAIN = "(SELECT * FROM splitted WHERE split = 'train')"


def _mean(c: str) -> str:
    return f"(SELECT avg(CAST({c} AS DOUBLE)) FROM {_TRAIN})"


def _filled_num(c: str) -> str:
    return f"coalesce(CAST({c} AS DOUBLE), {_mean(c)})"


def _mode(c: str) -> str:
    return (
        f"(SELECT {c} FROM {_TRAIN} WHERE {c} IS NOT NULL GROUP BY {c} "
        f"ORDER BY count(*) DESC, {c} LIMIT 1)"
    )


def _filled_cat(c: str) -> str:
    return f"coalesce({c}, {_mode(c)})"


def _z(c: str) -> str:
    sd = f"(SELECT stddev_pop({_filled_num(c)}) FROM {_TRAIN})"
    return f"({_filled_num(c)} - {_mean(c)}) / (CASE WHEN {sd} = 0 THEN 1 ELSE {sd} END)"


def _log(c: str) -> str:
    return f"CASE WHEN {_filled_num(c)} > -1 THEN ln(1 + {_filled_num(c)}) END"


IMPUTE_MEAN_SQL = f"""WITH {SPLIT_CTES}
SELECT record_id, split, {', '.join(f'{_filled_num(c)} AS {c}' for c in NUMERIC_FILLED)} FROM splitted"""

IMPUTE_MODE_SQL = f"""WITH {SPLIT_CTES}
SELECT record_id, split, {', '.join(f'{_filled_cat(c)} AS {c}' for c in MODE_FILLED)} FROM splitted"""

STANDARD_SCALE_SQL = f"""WITH {SPLIT_CTES}
SELECT record_id, split, {', '.join(f'{_z(c)} AS {c}' for c in SCALED)} FROM splitted"""

LOG1P_FEATURES_SQL = f"""WITH {SPLIT_CTES}
SELECT record_id, split, {', '.join(f'{_log(c)} AS {c}' for c in LOGGED)} FROM splitted"""

_CODE_CTES = ",\n".join(
    f"""  code_{c} AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code
                  FROM (SELECT DISTINCT {_filled_cat(c)} AS v FROM {_TRAIN}))"""
    for c in ORDINAL
)

ORDINAL_ENCODE_SQL = f"""WITH {SPLIT_CTES},
{_CODE_CTES}
SELECT record_id, split,
  {', '.join(f'coalesce((SELECT code FROM code_{c} WHERE v = {_filled_cat(c)}), -1) AS {c}' for c in ORDINAL)}
FROM splitted"""

_TARGET_CTES = f"""
  prior AS (SELECT count_if(income = '>50K') / count(*) AS p FROM {_TRAIN}),
  cat AS (SELECT {_filled_cat('education')} AS v, count(*) AS n, count_if(income = '>50K') / count(*) AS m
          FROM {_TRAIN} GROUP BY 1),
  rate AS (SELECT v, coalesce((n * p * (1 - p) / nullif(n * p * (1 - p) + m * (1 - m), 0)) * m
                    + (1 - n * p * (1 - p) / nullif(n * p * (1 - p) + m * (1 - m), 0)) * p, p) AS r
           FROM cat, prior)"""

TARGET_ENCODE_SQL = f"""WITH {SPLIT_CTES}, {_TARGET_CTES}
SELECT record_id, split,
       coalesce((SELECT r FROM rate WHERE v = {_filled_cat('education')}), (SELECT p FROM prior)) AS education
FROM splitted"""

PREPROCESS_SPLITS_SQL = f"""WITH {SPLIT_CTES},
{_CODE_CTES}, {_TARGET_CTES}
SELECT record_id, split,
  {', '.join(f'{_z(c)} AS {c}' for c in SCALED)},
  {', '.join(f'{_log(c)} AS {c}' for c in LOGGED)},
  {', '.join(f'CAST(coalesce((SELECT code FROM code_{c} WHERE v = {_filled_cat(c)}), -1) AS DOUBLE) AS {c}' for c in ORDINAL)},
  coalesce((SELECT r FROM rate WHERE v = {_filled_cat('education')}), (SELECT p FROM prior)) AS education
FROM splitted"""

RELOAD_FITTED_TRANSFORM_SQL = PREPROCESS_SPLITS_SQL

CATEGORY_POSITIVE_RATE_SQL = f"""WITH {SPLIT_CTES}
{' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, {c} AS category, CAST(count(*) AS BIGINT) AS n, "
    f"CAST(count_if(income = '>50K') AS BIGINT) AS n_positive, count_if(income = '>50K') / count(*) AS rate "
    f"FROM splitted GROUP BY {c}"
    for c in STRING_FEATURES)}"""
