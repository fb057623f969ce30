"""Training, scoring and evaluation jobs for the catalogued models.

Models train on the encoded train rows written by ``preprocess_splits`` with labels from the
written split table; every fitted pipeline is saved, and scoring always uses the reloaded
copy, so what is evaluated is what was stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.operators import models as ML
from plumbline.operators.clean import null_sentinels as _null_sentinels
from plumbline.operators.clean import side_by_side
from plumbline.operators.features import FittedTransform
from plumbline.plans import features
from plumbline.plans.evaluate import evaluated_tables
from plumbline.schema import FEATURES, LABEL, STRING_FEATURES
from plumbline.sources import tables
from plumbline.sources.reports import write_metric_documents
from plumbline.workspace import files_fingerprint, fingerprint, job_dir, reuse_or_run, run_dir


def _catalog(spark: SparkSession, tables_dir: str) -> list[ML.ModelSpec]:
    return ML.load_catalog(tables.model_catalog(spark, tables_dir))


def train_and_save(
    spark: SparkSession, enc: features.EncodedTables, specs: list[ML.ModelSpec], models_root: str
) -> dict[str, str]:
    """Fit each model on the train rows and save it; returns model name -> saved path.

    A model already saved for the same encoded table, specification and library code is
    reused.
    """
    encoded_key = files_fingerprint(spark, enc.encoded_path)
    train = features.read_labelled(spark, enc.encoded_path).filter(F.col("split") == "train")
    paths = {}
    for spec in specs:

        def fit(out, spec=spec):
            ML.fit_on(spec, train).write().save(f"{out}/model")

        key = fingerprint("model", encoded_key, repr(spec))
        out = reuse_or_run(spark, f"{models_root}/{spec.model_name}", key, fit)
        paths[spec.model_name] = f"{out}/model"
    return paths


def score_saved(spark: SparkSession, spec: ML.ModelSpec, path: str, encoded: DataFrame, keep: Sequence[str] = ("record_id",)) -> DataFrame:
    return ML.score(spec, PipelineModel.load(path), encoded, keep)


def scored_with_labels(spark: SparkSession, specs: Sequence[ML.ModelSpec], paths: dict[str, str], encoded_path: str) -> DataFrame:
    """Every saved model's predictions for the test rows, with the labels that were written beside their features."""
    test = features.read_labelled(spark, encoded_path).filter(F.col("split") == "test").withColumnRenamed(LABEL, "label")
    parts = [
        score_saved(spark, s, paths[s.model_name], test, ["record_id", "label"]).select(
            F.lit(0).cast("bigint").alias("run_id"), F.lit(s.model_name).alias("model_name"), "*"
        )
        for s in specs
    ]
    return reduce(DataFrame.unionByName, parts)


def _trained(spark: SparkSession, tables_dir: str, names: list[str] | None = None):
    enc = features.encoded_tables(spark, tables_dir)
    specs = [s for s in _catalog(spark, tables_dir) if names is None or s.model_name in names]
    root = job_dir(spark, "models", tables_dir)
    paths = train_and_save(spark, enc, specs, root)
    return enc, specs, paths


def _test_rows(spark: SparkSession, enc: features.EncodedTables) -> DataFrame:
    return features.read_encoded(spark, enc.encoded_path).filter(F.col("split") == "test")


def _train_one(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    enc, specs, paths = _trained(spark, tables_dir, [name])
    spec = specs[0]
    return score_saved(spark, spec, paths[name], _test_rows(spark, enc))


def train_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted trees on all 12 encoded features; test rows scored by probability."""
    return _train_one(spark, tables_dir, "global")


def train_capital_logit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression on log capital gain and loss."""
    return _train_one(spark, tables_dir, "capital_logit")


def train_time_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear classifier on scaled age and weekly hours; the score is the decision value."""
    return _train_one(spark, tables_dir, "time_linear")


def train_work_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary classifier on coded workclass and occupation."""
    return _train_one(spark, tables_dir, "work_binary")


def scored_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active model's predictions for every test record, from the saved models."""
    enc, specs, paths = _trained(spark, tables_dir)
    test = _test_rows(spark, enc)
    parts = [
        score_saved(spark, s, paths[s.model_name], test).select(F.lit(s.model_name).alias("model_name"), "*")
        for s in specs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train_all_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train each active catalogued model and score every test row with each saved model."""
    return scored_test_rows(spark, tables_dir).select("model_name", "record_id", "predicted", "score")


def evaluate_trained_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the saved models, predict on encoded test rows and report the metrics.

    Writes one JSON report per model (with its classification report) and a combined one.
    """
    enc, specs, paths = _trained(spark, tables_dir)
    root = run_dir(spark, "evaluate_trained_models", tables_dir)
    scored_with_labels(spark, specs, paths, enc.encoded_path).write.parquet(f"{root}/scored")
    ev, report = evaluated_tables(spark, spark.read.parquet(f"{root}/scored"), root)
    write_metric_documents(ev, report, f"{root}/reports")
    return ev.select("model_name", "n_rows", "accuracy", "f1_macro", "roc_auc")


def score_unlabelled_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score records that never got a label with the saved transform and global model."""
    enc, specs, paths = _trained(spark, tables_dir, ["global"])
    records = _null_sentinels(tables.records(spark, tables_dir).select("record_id", *FEATURES), STRING_FEATURES)
    unlabelled = side_by_side(records, ["record_id"]).distinct().join(
        tables.labels(spark, tables_dir).select("record_id"), "record_id", "left_anti"
    )
    fitted = FittedTransform.load(spark, enc.transform_path)
    encoded = fitted.transform(unlabelled, keep=["record_id"])
    return score_saved(spark, specs[0], paths["global"], encoded)


def saved_global_model(spark: SparkSession, tables_dir: str) -> tuple[FittedTransform, ML.ModelSpec, PipelineModel]:
    """The saved encoding and global model, reloaded; fitted first only where none is saved."""
    enc, specs, paths = _trained(spark, tables_dir, ["global"])
    return FittedTransform.load(spark, enc.transform_path), specs[0], PipelineModel.load(paths["global"])


def select_model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active model's encoded input columns in catalog order; fails naming missing ones."""
    enc_cols = features.read_encoded(spark, features.encoded_tables(spark, tables_dir).encoded_path).columns
    specs = _catalog(spark, tables_dir)
    ML.check_columns(specs, enc_cols)
    rows = []
    for s in specs:
        rows += [(s.model_name, i, c, c in enc_cols) for i, c in enumerate(s.feature_columns, start=1)]
    return spark.createDataFrame(rows, "model_name string, position int, column_name string, present boolean")



def reloaded_model_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that every saved model, reloaded, gives exactly one usable prediction per test row."""
    enc, specs, paths = _trained(spark, tables_dir)
    test = _test_rows(spark, enc)
    n_test = test.count()
    scored = None
    for s in specs:
        part = score_saved(spark, s, paths[s.model_name], test).select(F.lit(s.model_name).alias("model_name"), "*")
        scored = part if scored is None else scored.unionByName(part)
    out = scored.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n_predictions"),
        F.count_distinct("record_id").alias("n_records"),
        F.count_if(F.col("predicted").isNull()).alias("n_null_predicted"),
        F.count_if(F.col("score").isNull()).alias("n_null_score"),
    )
    return out.select(
        "model_name",
        F.lit(n_test).cast("bigint").alias("n_test_rows"),
        *[F.col(c).cast("bigint") for c in ["n_predictions", "n_records", "n_null_predicted", "n_null_score"]],
        (
            (F.col("n_predictions") == F.lit(n_test))
            & (F.col("n_records") == F.lit(n_test))
            & (F.col("n_null_predicted") == 0)
        ).alias("ok"),
    )
